"""Local and distributed connected components for graphs of duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.frames import stored
from tallystar.operators.components import connected_components
from tallystar.sources.scratch import release

# Number of edges (16 MB) that one task contracts in memory at a time.
EDGES_PER_TASK = 1_000_000


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest node id in its component, given edges ``(a, b)``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the integer edges ``(a, b)`` with a ``component``, identified by one of its members.

    Each task first contracts its edges into star graphs. These are merged in a single task if they fit, and by
    iterative contraction with shuffles otherwise.
    """
    star_edges = stored(
        edges.select("a", "b").mapInArrow(_to_star_edges, "a long, b long")
    )
    if star_edges.count() <= EDGES_PER_TASK:
        merged = star_edges.coalesce(1).mapInArrow(_to_star_edges, "a long, b long")
        labels = stored(
            merged.select(F.col("a").alias("node"), F.col("b").alias("component"))
        )
    else:
        labels = stored(connected_components(star_edges))
    release(star_edges)
    return labels


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from every node to the lowest node in its local component, including that node's self-loop."""

    def contract(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(buffered)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        return pa.record_batch(
            {
                "a": nodes,
                "b": nodes[min_component_labels(*np.split(endpoints, 2), len(nodes))],
            }
        )

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= EDGES_PER_TASK:
            yield contract(buffered)
            buffered = []
    if buffered:
        yield contract(buffered)
