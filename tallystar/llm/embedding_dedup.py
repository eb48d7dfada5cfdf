"""Find near-duplicate embeddings with a robust-pruned proximity graph.

Identical vectors with the same label collapse into one *node*. Each node is assigned to its few nearest cells, and a
graph is built per cell. Each node's adjacency lists are merged, a range search runs in each of its cells, and the
candidates are verified exactly. Pairs are never materialised: a task returns per-node link counts and a spanning forest.

Clustering cannot split a dense group. An oversized cell is therefore hash-partitioned into slices, each with its own
graph, and every pair of slices is searched in a separate task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import counts_to_offsets, counts_to_segment_ids
from tallystar.llm.cells import fit_codebooks, nearest_cells
from tallystar.llm.components import components, min_component_labels
from tallystar.llm.frames import (
    bounded_sample,
    prefix_input_columns,
    stored,
    restore_input_columns,
)
from tallystar.llm.pruned_graph import (
    NO_NODE,
    graph_from_edges,
    build_graph,
    range_search,
)
from tallystar.llm.texts import combine_chunks
from tallystar.llm.vectors import to_normalized_matrix, is_valid_embedding
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import release

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 4
_CELL_KEY = ["group", "cell"]


@dataclass(frozen=True)
class GraphIndex:
    """Configuration for building the graph index and auditing its recall.

    Each node is assigned to ``overlap`` cells of about ``cell_size`` nodes, fitted on ``sample_size`` nodes. The first
    ``audit_size`` sampled nodes are compared with all nodes by brute force. If their mean recall is below
    ``min_recall``, the index is rebuilt with more overlap and a wider ``beam``.
    """

    cell_size: int = 512
    overlap: int = 3
    degree: int = 12
    beam: int = 16
    sample_size: int = 10_000
    audit_size: int = 1_000
    min_recall: float = 0.95


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, index: GraphIndex = GraphIndex()
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Every input row is returned, with:

    - ``n_links``: the number of other rows directly linked to it;
    - ``component_id``: the lowest ``vec_id`` in its connected component, including its own;
    - ``kept``: whether its ``vec_id`` equals ``component_id``;
    - ``audited_recall``: the recall measured by the audit, the same in all rows.

    Rows without a label are never linked, nor are vectors that are null or zero or have a null or non-finite
    element. Shorter vectors are zero-padded. Duplicate rows are linked to each other. A row without an id
    is linked as usual but never kept. Other columns pass through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies in (0, 1].")
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", "embedding")), 16, "0")
        for salt in range(2)
    ]
    keyed = prefix_input_columns(
        vectors,
        digest=F.when(
            F.col("label").isNotNull() & is_valid_embedding("embedding"),
            F.concat(*hashes),
        ),
    )
    nodes = stored(
        keyed.filter(F.col("digest").isNotNull())
        .withColumns(
            {
                "group": F.col("given_label").cast("string"),
                "embedding": F.col("given_embedding"),
            }
        )
        .groupBy("digest", "group", "embedding")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.col("given_vec_id").cast("long")).alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    link_counts, recall = _find_links_with_recall(nodes, threshold, index)
    labels = components(
        link_counts.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    linked = stored(
        nodes.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(labels, "node", "left")
        .select(
            "digest",
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    release(nodes, link_counts, labels)

    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    component_id = F.coalesce("lowest_id", F.col("given_vec_id").cast("long"))
    output_columns = {
        "n_links": F.coalesce("links", F.lit(0)),
        "component_id": component_id,
        "kept": F.coalesce(F.col("given_vec_id") == component_id, F.lit(False)),
        "audited_recall": F.lit(recall),
    }
    joined = lookup_join(keyed, lookup_join(linked, min_ids, "component"), "digest")
    return restore_input_columns(joined.withColumns(output_columns), *output_columns)


def _find_links_with_recall(
    nodes: DataFrame, threshold: float, index: GraphIndex
) -> tuple[DataFrame, float]:
    """Return partial ``links`` counts per ``node``, each with its local component's ``root``, and the audited recall."""
    dimensions = nodes.agg(F.max(F.size("embedding"))).first()[0]
    if dimensions is None:
        return (
            stored(
                nodes.select(
                    "node", F.col("copies").alias("links"), F.col("node").alias("root")
                )
            ),
            1.0,
        )
    sample = bounded_sample(nodes, index.sample_size, "digest").toArrow()
    space = _SearchSpace(
        dimensions,
        threshold,
        fit_codebooks(to_normalized_matrix(sample["embedding"], dimensions)),
        index,
    )
    expected = _count_links_exactly(nodes, sample[: index.audit_size], space)
    for _ in range(_MAX_ATTEMPTS):
        link_counts = _find_links(nodes, space)
        actual = dict(
            link_counts.filter(F.col("node").isin(list(expected)))
            .groupBy("node")
            .sum("links")
            .collect()
        )
        recall = float(
            np.mean(
                [actual.get(node, 0) / links for node, links in expected.items()]
                or [1.0]
            )
        )
        log.info(
            "The graph finds %.3f of the links of %d audited vectors.",
            recall,
            len(expected),
        )
        if recall >= index.min_recall:
            return link_counts, recall
        release(link_counts)
        index = replace(
            index,
            overlap=index.overlap + 2,
            degree=index.degree + 4,
            beam=2 * index.beam,
        )
        space = replace(space, index=index)
    raise RuntimeError(
        f"The graph finds only {recall:.3f} of the links; give it larger cells or more overlap."
    )


def _find_links(nodes: DataFrame, space: _SearchSpace) -> DataFrame:
    node_count = F.count("*")
    cell_size = space.index.cell_size
    num_cells = F.when(
        node_count > cell_size, F.ceil(node_count * space.index.overlap / cell_size)
    ).otherwise(1)
    with_cell_counts = lookup_join(
        nodes, nodes.groupBy("group").agg(num_cells.alias("needed")), "group"
    )
    assign_cells = F.arrow_udf(
        lambda vectors, cell_counts: space.place(vectors, cell_counts), "array<long>"
    )
    assigned = stored(
        with_cell_counts.withColumn(
            "cells", F.array_distinct(assign_cells("embedding", "needed"))
        )
    )
    members = assigned.withColumn("cell", F.explode("cells"))
    slices = members.groupBy(*_CELL_KEY).agg(
        F.ceil(node_count / (2 * cell_size)).alias("slices")
    )
    members = lookup_join(members, slices, _CELL_KEY).withColumn(
        "slice", F.pmod(F.xxhash64("digest"), F.col("slices"))
    )
    members = stored(members)

    by_slice = members.groupBy(*_CELL_KEY, "slice")
    adjacency_lists = by_slice.applyInArrow(
        lambda rows: space.connect(rows), "node long, ends array<long>"
    )
    graph = adjacency_lists.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("ends"))).alias("ends")
    )
    tiles = members.join(graph, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tiles = tiles.withColumns(
        {
            "searched": F.least("slice", "other"),
            "searching": F.greatest("slice", "other"),
        }
    )
    by_tile = tiles.groupBy(*_CELL_KEY, "searched", "searching")
    link_counts = stored(
        by_tile.applyInArrow(
            lambda tile: space.search(tile), "node long, links long, root long"
        )
    )
    release(assigned, members)
    return link_counts


def _count_links_exactly(
    nodes: DataFrame, audit_sample: pa.Table, space: _SearchSpace
) -> dict[int, int]:
    """Count the links of each node in ``audit_sample`` by brute force, omitting nodes without links."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = space.directions(audit_sample)
        node_ids = audit_sample["node"].to_numpy()
        groups = combine_chunks(audit_sample["group"]).dictionary_encode()
        for batch in batches:
            group = (
                pc.index_in(batch["group"], groups.dictionary).fill_null(-1).to_numpy()
            )
            linked = queries @ space.directions(batch).T >= space.threshold
            linked &= (groups.indices.to_numpy()[:, None] == group) & (
                node_ids[:, None] != batch["node"].to_numpy()
            )
            has_links = linked.any(axis=1)
            yield pa.record_batch(
                {
                    "node": node_ids[has_links],
                    "links": linked[has_links] @ batch["copies"].to_numpy(),
                }
            )

    return dict(
        nodes.mapInArrow(count_links, "node long, links long")
        .groupBy("node")
        .sum("links")
        .collect()
    )


@dataclass(frozen=True)
class _SearchSpace:
    """State sent to executors for cell assignment, graph construction and search."""

    dimensions: int
    threshold: float
    codebooks: np.ndarray
    index: GraphIndex

    def directions(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return to_normalized_matrix(rows["embedding"], self.dimensions)

    def place(self, vectors: pa.Array, cell_counts: pa.Array) -> pa.Array:
        points = to_normalized_matrix(vectors, self.dimensions)
        counts = cell_counts.to_numpy()
        overlap = self.index.overlap
        link_distance = np.sqrt(2 * (1 - self.threshold))
        cells = np.empty((len(points), overlap + 1), np.int64)
        for count in np.unique(counts):
            mask = counts == count
            cells[mask] = nearest_cells(
                points[mask], self.codebooks, count, overlap, link_distance
            )
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), overlap + 1).cast(
            pa.list_(pa.int64())
        )

    def connect(self, members: pa.Table) -> pa.Table:
        members = members.sort_by("digest")
        node_ids = members["node"].to_numpy()
        graph = build_graph(
            self.directions(members), self.index.degree, self.index.beam
        )
        offsets = pa.array(
            counts_to_offsets((graph != NO_NODE).sum(axis=1)), pa.int32()
        )
        return pa.table(
            {
                "node": node_ids,
                "ends": pa.ListArray.from_arrays(
                    offsets, node_ids[graph[graph != NO_NODE]]
                ),
            }
        )

    def search(self, tile: pa.Table) -> pa.Table:
        """Range-search one slice's graph, using the nodes of the same or another slice as queries."""
        tile = tile.sort_by("digest")
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        points = self.directions(tile)
        index_rows = np.flatnonzero(pc.equal(tile["slice"], tile["searched"]))
        query_rows = np.flatnonzero(pc.equal(tile["slice"], tile["searching"]))
        linked = np.zeros((len(tile), len(tile)), bool)
        if len(index_rows) and len(query_rows):
            graph = _induced_subgraph(tile.take(index_rows))
            in_range = range_search(
                points[index_rows],
                graph,
                points[query_rows],
                1 - self.threshold,
                self.index.beam,
            )
            linked[np.ix_(query_rows, index_rows)] = in_range
            linked |= linked.T
            np.fill_diagonal(linked, False)

        candidates = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(candidates, candidates)] & (
            points[candidates] @ points[candidates].T >= self.threshold
        )
        linked &= ~_share_an_earlier_cell(tile.take(candidates))
        roots = node_ids[candidates][
            min_component_labels(*np.nonzero(linked), len(candidates))
        ]
        link_counts = pa.table(
            {
                "node": node_ids[candidates],
                "links": linked @ copies[candidates],
                "root": roots,
            }
        )
        return link_counts.filter(linked.any(axis=1))


def _induced_subgraph(members: pa.Table) -> np.ndarray:
    """Return the graph of merged edges with both endpoints in ``members``, indexed by row number."""
    neighbours = combine_chunks(members["ends"])
    sources = counts_to_segment_ids(neighbours.value_lengths().to_numpy())
    targets = (
        pc.index_in(neighbours.flatten(), combine_chunks(members["node"]))
        .fill_null(NO_NODE)
        .to_numpy()
    )
    internal_edges = np.flatnonzero(targets != NO_NODE)
    internal_edges = internal_edges[np.argsort(targets[internal_edges])]
    return graph_from_edges(
        sources[internal_edges], targets[internal_edges], len(members)
    )


def _share_an_earlier_cell(members: pa.Table) -> np.ndarray:
    """Flag pairs that also share a cell with a lower id, so that each pair is counted only in its first shared cell."""
    cell_lists = combine_chunks(members["cells"])
    row_ids = counts_to_segment_ids(cell_lists.value_lengths().to_numpy())
    cells = cell_lists.flatten().to_numpy()
    is_earlier = cells < members["cell"].to_numpy()[row_ids]
    earlier_cells, columns = np.unique(cells[is_earlier], return_inverse=True)
    incidence = np.zeros((len(members), len(earlier_cells)), np.float32)
    incidence[row_ids[is_earlier], columns] = 1
    return incidence @ incidence.T > 0
