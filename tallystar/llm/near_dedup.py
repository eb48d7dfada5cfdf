"""Cluster near-duplicate documents using banded DartMinHash signatures, verified against the original texts.

Identical texts form one *node*. Nodes that share a band are candidates, and each connected component of candidates
is a *family*. Candidate pairs are never written out. Instead, a family's texts go to one task, a *tile*, which returns
a spanning forest of the verified matches.

A family too large for one tile is split into slices, which are first verified independently. This merges most of a
large near-duplicate cluster in linear time. Only texts that still share a band with another cluster are then compared
across slices, using additional tiles as needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import counts_to_offsets
from tallystar.llm.components import components, min_component_labels
from tallystar.llm.darts import band_keys, dart_minhash, shingle_counts
from tallystar.llm.frames import (
    blockwise_udf,
    prefix_input_columns,
    stored,
    restore_input_columns,
)
from tallystar.llm.texts import TextBlock, combine_chunks
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import release

SLICE_BYTES = 4 << 20
TEXTS_PER_SLICE = 1024

_SHINGLES_PER_PRODUCT = 2048
_SENTINEL_ID = 2**63 - 1
_DOCUMENT_KEY = ["digest", "doc_order"]


@dataclass(frozen=True)
class Similarity:
    """Match criteria: texts match if the weighted Jaccard similarity of their shingle counts reaches ``threshold``.

    With the defaults, the probability that a pair shares no band is 5e-5 at the threshold and 2e-10 at similarity 0.9.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 25
    rows_per_band: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.words_per_shingle, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold lies in (0, 1], and shingles and bands cannot be empty."
            )

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return the LSH band keys of each text, or an empty list for a text without words."""
        shingles = shingle_counts(TextBlock(texts), self.words_per_shingle)
        keys = band_keys(
            dart_minhash(shingles, self.bands * self.rows_per_band), self.bands
        )[shingles.counts > 0]
        return pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(shingles.counts > 0) * self.bands, pa.int32()),
            keys.ravel(),
        )

    def forest(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges for the components formed by matching ``is_left`` with ``is_right`` texts."""
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        owners, shingle_ids = shingle_counts(
            TextBlock(tile["text"]), self.words_per_shingle
        ).units()
        sizes = np.bincount(owners, minlength=len(tile))
        intersections = _intersection_sizes(owners, shingle_ids, left, right, len(tile))
        a, b = np.nonzero(
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= self.threshold
        )
        a, b = left[a], right[b]
        is_candidate = np.zeros(len(a), bool)
        for band in (
            combine_chunks(tile["buckets"])
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
            .T
        ):
            is_candidate |= band[a] == band[b]
        nodes = tile["node"].to_numpy()
        roots = nodes[min_component_labels(a[is_candidate], b[is_candidate], len(tile))]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster documents that match directly or transitively. Return every input row with these columns added:

    - ``class_id`` and ``class_size``: the lowest ``doc_id`` and the row count of its cluster;
    - ``kept``: true for exactly one row per cluster, which has that lowest id.

    Words are split on ASCII whitespace and are not normalized. A text shorter than a shingle only matches texts with
    the same words. Texts without words only match exact duplicates; null is treated as empty. Repeated rows count as
    duplicates. Null ids sort last, and rows that share an id are compared by their texts. Other columns pass
    through.
    """
    key_columns = {
        "digest": F.unhex(F.md5(F.coalesce("text", F.lit("")))),
        "doc_order": F.coalesce(F.col("doc_id").cast("long"), F.lit(_SENTINEL_ID)),
    }
    keyed_docs = prefix_input_columns(docs, **key_columns)
    load = F.greatest(
        F.octet_length("given_text"), F.lit(SLICE_BYTES // TEXTS_PER_SLICE)
    )
    buckets = blockwise_udf(similarity.buckets, "array<long>")("given_text")
    signatures = stored(
        keyed_docs.select(*_DOCUMENT_KEY, load.alias("load"), buckets.alias("buckets"))
    )
    nodes = stored(
        signatures.groupBy("digest")
        .agg(
            *[F.min(name).alias(name) for name in ("doc_order", "load", "buckets")],
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    texts = keyed_docs.select(*_DOCUMENT_KEY, F.col("given_text").alias("text"))
    node_components = nodes.join(
        _find_linked_components(texts, nodes, similarity), "node", "left"
    )
    node_components = stored(
        node_components.select(
            *_DOCUMENT_KEY, "copies", F.coalesce("component", "node").alias("component")
        )
    )
    representatives = node_components.groupBy("component").agg(
        F.min(F.struct("doc_order", "digest")).alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    clusters = lookup_join(
        node_components.select("digest", "component"), representatives, "component"
    )
    clusters = stored(
        lookup_join(signatures.select(*_DOCUMENT_KEY), clusters, "digest").distinct()
    )
    release(signatures, nodes, node_components)

    is_first_copy = (
        F.row_number().over(Window.partitionBy(*_DOCUMENT_KEY).orderBy("doc_order"))
        == 1
    )
    result_columns = {
        "class_id": F.nullif(F.col("leader.doc_order"), F.lit(_SENTINEL_ID)),
        "kept": (F.col("leader") == F.struct("doc_order", "digest")) & is_first_copy,
    }
    return restore_input_columns(
        keyed_docs.join(clusters, _DOCUMENT_KEY).withColumns(result_columns),
        "class_id",
        "class_size",
        "kept",
    )


def _find_linked_components(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified match."""
    bucket_members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    bucket_members = stored(
        lookup_join(bucket_members, shared_buckets.drop("size"), "bucket", "inner")
    )
    families = components(
        bucket_members.select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    )
    candidates = _assign_slices(
        nodes.join(families.toDF("node", "family"), "node"), ["family"]
    )
    candidates = stored(
        texts.join(candidates, _DOCUMENT_KEY).dropDuplicates(_DOCUMENT_KEY)
    )

    # Replicate each family's root node to all of its slices to connect the root's matches across slices.
    root_slices = F.when(
        F.col("node") == F.col("family"), F.sequence(F.lit(0), F.col("slices") - 1)
    )
    tiles = candidates.withColumn(
        "visited", F.explode(root_slices.otherwise(F.array("slice")))
    ).withColumns(
        {
            "tile": F.struct("family", "visited"),
            "is_left": F.lit(True),
            "is_right": F.lit(True),
        }
    )
    verified_edges = _verify_candidates(tiles, similarity)
    clusters = components(verified_edges)
    multi_slice_candidates = candidates.filter("slices > 1")
    if not multi_slice_candidates.isEmpty():
        initial_clusters = clusters
        cross_slice_edges = _verify_candidates(
            _build_cross_slice_tiles(
                multi_slice_candidates, bucket_members, initial_clusters
            ),
            similarity,
        )
        clusters = components(initial_clusters.toDF("a", "b").union(cross_slice_edges))
        release(initial_clusters, cross_slice_edges)
    release(bucket_members, families, candidates, verified_edges)
    return clusters


def _build_cross_slice_tiles(
    candidates: DataFrame, bucket_members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Pair each text with every slice where it shares a bucket with a member of another cluster.

    Each large cluster gets dedicated slices (a *lane*) so that its members are not compared with each other again.
    """
    assignments = candidates.select("node", "digest", "family", "load").join(
        clusters, "node", "left"
    )
    assignments = stored(
        assignments.withColumn("component", F.coalesce("component", "node"))
    )
    large_clusters = (
        assignments.groupBy("component")
        .agg(F.sum("load").alias("total"))
        .filter(F.col("total") > SLICE_BYTES)
    )
    assignments = lookup_join(
        assignments,
        large_clusters.select("component", F.col("component").alias("lane")),
        "component",
    )
    assignments = _assign_slices(
        stored(assignments.fillna(-1, "lane")), ["family", "lane"]
    )
    assignments = stored(
        bucket_members.join(assignments, "node").select(
            "node", "bucket", "family", "component", "lane", "slice"
        )
    )

    lanes = assignments.groupBy("bucket", "lane").agg(
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        F.collect_set(F.struct("lane", "slice")).alias("others"),
    )
    own_slice = F.struct("lane", "slice")
    other_slice = F.col("other")
    tile_members = (
        lookup_join(assignments, lanes.drop("lane"), "bucket", "inner")
        .filter(
            (F.col("lowest") != F.col("component"))
            | (F.col("highest") != F.col("component"))
        )
        .withColumn("other", F.explode("others"))
        .select(
            "node",
            F.struct(
                "family",
                F.least(own_slice, other_slice),
                F.greatest(own_slice, other_slice),
            ).alias("tile"),
            (own_slice <= other_slice).alias("is_left"),
            (own_slice >= other_slice).alias("is_right"),
        )
    )
    return tile_members.distinct().join(candidates, "node")


def _assign_slices(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Hash-partition each group, adding its number of ``slices`` and each node's ``slice`` index."""
    slice_counts = nodes.groupBy(*group).agg(
        F.ceil(F.sum("load") / SLICE_BYTES).alias("slices")
    )
    return lookup_join(nodes, slice_counts, group).withColumn(
        "slice", F.pmod(F.xxhash64("digest"), F.col("slices"))
    )


def _verify_candidates(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    tile_inputs = tiles.select("tile", "node", "is_left", "is_right", "buckets", "text")
    # Materialize, because another Python operator in the same task would start a second worker per core.
    return stored(
        tile_inputs.groupBy("tile").applyInArrow(
            lambda tile: similarity.forest(tile), "a long, b long"
        )
    )


def _intersection_sizes(
    owners: np.ndarray,
    shingle_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Compute the intersection size of each pair of distinct left and right texts via incidence matrix products."""
    _, columns, counts = np.unique(shingle_ids, return_inverse=True, return_counts=True)
    entries = np.flatnonzero(counts[columns] > 1)
    entries = entries[np.argsort(columns[entries])]
    chunk_ids, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[columns[entries]], _SHINGLES_PER_PRODUCT
    )
    intersections = np.zeros((len(left), len(right)))
    split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
    for chunk_rows, chunk_columns in zip(
        np.split(owners[entries], split_points), np.split(columns, split_points)
    ):
        incidence = np.zeros((num_texts, chunk_columns.max(initial=0) + 1), np.float32)
        incidence[chunk_rows, chunk_columns] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
