"""Nearest neighbour search by Euclidean distance, using multiprobe p-stable locality-sensitive hashing (LSH).

Vectors are hash-partitioned into shards, and each shard holds all hash tables for its vectors. This spreads skewed
buckets across the cluster and avoids copying each vector once per table. Queries are sent to every shard in blocks.
For each query, a shard merges the candidates from all probes, ranks them by exact distance and emits only the top k.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import concat_ranges
from tallystar.llm.exchange import bucket_count
from tallystar.llm.frames import bounded_sample, stored
from tallystar.llm.stable_hashing import StableHashing
from tallystar.llm.vectors import to_matrix, is_valid_embedding

log = logging.getLogger(__name__)

# Approximate number of vector components per shard and per query block (32 MB).
VALUES_PER_SHARD = 1 << 22

_QUERIES_PER_BATCH = 128


class _ScoredCandidates(NamedTuple):
    """Row indices within a shard and their distances from a query."""

    rows: np.ndarray
    distances: np.ndarray


_NO_CANDIDATES = _ScoredCandidates(np.empty(0, np.int64), np.empty(0))


def fit_hashing(
    vectors: DataFrame, k: int = 10, recall: float = 0.98, sample_size: int = 200
) -> StableHashing:
    """Tune the LSH bucket width to reach the target ``recall`` of the true ``k`` nearest neighbours.

    Recall is measured on a sample of ``sample_size`` rows, against a brute-force search over all rows.
    """
    if not 0 < recall <= 1:
        raise ValueError("Recall lies in (0, 1].")
    vectors = _select_valid_vectors(vectors)
    hashing = StableHashing(vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
    sample = (
        bounded_sample(vectors, sample_size, "vec_id")
        .dropDuplicates(["vec_id"])
        .toArrow()
        .sort_by("vec_id")
    )
    ground_truth = nearest_neighbours(
        vectors, vectors.sparkSession.createDataFrame(sample, vectors.schema), k
    )
    ground_truth = ground_truth.select("query_id", "embedding").toArrow()
    if not len(ground_truth):
        return hashing
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    queries, neighbours = (
        to_matrix(table["embedding"], hashing.dimensions)
        for table in (sample, ground_truth)
    )
    hashing = hashing.tuned(queries, query_indices, neighbours, recall)
    log.info(
        "Slots of width %.4g give a recall of %.3f.",
        hashing.width,
        hashing.recall(queries, query_indices, neighbours),
    )
    return hashing


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: StableHashing | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors, using LSH if ``hashing`` is given and brute force otherwise.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, a 1-based
    ``rank``, and the neighbour's ``vec_id``, exact distance as ``score``, and ``embedding``. Ties go to the smaller id,
    and a query never matches its own id. A query with fewer than ``k`` LSH candidates falls back to brute force,
    so it gets ``k`` neighbours, or all available ones if there are fewer.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the smallest distance.
    """
    if k < 1:
        raise ValueError("A search asks for at least one neighbour.")
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    if hashing is None:
        return _search(vectors, queries, k, None)
    lsh_results = stored(_search(vectors, queries, k, hashing))
    complete_query_ids = lsh_results.filter(F.col("rank") == k).select("query_id")
    fallback_queries = stored(
        queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "anti")
    )
    if fallback_queries.isEmpty():
        return lsh_results
    return lsh_results.join(complete_query_ids, "query_id", "semi").unionByName(
        _search(vectors, fallback_queries, k, None)
    )


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, hashing: StableHashing | None
) -> DataFrame:
    shape_aggs = [F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))]
    vector_count, dimensions = vectors.agg(*shape_aggs).first()
    query_count, query_dimensions = queries.agg(*shape_aggs).first()
    dimensions = max(dimensions, query_dimensions, hashing.dimensions if hashing else 1)
    if hashing and dimensions > hashing.dimensions:
        raise ValueError(
            f"The tables were made for {hashing.dimensions} dimensions, not {dimensions}."
        )
    num_shards = bucket_count(
        vectors.sparkSession, vector_count * dimensions, VALUES_PER_SHARD
    )
    num_blocks = max(1, math.ceil(query_count * dimensions / VALUES_PER_SHARD))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        points = to_matrix(shard["embedding"], dimensions)
        ids = shard["vec_id"].to_numpy()
        query_matrix = to_matrix(block["embedding"], dimensions)
        candidates = (
            _probe_buckets(points, query_matrix, hashing)
            if hashing
            else repeat(np.arange(len(ids)))
        )
        top_k_by_query: dict[int, _ScoredCandidates] = {}
        for query_id, query, rows in zip(
            block["vec_id"].to_pylist(), query_matrix, candidates
        ):
            rows = rows[ids[rows] != query_id]
            scored = _ScoredCandidates(
                rows, np.linalg.norm(points[rows] - query, axis=1)
            )
            top_k_by_query[query_id] = _top_k(
                _concat_candidates(
                    [scored, top_k_by_query.get(query_id, _NO_CANDIDATES)]
                ),
                ids,
                k,
            )
        top_candidates = _concat_candidates([_NO_CANDIDATES, *top_k_by_query.values()])
        query_ids = np.repeat(
            np.array(list(top_k_by_query), np.int64),
            [len(matches.rows) for matches in top_k_by_query.values()],
        )
        neighbours = shard.select(["vec_id", "embedding"]).take(top_candidates.rows)
        return neighbours.append_column("query_id", [query_ids]).append_column(
            "score", [top_candidates.distances]
        )

    shard_results = (
        _partition_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        .groupBy("shard", "block")
        .cogroup(
            _partition_and_replicate(
                queries, "block", num_blocks, "shard", num_shards
            ).groupBy("shard", "block")
        )
        .applyInArrow(
            search_shard,
            "vec_id long, embedding array<double>, query_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "embedding"
    ).filter(F.col("rank") <= k)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_valid_embedding("embedding"))
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition rows by ``vec_id`` and replicate each row once per partition of the other side."""
    return df.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_column),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_column),
        *[F.col(name).alias(name) for name in df.columns],
    )


def _probe_buckets(
    points: np.ndarray, queries: np.ndarray, hashing: StableHashing
) -> Iterator[np.ndarray]:
    """For each query, yield the distinct row indices of ``points`` in the buckets it probes."""
    keys = hashing.buckets(points).ravel()
    order = np.argsort(keys)
    keys, rows = keys[order], order // hashing.tables
    for batch_start in range(0, len(queries), _QUERIES_PER_BATCH):
        for probe_keys in hashing.probes(
            queries[batch_start : batch_start + _QUERIES_PER_BATCH]
        ):
            starts = np.searchsorted(keys, probe_keys)
            is_candidate = np.zeros(len(points), bool)
            is_candidate[
                rows[
                    concat_ranges(
                        starts, np.searchsorted(keys, probe_keys, side="right") - starts
                    )
                ]
            ] = True
            yield np.flatnonzero(is_candidate)


def _concat_candidates(parts: list[_ScoredCandidates]) -> _ScoredCandidates:
    return _ScoredCandidates(*map(np.concatenate, zip(*parts)))


def _top_k(candidates: _ScoredCandidates, ids: np.ndarray, k: int) -> _ScoredCandidates:
    """Return the ``k`` nearest candidates, keeping only the nearest row for each id."""
    nearest_by_id: dict[int, int] = {}
    for index in np.lexsort((ids[candidates.rows], candidates.distances)):
        nearest_by_id.setdefault(ids[candidates.rows[index]], index)
        if len(nearest_by_id) == k:
            break
    indices = np.array(list(nearest_by_id.values()), np.int64)
    return _ScoredCandidates(candidates.rows[indices], candidates.distances[indices])
