"""Repeated matrix-vector multiplication with a large symmetric sparse matrix.

As a join and an aggregation, each product costs two hash lookups per edge, and shuffles nearly one row per edge once
the items outnumber a task's edges. Instead, items are hashed into *blocks*, and the edges between two blocks are
packed once into the arrays of a *tile*. Tiles stay cached in their partitions; only vector blocks are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.stacking import union_by_name
from tallystar.session import temporary_settings
from tallystar.sources.scratch import materialize

# Approximate upper bounds on the pairs per tile (16 bytes each) and the items per block.
PAIRS_PER_TILE = 3_000_000
ITEMS_PER_BLOCK = 1_000_000

_PAIR_COLUMNS = ("item", "partner")
_VECTOR_SCHEMA = "block int, values array<double>"
# The row limit already bounds the size of a numeric batch, so Spark can skip the per-row byte size check.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


@contextmanager
def tiled_product(
    pairs: DataFrame, pair_count: int, items: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the matrix as tiles and yield a function that multiplies it by a vector.

    The function takes a ``value`` for every ``item`` in ``items`` and returns the weighted sum of its partners'
    values. ``pairs`` lists each ``item`` and ``partner`` in one direction only, with their ``weight``. If an
    executor is lost, its tiles are recomputed from ``pairs``.
    """
    num_blocks = max(
        1,
        math.ceil(math.sqrt(pair_count / PAIRS_PER_TILE)),
        math.ceil(items.count() / ITEMS_PER_BLOCK),
    )

    def get_block_id(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(num_blocks)).cast("int")

    def explode_tile_ids(block: Column, axis: str) -> Column:
        tile_ids = [
            block * num_blocks + other if axis == "item" else other * num_blocks + block
            for other in range(num_blocks)
        ]
        return F.explode(F.array(*tile_ids)).alias("tile")

    def repartition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks * num_blocks, "tile")

    def group_by_block(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        ordered_values = F.sort_array(F.collect_list(F.struct(*df.columns)))[input_col]
        return (
            df.withColumn("block", get_block_id("item"))
            .groupBy("block")
            .agg(ordered_values.alias(output_col))
        )

    blocks = materialize(group_by_block(items, "item", "items"))
    axis_labels = [
        items.select(
            F.col("item").alias(axis), explode_tile_ids(get_block_id("item"), axis)
        )
        for axis in _PAIR_COLUMNS
    ]
    entries = union_by_name(
        [
            pairs.withColumn(
                "tile", get_block_id("item") * num_blocks + get_block_id("partner")
            ),
            *axis_labels,
        ]
    )
    tiles = repartition_by_tile(
        repartition_by_tile(entries).mapInArrow(
            _pack_tile, "tile int, item binary, partner binary, weight binary"
        )
    )

    def multiply(vector: DataFrame) -> DataFrame:
        vector_blocks = group_by_block(
            vector.select("item", "value"), "value", "values"
        )
        joined = tiles
        for axis in _PAIR_COLUMNS:
            replicated = vector_blocks.select(
                explode_tile_ids(F.col("block"), axis), "*"
            ).toDF("tile", f"{axis}_block", f"{axis}_values")
            joined = joined.join(
                repartition_by_tile(replicated).hint("shuffle_hash"), "tile"
            )
        totals = (
            joined.mapInArrow(_propagate_vectors, _VECTOR_SCHEMA)
            .groupBy("block")
            .applyInArrow(_sum_vectors, _VECTOR_SCHEMA)
        )
        totals_with_items = totals.join(blocks.hint("shuffle_hash"), "block")
        return totals_with_items.select(F.inline(F.arrays_zip("items", "values"))).toDF(
            "item", "value"
        )

    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        with temporary_settings(pairs.sparkSession, _ARROW_BATCH_SETTINGS):
            tiles.persist().count()
        yield multiply
    finally:
        tiles.unpersist()


def _pack_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode a tile's pairs as indices into its two blocks. Rows with a null weight list the blocks' items."""
    if not (batch_list := list(batches)):
        return
    entries = pa.Table.from_batches(batch_list)
    axis_labels = entries.filter(entries["weight"].is_null())
    pairs = entries.drop_null()
    packed = {
        axis: pc.index_in(
            pairs[axis], axis_labels[axis].drop_null().combine_chunks().sort()
        )
        for axis in _PAIR_COLUMNS
    }
    packed["weight"] = pairs["weight"].cast(pa.float64())
    arrays = {name: [column.to_numpy().tobytes()] for name, column in packed.items()}
    yield pa.record_batch({"tile": entries["tile"][:1].combine_chunks(), **arrays})


def _propagate_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partial product for each of a tile's two blocks, computed from the other block's values."""
    for batch in batches:
        for row in range(len(batch)):
            weights = np.frombuffer(batch["weight"][row].as_buffer(), np.float64)
            indices = {
                axis: np.frombuffer(batch[axis][row].as_buffer(), np.int32)
                for axis in _PAIR_COLUMNS
            }
            values = {
                axis: batch[f"{axis}_values"][row].values.to_numpy()
                for axis in _PAIR_COLUMNS
            }
            for axis, other in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1]):
                sums = np.bincount(
                    indices[axis],
                    weights * values[other][indices[other]],
                    len(values[axis]),
                )
                vector = pa.ListArray.from_arrays(
                    [0, len(sums)], pa.array(sums, pa.float64())
                )
                yield pa.record_batch(
                    {"block": batch[f"{axis}_block"][row : row + 1], "values": vector}
                )


def _sum_vectors(vectors: pa.Table) -> pa.Table:
    total = (
        pc.list_flatten(vectors["values"])
        .to_numpy()
        .reshape(len(vectors), -1)
        .sum(axis=0)
    )
    return pa.table(
        {
            "block": vectors["block"][:1],
            "values": pa.ListArray.from_arrays([0, len(total)], total),
        }
    )
