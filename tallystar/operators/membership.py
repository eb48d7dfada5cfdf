"""Lookups of a few keys in a large history table, without shuffling the history. Key comparisons are null-safe."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.bits import single_bit
from tallystar.operators.joins import NO_SALTING, lookup_join
from tallystar.session import fits_broadcast

# The Bloom filter has at most 2^22 64-bit words. With 30 million keys, its false positive rate is 3%.
FILTER_WORDS_LOG2 = 22

NUM_KEY_RANGES = 16


def build_range_predicate(keys: DataFrame, column: str) -> Column:
    """Build a predicate of a few literal ranges that cover every value of ``column`` in ``keys``.

    Literals are pushed down to the Parquet scan, which skips data outside the ranges if the table is sorted by
    ``column``. Each range holds an equal share of the keys, so a few old keys do not widen the recent ranges.
    """
    value = F.col(column)
    partitioned = (
        keys.select(value).distinct().repartitionByRange(NUM_KEY_RANGES, value)
    )
    bounds = (
        partitioned.groupBy(F.spark_partition_id(), value.isNull())
        .agg(F.min(value), F.max(value))
        .collect()
    )
    ranges = [
        value.isNull() if is_null else value.between(low, high)
        for _, is_null, low, high in bounds
    ]
    return reduce(operator.or_, ranges, F.lit(False))


def prefilter_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``history`` that match ``keys``, possibly with false positives, using only a scan.

    Rows are matched on a hash of their key. If there are too many hashes to broadcast, a fixed-size Bloom
    filter is used instead. Its false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(history.schema[key].dataType) for key in keys.columns]
    )
    if fits_broadcast(keys):
        return history.join(
            keys.select(key_hash.alias("_digest")), key_hash == F.col("_digest"), "semi"
        )
    word_index = F.shiftrightunsigned(key_hash, 64 - FILTER_WORDS_LOG2)
    first_bit, second_bit, third_bit = (
        single_bit(F.shiftright(key_hash, shift)) for shift in (0, 6, 12)
    )
    probe_cols = {
        "_word": word_index,
        "_probe": first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit),
    }
    bloom_filter = (
        keys.withColumns(probe_cols)
        .groupBy("_word")
        .agg(F.bit_or("_probe").alias("_bits"))
    )
    probed = history.withColumns(probe_cols).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(
        F.col("_bits").bitwiseAND(F.col("_probe")) == F.col("_probe")
    ).select(*history.columns)


def filter_by_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``history`` that match ``keys``, with no false positives."""
    if fits_broadcast(keys):
        return lookup_join(
            history, keys, keys.columns, "semi", nulls_match=True, salting=NO_SALTING
        )
    return lookup_join(
        prefilter_by_keys(history, keys),
        keys.distinct(),
        keys.columns,
        "semi",
        nulls_match=True,
    )


def find_new_records(
    incoming: DataFrame, history: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the distinct ``incoming`` rows whose key is not in ``history``. Rows sharing a key must be identical.

    An anti join has to shuffle or broadcast its right side, so the history is prefiltered to likely matches.
    """
    existing_keys = prefilter_by_keys(history.select(*on), incoming.select(*on))
    return lookup_join(
        incoming.distinct(),
        existing_keys,
        on,
        "anti",
        nulls_match=True,
        salting=NO_SALTING,
    )
