"""Joins from facts to dimensions that have no enforced primary key.

A fact is counted once per matching dimension row. An unmatched fact is counted once, with null
attributes, so all orphans fall into one group. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import NO_SALTING, Salting, lookup_join
from tallystar.session import maybe_repartition

# Multiplicity of a joined row. Duplicate dimension rows increase the weight instead of fanning out the facts.
WEIGHT = "weight"

# Number of dimension rows with the same key and attribute values.
DUPLICATE_COUNT = "_copies"


def count_dimension_variants(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Count the rows of ``dimension`` for each distinct combination of non-null key and ``attributes``."""
    non_key_cols = [name for name in attributes if name != key]
    valid_df = dimension.filter(F.col(key).isNotNull())
    return valid_df.groupBy(key, *non_key_cols).agg(F.count("*").alias(DUPLICATE_COUNT))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """Add ``attributes`` and a ``WEIGHT`` to ``facts``. Joining a second dimension multiplies the weight.

    If ``attributes`` includes the join key, it takes the dimension's value, which is null for orphans.
    """
    joined = lookup_join(
        facts,
        count_dimension_variants(dimension, key, attributes),
        key,
        salting=salting,
    )
    weight = F.coalesce(DUPLICATE_COUNT, F.lit(1))
    column_updates = {
        WEIGHT: weight * F.col(WEIGHT) if WEIGHT in facts.columns else weight
    }
    if key in attributes:
        column_updates[key] = F.when(F.col(DUPLICATE_COUNT).isNotNull(), F.col(key))
    return joined.withColumns(column_updates).drop(DUPLICATE_COUNT)


def join_dimension_to_totals(
    totals: DataFrame, dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Apply ``join_dimension`` without salting. Facts pre-aggregated to a few rows per key have no hot keys."""
    return join_dimension(totals, dimension, key, attributes, NO_SALTING)


def aggregate_by_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    measures: Mapping[str, str],
    per: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Sum facts by dimension ``attributes`` and the low-cardinality fact columns in ``per``, such as year.

    ``measures`` maps each output name to the fact column to sum. Facts are pre-aggregated before the join, so it
    processes one row per key and period regardless of skew. For facts that are already partial aggregates and
    shrink little, set ``num_partitions`` to repartition them and bound per-task memory.
    """
    facts = maybe_repartition(facts, num_partitions, key)
    key_totals = facts.groupBy(key, *per).agg(
        *[F.sum(column).alias(name) for name, column in measures.items()]
    )
    return (
        maybe_repartition(
            join_dimension_to_totals(key_totals, dimension, key, attributes),
            num_partitions,
            *per,
            *attributes,
        )
        .groupBy(*per, *attributes)
        .agg(*[F.sum(F.col(name) * F.col(WEIGHT)).alias(name) for name in measures])
    )
