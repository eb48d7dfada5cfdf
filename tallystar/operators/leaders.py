"""Top-N and bottom-N selection. Each task keeps only its local N rows, which avoids a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_n(df: DataFrame, measure: str, tiebreakers: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` rows with the highest ``measure``, nulls last. ``tiebreakers`` make the result deterministic."""
    return df.orderBy(F.desc_nulls_last(measure), *tiebreakers).limit(n)


def lowest(
    df: DataFrame, measure: str, tiebreakers: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` rows with the lowest ``measure``, nulls first. ``tiebreakers`` make the result deterministic."""
    return df.orderBy(F.asc_nulls_first(measure), *tiebreakers).limit(n)


def top_n_with_ties(
    df: DataFrame, measure: str, n: int, rank_col: str, dense: bool = False
) -> DataFrame:
    """Return the rows ranked in the top ``n`` by ``measure``, nulls last, with their rank in ``rank_col``.

    Ranks up to ``n`` depend only on the ``n`` highest values. Each row is compared with those within its own
    partition, so even millions of tied rows are never shuffled to one task. ``dense`` leaves no gaps after ties.
    """
    values = df.select(measure).dropna()
    if dense:
        values = values.distinct()
    top_values = values.orderBy(F.desc(measure)).limit(n).agg(F.collect_list(measure))
    value = F.col(measure)
    higher_values = F.filter("_best", lambda x: value.isNull() | (x > value))
    ranked = df.withColumn("_best", top_values.scalar()).withColumn(
        rank_col, F.size(higher_values) + 1
    )
    return ranked.filter(F.col(rank_col) <= n).drop("_best")
