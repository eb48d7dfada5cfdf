"""Exact percentiles and quantile scores, computed from histograms to avoid sorting the input rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import int_div
from tallystar.operators.ordering import add_running_totals
from tallystar.sources.scratch import materialize


def add_cumulative_counts(
    histogram: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative and total counts for ``percentile``. Each group should have few values, such as day counts."""
    window = Window.partitionBy(group_col).orderBy(value_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_so_far": F.sum(count_col).over(window),
            "_in_all": F.sum(count_col).over(unbounded_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a group from ``add_cumulative_counts`` to the lowest value with at least ``percent``% at or below it."""
    return F.min(
        F.when(100 * F.col("_so_far") >= percent * F.col("_in_all"), F.col(value_col))
    )


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_levels: int
) -> DataFrame:
    """Add a score from 1 to ``num_levels`` for each non-null integer expression in ``metrics``.

    A score is ``1 + floor(num_levels * p)``, where ``p`` is the fraction of rows with a strictly lower value.
    Scores never decrease as the value rises, so each level is defined by its lowest value. These cutoffs, at
    most ``num_levels`` per score, are computed from a histogram and then applied to the rows as literals.
    """
    df = materialize(df)
    values = F.array(*[metric.cast("long") for metric in metrics.values()])
    histogram = (
        df.select(F.posexplode(values).alias("merit", "value"))
        .groupBy("merit", "value")
        .count()
    )
    cumulative = add_running_totals(
        histogram, ["merit", "value"], {"seen": F.col("count")}
    )

    # Every metric has one value per row, so each earlier metric adds exactly row_count to the running total.
    row_count = int_div(F.col("final_seen"), F.lit(len(metrics)))
    rows_below = F.col("seen") - F.col("count") - F.col("merit") * row_count
    level = (int_div(rows_below * num_levels, row_count) + 1).alias("level")
    cutoffs = (
        cumulative.groupBy("merit", level).agg(F.min("value").alias("lowest")).collect()
    )

    scores = {}
    for metric_index, (name, metric) in enumerate(metrics.items()):
        score = F.lit(1)
        for cutoff in sorted(
            cutoff for cutoff in cutoffs if cutoff.merit == metric_index
        ):
            score = F.when(metric >= cutoff.lowest, cutoff.level).otherwise(score)
        scores[name] = score
    return df.withColumns(scores)
