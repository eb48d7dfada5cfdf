"""Period-over-period comparisons. The input has one row per period, so each window is bounded by the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import int_avg


def _label_by_sign(
    difference: Column, positive: str, negative: str, otherwise: str
) -> Column:
    return (
        F.when(difference > 0, positive)
        .when(difference < 0, negative)
        .otherwise(otherwise)
    )


def compare_periods(
    sales: DataFrame, entity_col: str, period_col: str, previous_label: str
) -> DataFrame:
    """Compare each entity's ``current_sales`` with its own average and with its previous period.

    The average covers all of the entity's periods, including later ones. The previous period is the previous one
    with sales, so gaps are skipped. ``previous_label`` names it in the output columns, as in ``py_sales``.
    """
    window = Window.partitionBy(entity_col).orderBy(period_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_sales_col = f"{previous_label}_sales"
    benchmarks = sales.withColumns(
        {
            "avg_sales": int_avg("current_sales", unbounded_window),
            previous_sales_col: F.lag("current_sales").over(window),
        }
    )
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_previous = F.col("current_sales") - F.col(previous_sales_col)
    return benchmarks.select(
        period_col,
        entity_col,
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        _label_by_sign(diff_avg, "Above Avg", "Below Avg", "Avg").alias("avg_change"),
        previous_sales_col,
        diff_previous.alias(f"diff_{previous_label}"),
        _label_by_sign(diff_previous, "Increase", "Decrease", "No Change").alias(
            f"{previous_label}_change"
        ),
    )


def with_previous_year(
    totals: DataFrame, keys: Sequence[str], year_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each key's ``measures`` for a year and the year before, as the structs ``current`` and ``previous``.

    Calendar years are compared, so ``previous`` is null after a gap. The first year of a gap and the year after a
    key's last year each get a row with a null ``current``. ``is_first`` flags the key's earliest year.
    """
    window = Window.partitionBy(*keys).orderBy(year_col)
    current_year = F.col(year_col)
    values = F.struct(*measures)
    with_adjacent_years = totals.withColumns(
        {
            "_years_since": current_year - F.lag(year_col).over(window),
            "_years_until": F.lead(year_col).over(window) - current_year,
            "_earlier": F.lag(values).over(window),
        }
    )
    is_original_row = F.col("_ahead") == 0
    year_offsets = F.when(F.col("_years_until") == 1, F.lit([0])).otherwise(
        F.lit([0, 1])
    )
    return with_adjacent_years.withColumn("_ahead", F.explode(year_offsets)).select(
        *keys,
        (current_year + F.col("_ahead")).alias(year_col),
        F.when(is_original_row, values).alias("current"),
        F.when(~is_original_row, values)
        .when(F.col("_years_since") == 1, F.col("_earlier"))
        .alias("previous"),
        (is_original_row & F.col("_years_since").isNull()).alias("is_first"),
    )
