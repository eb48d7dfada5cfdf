"""Integer arithmetic and rounding helpers. The warehouse stores monetary amounts as integers."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Floating-point sums depend on summation order. Values within this tolerance of a rounding midpoint are
# treated as ties, so rounded results do not depend on partitioning.
HALF_TOLERANCE = 1e-9


def int_div(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero. Returns null if the divisor is zero."""
    return F.when(divisor != 0, F.call_function("div", dividend, divisor))


def int_avg(column: str, window: WindowSpec | None = None) -> Column:
    """Return the mean of the non-null values, truncated toward zero, as an aggregate or over ``window``.

    Uses the exact sum, because a floating-point mean loses integer precision on large totals.
    """
    total, count = F.sum(column), F.count(column)
    if window is not None:
        total = total.over(window)
        count = count.over(window)
    return int_div(total, count)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return F.try_divide(part, total) * 100


def round_half_away_sql(expr: str, scale: int) -> str:
    """Return SQL that rounds ``expr`` to ``scale`` decimal places, with ties away from zero."""
    return f"round({expr} + signum({expr}) * {HALF_TOLERANCE}, {scale})"


def round_half_away(column: str, scale: int) -> Column:
    """Round ``column`` to ``scale`` decimal places, with ties away from zero."""
    return F.expr(round_half_away_sql(column, scale))
