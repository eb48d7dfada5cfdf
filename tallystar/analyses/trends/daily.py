"""Daily monitoring metrics. The unpartitioned windows in this module process one row per calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.sources.star import Source, filter_dated, open_star


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window from ``start`` to ``end`` calendar days relative to each row's ``order_date``."""
    return Window.orderBy(F.unix_date("order_date")).rangeBetween(start, end)


def daily_sales_anomalies(
    spark: SparkSession, source: Source, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Flag days whose sales are more than ``threshold`` standard deviations from the trailing baseline mean.

    Days without sales count as 0 in the baseline. The z-score is null until ``baseline_days`` days of history
    are available, and when the baseline has zero variance.
    """
    sales = filter_dated(open_star(spark, source).sales)
    daily_totals = sales.groupBy("order_date").agg(
        sum_or_zero("sales_amount").alias("total_sales")
    )
    # Decimal sums keep the variance exact. With doubles, a constant baseline of large totals could get nonzero variance.
    total = F.col("total_sales").cast("decimal(19, 0)")
    baseline_window = _day_range_window(-baseline_days, -1)
    first_day = F.min("order_date").over(
        _day_range_window(Window.unboundedPreceding, Window.currentRow)
    )
    has_baseline = F.datediff("order_date", first_day) >= baseline_days
    baseline_sums = daily_totals.withColumns(
        {
            "sum": F.when(
                has_baseline, F.coalesce(F.sum(total).over(baseline_window), F.lit(0))
            ),
            "squares": F.coalesce(F.sum(total * total).over(baseline_window), F.lit(0)),
        }
    )
    variance_numerator = (
        F.col("squares") * baseline_days - F.col("sum") * F.col("sum")
    ).cast("double")
    stddev = F.sqrt(variance_numerator / (baseline_days * (baseline_days - 1)))
    z_score = F.try_divide(
        (total * baseline_days - F.col("sum")).cast("double") / baseline_days, stddev
    )
    return baseline_sums.select(
        "order_date",
        "total_sales",
        (F.col("sum").cast("double") / baseline_days).alias("baseline_mean"),
        z_score.alias("z_score"),
        F.coalesce(F.abs(z_score) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def rolling_active_customers(
    spark: SparkSession, source: Source, window_days: int = 90
) -> DataFrame:
    """Return total and new customers for each day with sales, plus trailing-window active customers and sales.

    Sessionizing purchases gives an exact distinct count without exploding each one across the window. A customer
    becomes active (+1) on a purchase after a full window of inactivity, and inactive (-1) ``window_days`` days after
    the session's last purchase. The active count is the running sum of these deltas.
    """
    customer_days = (
        filter_dated(open_star(spark, source).sales)
        .groupBy("customer_key", "order_date")
        .agg(F.sum("sales_amount").alias("sales"))
    )
    # Each customer has at most one row per day, so partition size is bounded by the number of days.
    customer_window = Window.partitionBy("customer_key").orderBy("order_date")
    customer_days = customer_days.withColumns(
        {
            "days_since": F.datediff(
                "order_date", F.lag("order_date").over(customer_window)
            ),
            "days_until": F.datediff(
                F.lead("order_date").over(customer_window), "order_date"
            ),
        }
    )

    def is_session_boundary(gap_column: str) -> Column:
        return F.col(gap_column).isNull() | (F.col(gap_column) >= window_days)

    has_customer_key = F.col("customer_key").isNotNull()
    daily_totals = customer_days.groupBy("order_date").agg(
        F.count("customer_key").alias("day_customers"),
        F.count_if(has_customer_key & F.col("days_since").isNull()).alias(
            "new_customers"
        ),
        F.count_if(has_customer_key & is_session_boundary("days_since")).alias(
            "stretches_begun"
        ),
        F.count_if(has_customer_key & is_session_boundary("days_until")).alias(
            "stretches_ended"
        ),
        sum_or_zero("sales").alias("sales"),
    )
    sessions_started = F.sum("stretches_begun").over(
        _day_range_window(Window.unboundedPreceding, Window.currentRow)
    )
    sessions_expired = F.sum("stretches_ended").over(
        _day_range_window(Window.unboundedPreceding, -window_days)
    )
    return daily_totals.select(
        "order_date",
        "day_customers",
        "new_customers",
        (sessions_started - F.coalesce(sessions_expired, F.lit(0))).alias(
            "active_customers"
        ),
        F.sum("sales")
        .over(_day_range_window(1 - window_days, Window.currentRow))
        .alias("window_sales"),
    )
