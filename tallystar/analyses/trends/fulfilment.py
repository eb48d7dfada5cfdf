"""Order fulfilment metrics: shipping delays and order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.operators.quantiles import add_cumulative_counts, percentile
from tallystar.sources.star import Source, filter_dated, open_star


def shipping_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipped and late line counts and the mean, median and 95th percentile delay by order month.

    A line whose shipping date is null or precedes its order date is not counted as shipped. Percentiles are exact
    and are computed from a histogram with one row per month and delay in days, rather than from individual lines.
    """
    delay = F.datediff("shipping_date", "order_date")
    is_shipped = delay >= 0
    histogram = (
        filter_dated(open_star(spark, source).sales)
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"),
            F.when(is_shipped, delay).alias("delay"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_shipped).alias("shipped"),
            F.count_if(is_shipped & (F.col("shipping_date") > F.col("due_date"))).alias(
                "late"
            ),
        )
    )
    by_month = add_cumulative_counts(
        histogram, "order_month", "delay", "shipped"
    ).groupBy("order_month")
    return by_month.agg(
        F.sum("lines").alias("order_lines"),
        F.sum("shipped").alias("shipped_lines"),
        F.sum("late").alias("late_lines"),
        F.try_divide(F.sum(F.col("delay") * F.col("shipped")), F.sum("shipped")).alias(
            "avg_days"
        ),
        percentile("delay", 50).alias("median_days"),
        percentile("delay", 95).alias("p95_days"),
    )


def order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return end-of-day open and overdue line counts for each day with backlog activity.

    A line is open from its order date until it ships, and overdue while open past its due date. Lines with a null
    shipping date stay open; lines shipped before their order date are excluded. Instead of being exploded into one
    row per open day, each line emits up to three events, whose running sums give the backlog.
    """
    order_date = F.col("order_date")
    shipping_date = F.col("shipping_date")
    overdue_date = F.when(
        F.col("due_date").isNotNull(), F.greatest(F.date_add("due_date", 1), order_date)
    )
    events = (
        filter_dated(open_star(spark, source).sales)
        .filter(shipping_date.isNull() | (shipping_date >= order_date))
        .groupBy(
            order_date,
            shipping_date,
            F.when(
                shipping_date.isNull() | (overdue_date < shipping_date), overdue_date
            ).alias("overdue_date"),
        )
        .agg(F.count("*").alias("lines"), sum_or_zero("sales_amount").alias("sales"))
        .withColumn(
            "late_lines", F.when(F.col("overdue_date").isNotNull(), F.col("lines"))
        )
        .unpivot(
            ["lines", "sales", "late_lines"],
            ["order_date", "shipping_date", "overdue_date"],
            "event",
            "day",
        )
        .filter(F.col("day").isNotNull())
    )

    def sum_for_event(event: str, measure: str) -> Column:
        return sum_or_zero(F.when(F.col("event") == event, F.col(measure)))

    deltas = {
        "open_lines": sum_for_event("order_date", "lines")
        - sum_for_event("shipping_date", "lines"),
        "open_sales": sum_for_event("order_date", "sales")
        - sum_for_event("shipping_date", "sales"),
        "overdue_lines": sum_for_event("overdue_date", "lines")
        - sum_for_event("shipping_date", "late_lines"),
    }
    daily_totals = events.groupBy("day").agg(
        sum_for_event("order_date", "lines").alias("ordered_lines"),
        sum_for_event("shipping_date", "lines").alias("shipped_lines"),
        *[delta.alias(name) for name, delta in deltas.items()],
    )
    # One row per day, so this unpartitioned window stays small regardless of sales volume.
    return daily_totals.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in deltas}
    )
