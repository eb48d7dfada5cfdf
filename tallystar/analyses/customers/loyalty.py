"""Customer retention, repurchase intervals and year-over-year segment migration.

Sales are pre-aggregated by customer and period, so each customer's window partition has at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.analyses.reports.segments import spending_history
from tallystar.functions.dates import month_diff, month_diff_sql
from tallystar.functions.segments import DEFAULT_SEGMENT_RULES, SegmentRules
from tallystar.operators.quantiles import add_cumulative_counts, percentile
from tallystar.sources.star import Source, filter_dated_with_customer, open_star


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active customers, retention and sales for each cohort, defined by first purchase month."""
    activity = (
        filter_dated_with_customer(open_star(spark, source).sales)
        .groupBy("customer_key", F.trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn(
            "cohort_month",
            F.min("order_month").over(Window.partitionBy("customer_key")),
        )
        .groupBy(
            "cohort_month",
            month_diff("cohort_month", "order_month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
        )
    )
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_sales",
    )


def repurchase_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days between a customer's consecutive purchases, by year of repurchase.

    A customer inactive for longer than ``p95_days`` is unlikely to return without re-engagement. Multiple
    orders on the same day count as one purchase. Percentiles are exact.
    """
    previous_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")
    )
    histogram = (
        filter_dated_with_customer(open_star(spark, source).sales)
        .select("customer_key", "order_date")
        .distinct()
        .withColumn("days", F.datediff("order_date", previous_order_date))
        .filter(F.col("days").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "days")
        .count()
    )
    by_year = add_cumulative_counts(histogram, "order_year", "days", "count").groupBy(
        "order_year"
    )
    return by_year.agg(
        F.sum("count").alias("repurchases"),
        (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("avg_days"),
        percentile("days", 50).alias("median_days"),
        percentile("days", 75).alias("p75_days"),
        percentile("days", 95).alias("p95_days"),
    )


def segment_migration(
    spark: SparkSession, source: Source, rules: SegmentRules = DEFAULT_SEGMENT_RULES
) -> DataFrame:
    """Count year-over-year customer transitions between the new, regular and VIP segments.

    Segments are based on cumulative purchases at year end and are forward-filled through years with no
    purchases. ``previous_segment`` is null in the year of a customer's first order.
    """
    sales = filter_dated_with_customer(open_star(spark, source).sales).withColumn(
        "buying_year", F.year("order_date")
    )
    customer_window = Window.partitionBy("customer_key").orderBy("buying_year")
    segment = rules.customer_segment(
        month_diff_sql("first_order_date", "last_order_date"), "spending"
    )
    # Each interval covers [buying_year, next_buying_year). Identical intervals are aggregated before being
    # exploded into years, which leaves only a few rows per pair of years.
    segment_intervals = (
        spending_history(sales, "customer_key", "buying_year")
        .withColumns(
            {
                "spending": F.sum("spending").over(customer_window),
                "first_order_date": F.min("first_order_date").over(customer_window),
                "next_buying_year": F.lead("buying_year").over(customer_window),
            }
        )
        .withColumn("customer_segment", segment)
        .withColumn("segment_before", F.lag("customer_segment").over(customer_window))
        .groupBy(
            "buying_year", "next_buying_year", "segment_before", "customer_segment"
        )
        .count()
    )
    year = F.col("order_year")
    start_year = F.col("buying_year")
    end_year = F.col("next_buying_year")
    previous_segment = F.when(year == start_year, F.col("segment_before")).otherwise(
        F.col("customer_segment")
    )
    return (
        segment_intervals.withColumn(
            "years", F.collect_set(start_year).over(Window.partitionBy())
        )
        .withColumn("order_year", F.explode("years"))
        .filter((year >= start_year) & (end_year.isNull() | (year < end_year)))
        .groupBy(
            "order_year", previous_segment.alias("previous_segment"), "customer_segment"
        )
        .agg(F.sum("count").alias("total_customers"))
    )
