"""Sales, distinct customers and quantity by month and by date part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_columns
from tallystar.functions.bits import single_bit
from tallystar.operators.stacking import union_by_name
from tallystar.sources.star import Source, filter_dated, open_star

MEASURES = ["total_sales", "total_customers", "total_quantity"]

# Date part values never exceed 12, so 13 bits per part avoids overlap within a single bitmask.
_BITS_PER_PART = 13


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the measures by month, with the month start as ``order_date``. The result is unsorted."""
    return (
        filter_dated(sales)
        .groupBy(F.trunc("order_date", "month").alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def format_by_year_and_month(monthly_sales: DataFrame) -> DataFrame:
    """Format ``monthly_totals`` with year and month number columns, sorted chronologically."""
    keys = [
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    ]
    return monthly_sales.select(*keys, *MEASURES).orderBy("order_year", "order_month")


def format_by_month_label(monthly_sales: DataFrame) -> DataFrame:
    """Format ``monthly_totals`` with labels such as ``2020-Sep``, sorted as strings (``Apr`` precedes ``Jan``)."""
    label = F.date_format("order_date", "yyyy-MMM").alias("order_date")
    return monthly_sales.select(label, *MEASURES).orderBy("order_date")


def sales_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales, distinct customers and quantity as a time series keyed by month start."""
    return monthly_totals(open_star(spark, source).sales).orderBy("order_date")


def sales_by_year_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales, distinct customers and quantity by year and month number."""
    return format_by_year_and_month(monthly_totals(open_star(spark, source).sales))


def sales_by_month_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales, distinct customers and quantity by English month label, sorted as strings."""
    return format_by_month_label(monthly_totals(open_star(spark, source).sales))


def sales_by_date_part(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, distinct customers and quantity by quarter, month and weekday (Monday is 1).

    All years are combined, so a customer who buys every December counts once for that month. Each customer's
    purchase periods are encoded in a bitmask, so the exact distinct counts shuffle one row per customer.
    """
    sales = filter_dated(open_star(spark, source).sales)
    date_parts = {
        "quarter": F.quarter("order_date"),
        "month": F.month("order_date"),
        "weekday": F.weekday("order_date") + 1,
    }
    bit_positions = {
        name: value + _BITS_PER_PART * index
        for index, (name, value) in enumerate(date_parts.items())
    }
    part_structs = [
        F.struct(
            F.lit(name).alias("part_name"),
            value.alias("part_value"),
            bit_positions[name].alias("bit"),
        )
        for name, value in date_parts.items()
    ]
    totals = (
        sales.groupBy("order_date")
        .agg(*sum_columns("sales_amount", "quantity"))
        .select(F.inline(F.array(*part_structs)), "sales_amount", "quantity")
    )
    customer_counts = (
        sales.groupBy("customer_key")
        .agg(
            F.bit_or(
                sum(single_bit(position) for position in bit_positions.values())
            ).alias("seasons")
        )
        .withColumn(
            "bit", F.explode(F.lit(list(range(_BITS_PER_PART * len(date_parts)))))
        )
        .filter(F.getbit("seasons", "bit") == 1)
        .groupBy("bit")
        .agg(F.count("customer_key").alias("buyers"))
    )
    return (
        union_by_name([totals, customer_counts])
        .groupBy("bit")
        .agg(
            F.max("part_name").alias("part_name"),
            F.max("part_value").alias("part_value"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("buyers").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .drop("bit")
    )
