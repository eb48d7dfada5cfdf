"""Product sales by months since launch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import int_div, sum_columns
from tallystar.functions.dates import month_diff, month_start
from tallystar.operators.dimensions import join_dimension_to_totals
from tallystar.sources.star import Source, filter_dated, open_star


def product_launch_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by product line and months since launch, as a benchmark for new launches.

    Products are deduplicated within each product line, using the earliest start date as the launch date.
    Products without a start date are excluded. Sales before the launch month have a negative month offset.
    """
    star = open_star(spark, source)
    launches = star.products.groupBy("product_key", "product_line").agg(
        F.min("start_date").alias("launch_date")
    )
    monthly_sales = (
        filter_dated(star.sales)
        .groupBy("product_key", month_start("order_date").alias("order_month"))
        .agg(*sum_columns("sales_amount", "quantity"))
    )
    return (
        join_dimension_to_totals(
            monthly_sales, launches, "product_key", ["product_line", "launch_date"]
        )
        .filter(F.col("launch_date").isNotNull())
        .groupBy(
            "product_line",
            month_diff("launch_date", "order_month").alias("months_since_launch"),
        )
        .agg(
            F.count("*").alias("selling_products"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
        .withColumn(
            "sales_per_product",
            int_div(F.col("total_sales"), F.col("selling_products")),
        )
    )
