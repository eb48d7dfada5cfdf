"""Gross margin analysis: revenue minus the cost of goods sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import percentage, sum_or_zero
from tallystar.operators.dimensions import WEIGHT, join_dimension_to_totals
from tallystar.sources.star import Source, filter_dated, open_star


def category_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, cost of goods sold and gross margin by category and year.

    Monetary columns cover only *costed* order lines, whose amount, quantity and product cost are all non-null,
    so a missing cost does not inflate the margin. ``uncosted_lines`` counts the excluded lines.
    """
    star = open_star(spark, source)
    is_complete = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    product_totals = (
        filter_dated(star.sales)
        .groupBy("product_key", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_complete).alias("complete_lines"),
            F.sum(F.when(is_complete, F.col("sales_amount"))).alias("sales"),
            F.sum(F.when(is_complete, F.col("quantity"))).alias("units"),
        )
    )
    costed_weight = F.when(F.col("cost").isNotNull(), F.col(WEIGHT))
    costed_lines = sum_or_zero(F.col("complete_lines") * costed_weight)
    return (
        join_dimension_to_totals(
            product_totals, star.products, "product_key", ["category", "cost"]
        )
        .groupBy("order_year", "category")
        .agg(
            costed_lines.alias("costed_lines"),
            (F.sum(F.col("lines") * F.col(WEIGHT)) - costed_lines).alias(
                "uncosted_lines"
            ),
            sum_or_zero(F.col("sales") * costed_weight).alias("costed_sales"),
            sum_or_zero(F.col("units") * F.col("cost") * costed_weight).alias(
                "total_cost"
            ),
        )
        .withColumn("margin", F.col("costed_sales") - F.col("total_cost"))
        .withColumn("margin_percentage", percentage("margin", "costed_sales"))
    )
