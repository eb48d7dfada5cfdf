"""Part-to-whole analysis: share of total sales by category, product and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import percentage, round_half_away, sum_columns
from tallystar.functions.text import normalize_text
from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.operators.ordering import add_running_totals
from tallystar.operators.shares import add_share_of_total
from tallystar.sources.star import Source, open_star


def sales_share(
    sales: DataFrame,
    dimension: DataFrame,
    key: str,
    attribute: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Return sales and the unrounded percentage of total sales for each value of a dimension attribute.

    With ``ignore_case``, strings that differ only in case or trailing spaces are grouped under their minimum value.
    """
    totals = aggregate_by_dimension(
        sales, dimension, key, [attribute], {"total_sales": "sales_amount"}
    )
    if ignore_case:
        grouped = totals.groupBy(normalize_text(attribute).alias("folded"))
        totals = grouped.agg(
            F.min(attribute).alias(attribute), *sum_columns("total_sales")
        ).drop("folded")
    return add_share_of_total(
        totals, "total_sales", "overall_sales", "percentage_of_total"
    )


def category_share(
    spark: SparkSession, source: Source, ignore_case: bool = False
) -> DataFrame:
    """Return each category's percentage of total sales, rounded to two decimals, highest sales first."""
    star = open_star(spark, source)
    return (
        sales_share(star.sales, star.products, "product_key", "category", ignore_case)
        .withColumn("percentage_of_total", round_half_away("percentage_of_total", 2))
        .orderBy(F.desc("total_sales"))
    )


def product_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product name's percentage of total sales, unrounded because the shares are very small."""
    star = open_star(spark, source)
    return sales_share(star.sales, star.products, "product_key", "product_name")


def customer_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's unrounded percentage of total sales. Orphan sales form one row with a null key."""
    star = open_star(spark, source)
    return sales_share(star.sales, star.customers, "customer_key", "customer_key")


def product_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify sold product names as A, B or C by cumulative share of sales, for inventory planning.

    Class A is the smallest set of top sellers that reaches ``a_percent`` of sales, and B extends it to ``b_percent``.
    A product with negative net sales contributes nothing to the shares and falls in class C.
    """
    star = open_star(spark, source)
    measures = {"total_sales": "sales_amount"}
    product_totals = aggregate_by_dimension(
        star.sales, star.products, "product_key", ["product_name"], measures
    ).fillna(0)
    non_negative_sales = F.greatest("total_sales", F.lit(0))

    def is_preceding_share_below(percent: int) -> Column:
        return 100 * (F.col("so_far") - non_negative_sales) < percent * F.col(
            "final_so_far"
        )

    return add_running_totals(
        product_totals,
        [F.desc("total_sales"), "product_name"],
        {"so_far": non_negative_sales},
    ).select(
        "product_name",
        "total_sales",
        percentage("so_far", "final_so_far").alias("running_percentage"),
        F.when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )
