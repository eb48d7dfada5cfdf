"""Customer, product and sales metrics grouped by a single attribute, in descending order of the metric.

Strings are compared exactly, and nulls form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import int_avg, sum_or_zero
from tallystar.functions.text import normalize_text
from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.sources.star import Source, StarTables, open_star

CUSTOMER_NAME_COLUMNS = ["customer_key", "first_name", "last_name"]
REVENUE = {"total_revenue": "sales_amount"}
SOLD_ITEMS = {"total_sold_items": "quantity"}


def breakdown(
    df: DataFrame, group_col: str, output_col: str, agg_expr: Column
) -> DataFrame:
    """Aggregate by ``group_col`` and sort by the result in descending order."""
    return (
        df.groupBy(group_col)
        .agg(agg_expr.alias(output_col))
        .orderBy(F.desc(output_col))
    )


def customers_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers in the dimension table by country."""
    return breakdown(
        open_star(spark, source).customers,
        "country",
        "total_customers",
        F.count("customer_key"),
    )


def customers_by_gender(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers in the dimension table by gender."""
    return breakdown(
        open_star(spark, source).customers,
        "gender",
        "total_customers",
        F.count("customer_key"),
    )


def products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count products in the dimension table by category."""
    return breakdown(
        open_star(spark, source).products,
        "category",
        "total_products",
        F.count("product_key"),
    )


def average_cost_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average cost per category in the product dimension, as an integer."""
    return breakdown(
        open_star(spark, source).products, "category", "avg_cost", int_avg("cost")
    )


def revenue_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Sum revenue by category. Orphan sales and uncategorized products both fall in the null group."""
    star = open_star(spark, source)
    revenue = aggregate_by_dimension(
        star.sales, star.products, "product_key", ["category"], REVENUE
    )
    return revenue.orderBy(F.desc("total_revenue"))


def customer_revenue(star: StarTables) -> DataFrame:
    """Return the same rows as ``revenue_by_customer``, unsorted."""
    return aggregate_by_dimension(
        star.sales, star.customers, "customer_key", CUSTOMER_NAME_COLUMNS, REVENUE
    )


def revenue_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name and revenue of each customer with sales. Orphan sales form one row with a null key and name."""
    # Including the key in the sort avoids partition skew when many customers have the same low revenue.
    return customer_revenue(open_star(spark, source)).orderBy(
        F.desc("total_revenue"), "customer_key"
    )


def items_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units sold by customer country."""
    star = open_star(spark, source)
    units_sold = aggregate_by_dimension(
        star.sales, star.customers, "customer_key", ["country"], SOLD_ITEMS
    )
    return units_sold.orderBy(F.desc("total_sold_items"))


def country_sales_ignoring_case(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate customers, revenue and units sold by country, emulating a case-insensitive collation.

    Values that differ only in case or trailing spaces are grouped under their lowercase form, and
    ``spellings`` counts the variants. Countries without sales are included. The result is unsorted.
    """
    star = open_star(spark, source)
    customer_counts = star.customers.groupBy("country").agg(
        F.count("customer_key").alias("total_customers")
    )
    sales_totals = aggregate_by_dimension(
        star.sales, star.customers, "customer_key", ["country"], REVENUE | SOLD_ITEMS
    )
    return (
        customer_counts.withColumn("spelling", F.col("country"))
        .unionByName(sales_totals, allowMissingColumns=True)
        .groupBy(normalize_text("country").alias("country"))
        .agg(
            F.count("spelling").alias("spellings"),
            sum_or_zero("total_customers").alias("total_customers"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_sold_items").alias("total_sold_items"),
        )
    )
