"""Top-level business KPIs. On empty tables, counts are 0, and sums and averages are null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import int_avg
from tallystar.operators.stacking import combine_single_rows
from tallystar.sources.star import Source, StarTables, open_star

# Maps each metric column to its row label in the KPI table.
KPI_NAMES = {
    "total_sales": "Total Sales",
    "total_quantity": "Total Quantity",
    "avg_price": "Average Price",
    "total_orders": "Total Orders",
    "product_names": "Total Products",
    "total_customers": "Total Customers",
}


def compute_sales_metrics(sales: DataFrame) -> DataFrame:
    """Compute all fact table metrics in a single row. Spark prunes any aggregates that are not selected."""
    return sales.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        int_avg("price").alias("avg_price"),
        F.count("order_number").alias("order_lines"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("ordering_customers"),
    )


def total_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return total revenue."""
    return compute_sales_metrics(open_star(spark, source).sales).select("total_sales")


def total_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return total units sold."""
    return compute_sales_metrics(open_star(spark, source).sales).select(
        "total_quantity"
    )


def average_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average order line price as an integer, not weighted by quantity."""
    return compute_sales_metrics(open_star(spark, source).sales).select("avg_price")


def order_line_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines with a non-null order number. Divide by ``order_count`` for the average order size."""
    return compute_sales_metrics(open_star(spark, source).sales).select(
        F.col("order_lines").alias("total_orders")
    )


def order_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct order numbers."""
    return compute_sales_metrics(open_star(spark, source).sales).select("total_orders")


def ordering_customer_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct customer keys in sales. Orphan keys are included, so this can exceed ``customer_count``."""
    return compute_sales_metrics(open_star(spark, source).sales).select(
        F.col("ordering_customers").alias("total_customers")
    )


def product_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count product dimension rows with a non-null name. Versions that share a name are counted separately."""
    return open_star(spark, source).products.agg(
        F.count("product_name").alias("total_products")
    )


def customer_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer dimension rows with a non-null key, including customers with no orders."""
    return open_star(spark, source).customers.agg(
        F.count("customer_key").alias("total_customers")
    )


def kpi_summary(
    spark: SparkSession, source: Source, metrics: DataFrame | None = None
) -> DataFrame:
    """Return the six KPIs as rows of ``measure_name`` and ``measure_value``, scanning each table once.

    ``Total Products`` counts distinct names, so multiple versions of a product count once. Pass an existing
    ``compute_sales_metrics`` result as ``metrics`` to reuse it.
    """
    star = open_star(spark, source)
    product_name_count = star.products.agg(
        F.count_distinct("product_name").alias("product_names")
    )
    kpis = combine_single_rows(
        _get_or_compute_metrics(star, metrics),
        product_name_count,
        customer_count(spark, star),
    )
    return kpis.withColumnsRenamed(KPI_NAMES).unpivot(
        [], list(KPI_NAMES.values()), "measure_name", "measure_value"
    )


def headline_measures(
    spark: SparkSession, source: Source, metrics: DataFrame | None = None
) -> DataFrame:
    """Return the eight top-level metrics as columns of a single row, scanning each table once.

    Pass an existing ``compute_sales_metrics`` result as ``metrics`` to reuse it.
    """
    star = open_star(spark, source)
    kpis = combine_single_rows(
        _get_or_compute_metrics(star, metrics),
        product_count(spark, star),
        customer_count(spark, star),
    )
    return kpis.select(*kpis.drop("ordering_customers").columns, "ordering_customers")


def _get_or_compute_metrics(star: StarTables, metrics: DataFrame | None) -> DataFrame:
    return compute_sales_metrics(star.sales) if metrics is None else metrics
