"""Customer and product counts by segment, and sales by customer and product segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analyses.measures.breakdowns import breakdown
from tallystar.analyses.reports.entities import customer_report
from tallystar.functions.arithmetic import int_div, sum_columns
from tallystar.functions.dates import month_diff, month_diff_sql
from tallystar.functions.segments import DEFAULT_SEGMENT_RULES, SegmentRules
from tallystar.operators.dimensions import WEIGHT, join_dimension_to_totals
from tallystar.operators.joins import lookup_join, plan_salting
from tallystar.session import small_tasks
from tallystar.sources.scratch import materialize, materialize_all
from tallystar.sources.star import Source, filter_dated, open_star


def spending_history(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the customer segmentation inputs: ``spending``, ``first_order_date`` and ``last_order_date``."""
    return sales.groupBy(*keys).agg(
        F.sum("sales_amount").alias("spending"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def product_cost_segments(
    spark: SparkSession, source: Source, rules: SegmentRules = DEFAULT_SEGMENT_RULES
) -> DataFrame:
    """Count products in the dimension by cost range, highest count first."""
    products = open_star(spark, source).products.withColumn(
        "cost_range", rules.cost_range("cost")
    )
    return breakdown(products, "cost_range", "total_products", F.count("product_key"))


def customer_segments(
    spark: SparkSession, source: Source, rules: SegmentRules = DEFAULT_SEGMENT_RULES
) -> DataFrame:
    """Count VIP, regular and new customers, largest segment first.

    Unlike in the customer report, undated sales count toward a customer's spending. Orphan sales are segmented
    as one group but not counted as a customer, so a segment can have a count of 0.
    """
    star = open_star(spark, source)
    history = spending_history(star.sales, "customer_key")
    customers = (
        join_dimension_to_totals(
            history, star.customers, "customer_key", ["customer_key"]
        )
        .groupBy("customer_key")
        .agg(
            F.sum(F.col("spending") * F.col(WEIGHT)).alias("spending"),
            month_diff("min(first_order_date)", "max(last_order_date)").alias(
                "lifespan"
            ),
        )
        .withColumn("customer_segment", rules.customer_segment("lifespan", "spending"))
    )
    return breakdown(
        customers, "customer_segment", "total_customers", F.count("customer_key")
    )


def sales_by_age_group(
    spark: SparkSession,
    source: Source,
    as_of: date | None = None,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Aggregate the customer report by age group and segment, excluding orphan sales."""
    star = open_star(spark, source)
    with small_tasks(star.sales):
        return materialize(
            customer_report(spark, star, as_of, rules)
            .filter(F.col("customer_key").isNotNull())
            .groupBy("age_group", "customer_segment")
            .agg(
                F.count("*").alias("total_customers"),
                *sum_columns("total_orders", "total_sales"),
            )
            .withColumn(
                "sales_per_customer",
                int_div(F.col("total_sales"), F.col("total_customers")),
            )
        )


def segment_sales_matrix(
    spark: SparkSession, source: Source, rules: SegmentRules = DEFAULT_SEGMENT_RULES
) -> DataFrame:
    """Return sales and distinct order, customer and product counts by customer segment and product segment.

    Each fact key is segmented using all its dated sales. The matrix covers order lines where both keys are non-null.
    """
    sales = filter_dated(open_star(spark, source).sales)
    customer_segment = rules.customer_segment(
        month_diff_sql("min(order_date)", "max(order_date)"), "sum(sales_amount)"
    )
    with small_tasks(sales):
        customers, products = materialize_all(
            sales.groupBy("customer_key").agg(
                customer_segment.alias("customer_segment")
            ),
            sales.groupBy("product_key").agg(
                rules.product_segment("sum(sales_amount)").alias("product_segment")
            ),
        )
        lines = sales
        for key, segments in (("customer_key", customers), ("product_key", products)):
            lines = lookup_join(
                lines,
                segments,
                key,
                "inner",
                salting=plan_salting(sales, segments, [key]),
            )
        matrix = lines.groupBy("customer_segment", "product_segment").agg(
            F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("order_number").alias("total_orders"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.count_distinct("product_key").alias("total_products"),
        )
        return materialize(matrix)
