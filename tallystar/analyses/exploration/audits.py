"""Audits of data quality issues in a star schema without enforced constraints, and their impact on reports.

Facts are aggregated to one row per key before being joined to a dimension, so these joins have no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.operators.dimensions import WEIGHT, join_dimension_to_totals
from tallystar.operators.stacking import union_by_name
from tallystar.schema import SALES
from tallystar.sources.star import Source, open_star


def star_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Run ten integrity checks and return checked and failed row counts for each. A row can fail multiple checks.

    - ``undated``, ``no_order_number``: the order date or order number is null.
    - ``amount_mismatch``: the sales amount does not equal quantity times price.
    - ``shipped_before_order``: the shipping date precedes the order date.
    - ``repeated_line``: a duplicate order line, excluding the first occurrence.
    - ``shared_order``: the order has more than one customer.
    - ``orphan_customer``, ``orphan_product``: the foreign key is null or missing from the dimension.
    - ``repeated_customer_key``, ``repeated_product_key``: a duplicate dimension key, excluding the first occurrence.
    """
    star = open_star(spark, source)
    row_count = F.col("count")
    expected_amount = F.col("quantity").cast("long") * F.col("price")
    line_checks = {
        "undated": F.when(F.col("order_date").isNull(), row_count),
        "no_order_number": F.when(F.col("order_number").isNull(), row_count),
        "amount_mismatch": F.when(F.col("sales_amount") != expected_amount, row_count),
        "shipped_before_order": F.when(
            F.col("shipping_date") < F.col("order_date"), row_count
        ),
        "repeated_line": row_count - 1,
    }
    orders = star.sales.groupBy("order_number").agg(
        F.count("*").alias("count"),
        (F.min("customer_key") < F.max("customer_key")).alias("is_shared"),
    )
    results = [
        _summarize_checks(star.sales.groupBy(*SALES.columns).count(), line_checks),
        _summarize_checks(
            orders,
            {
                "shared_order": F.when(
                    F.col("order_number").isNotNull() & F.col("is_shared"), row_count
                )
            },
        ),
    ]
    for entity, dimension in (("customer", star.customers), ("product", star.products)):
        key = f"{entity}_key"
        joined_counts = join_dimension_to_totals(
            star.sales.groupBy(key).count(), dimension, key, [key]
        )
        results += [
            _summarize_checks(
                joined_counts,
                {f"orphan_{entity}": F.when(F.col(key).isNull(), row_count)},
            ),
            _summarize_checks(
                dimension.groupBy(key).count(),
                {f"repeated_{key}": F.when(F.col(key).isNotNull(), row_count - 1)},
            ),
        ]
    return union_by_name(results)


def _summarize_checks(
    group_counts: DataFrame, failure_counts: dict[str, Column]
) -> DataFrame:
    """Return one summary row per check. Each input row represents ``count`` rows of the checked table."""
    totals = group_counts.agg(
        sum_or_zero("count").alias("checked_rows"),
        *[sum_or_zero(expr).alias(name) for name, expr in failure_counts.items()],
    )
    checks = totals.unpivot(
        "checked_rows", list(failure_counts), "check_name", "bad_rows"
    )
    return checks.select("check_name", "checked_rows", "bad_rows")


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each report's revenue against the fact table total.

    ``report_total = fact_total - undated_sales + repeated_key_sales``, because reports exclude undated sales
    and duplicate dimension keys cause join fan-out. ``orphan_sales`` is the portion of ``report_total``
    reported under a null key.
    """
    star = open_star(spark, source)
    customer_totals = _reconcile_totals(
        "report_customers", star.sales, star.customers, "customer_key"
    )
    return customer_totals.unionByName(
        _reconcile_totals("report_products", star.sales, star.products, "product_key")
    )


def _reconcile_totals(
    report_name: str, sales: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    sales_by_key = sales.groupBy(key).agg(
        sum_or_zero("sales_amount").alias("all_sales"),
        sum_or_zero(
            F.when(F.col("order_date").isNotNull(), F.col("sales_amount"))
        ).alias("dated_sales"),
    )
    dated_sales = F.col("dated_sales")
    return join_dimension_to_totals(sales_by_key, dimension, key, [key]).agg(
        F.lit(report_name).alias("report_name"),
        sum_or_zero("all_sales").alias("fact_total"),
        sum_or_zero(F.col("all_sales") - dated_sales).alias("undated_sales"),
        sum_or_zero(dated_sales * (F.col(WEIGHT) - 1)).alias("repeated_key_sales"),
        sum_or_zero(F.when(F.col(key).isNull(), dated_sales)).alias("orphan_sales"),
        sum_or_zero(dated_sales * F.col(WEIGHT)).alias("report_total"),
    )


def keys_without_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers and products with no sales. These do not appear in any ranking or report."""
    star = open_star(spark, source)
    customers = _find_unsold_entities(
        "customer", star.sales, star.customers, "create_date"
    )
    return customers.unionByName(
        _find_unsold_entities("product", star.sales, star.products, "start_date")
    )


def _find_unsold_entities(
    entity: str, sales: DataFrame, dimension: DataFrame, start_date_col: str
) -> DataFrame:
    key = f"{entity}_key"
    dimension_keys = (
        dimension.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("listed_rows"),
            F.min(start_date_col).alias("listed_since"),
        )
    )
    unmatched = dimension_keys.join(sales.select(key).distinct(), key, "anti")
    return unmatched.select(
        F.lit(entity).alias("entity"),
        F.col(key).alias("entity_key"),
        "listed_rows",
        "listed_since",
    )
