"""Approximate distinct counts, quantiles and frequent products over dated sales.

Each task partially aggregates its rows into sketches before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_columns
from tallystar.operators.sketches import approx_frequent_values, sketch_bucket
from tallystar.sources import files
from tallystar.sources.results import Results
from tallystar.sources.star import Source, filter_dated, open_star

# A HyperLogLog sketch has up to 2^14 registers (8 KB) and a standard error of 0.8%. Below about a thousand
# distinct values, it is much smaller and nearly exact.
HLL_PRECISION = 14

ORDER_VALUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Sketch counters per potential frequent product. With 50, the count error is under 3% of the support threshold.
COUNTERS_PER_FREQUENT_PRODUCT = 50


def _reach_sketch_aggs() -> list[Column]:
    # HLL sketches ignore empty strings, which are valid order numbers. Add a prefix so they are counted.
    prefixed_order_number = F.concat(F.lit("#"), "order_number")
    return [
        F.hll_sketch_agg("customer_key", HLL_PRECISION).alias("customers"),
        F.hll_sketch_agg(prefixed_order_number, HLL_PRECISION).alias("orders"),
    ]


def monthly_reach_summaries(sales: DataFrame) -> DataFrame:
    """Return one bounded-size row per ``order_month`` with its line count and customer and order HLL sketches."""
    return (
        filter_dated(sales)
        .select(
            "*", F.trunc("order_date", "month").alias("order_month"), sketch_bucket()
        )
        .groupBy("order_month", "lane")
        .agg(F.count("*").alias("order_lines"), *_reach_sketch_aggs())
        .groupBy("order_month")
        .agg(
            *sum_columns("order_lines"),
            *[
                F.hll_union_agg(sketch).alias(sketch)
                for sketch in ("customers", "orders")
            ],
        )
    )


def merged_reach_aggs() -> list[Column]:
    """Return aggregate expressions that merge any set of ``monthly_reach_summaries`` rows into period metrics."""
    return [
        F.sum("order_lines").alias("order_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    ]


def approx_distinct_rollup(
    spark: SparkSession, source: Source, output: files.PathLike | None = None
) -> DataFrame:
    """Estimate distinct customer and order counts by month, by year and overall.

    All metrics are derived from monthly summaries, which are stored in ``output`` as ``monthly_reach``. Use
    ``merged_reach_aggs`` on them to query any other range of months without rescanning sales.
    """
    summaries = Results(spark, output).store(
        "monthly_reach", monthly_reach_summaries(open_star(spark, source).sales)
    )
    grain = F.array(F.lit("month"), F.lit("year"), F.lit("all"))[
        F.bit_count(F.grouping_id())
    ]
    periods = (
        summaries.withColumn("order_year", F.trunc("order_month", "year"))
        .rollup("order_year", "order_month")
        .agg(grain.alias("grain"), *merged_reach_aggs())
    )
    period_start = F.coalesce("order_month", "order_year").alias("period_start")
    return periods.select(
        "grain", period_start, "order_lines", "approx_customers", "approx_orders"
    )


def approx_product_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact sales and approximate distinct customers and orders for each product key in the fact table.

    This shuffles sketches once, whereas the product report's exact counts shuffle full key pairs twice.
    """
    product_sketches = (
        filter_dated(open_star(spark, source).sales)
        .groupBy("product_key")
        .agg(F.sum("sales_amount").alias("total_sales"), *_reach_sketch_aggs())
    )
    return product_sketches.select(
        "product_key",
        "total_sales",
        F.hll_sketch_estimate("customers").alias("approx_customers"),
        F.hll_sketch_estimate("orders").alias("approx_orders"),
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order value quantiles per year to show the distribution that an average hides.

    An order is assigned to the year of its earliest line. Lines with a null order number, date or amount are excluded.
    """
    orders = (
        open_star(spark, source)
        .sales.filter(
            "order_number IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL"
        )
        .groupBy("order_number")
        .agg(
            F.year(F.min("order_date")).alias("order_year"),
            F.sum("sales_amount").alias("order_value"),
        )
    )
    quantiles = F.percentile_approx(
        "order_value", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    yearly_stats = orders.groupBy("order_year").agg(
        F.count("*").alias("total_orders"), quantiles.alias("quantiles")
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    ]
    return yearly_stats.select("order_year", "total_orders", *quantile_cols)


def approx_frequent_products(
    spark: SparkSession, source: Source, inverse_support: int = 200
) -> DataFrame:
    """Find products that appear on at least ``1 / inverse_support`` of each year's order lines.

    A frequent-items sketch avoids keeping a counter for every product. It never underestimates, so there are no
    false negatives regardless of row order. Products just below the threshold may be false positives.
    """
    sales = filter_dated(open_star(spark, source).sales).withColumn(
        "order_year", F.year("order_date")
    )
    num_counters = COUNTERS_PER_FREQUENT_PRODUCT * inverse_support
    return (
        approx_frequent_values(
            sales, "order_year", "product_key", 2 * inverse_support, num_counters
        )
        .withColumnsRenamed(
            {"group_rows": "year_lines", "estimated_rows": "approx_lines"}
        )
        .filter(F.col("approx_lines") * inverse_support >= F.col("year_lines"))
        .select("order_year", "product_key", "year_lines", "approx_lines")
    )
