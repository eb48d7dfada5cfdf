"""Customer value rankings: Pareto analysis and RFM scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import percentage, sum_or_zero
from tallystar.functions.dates import as_of_sql
from tallystar.operators.ordering import add_running_totals
from tallystar.operators.quantiles import add_quantile_scores
from tallystar.sources.star import Source, filter_dated_with_customer, open_star


def customer_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by sales and compute cumulative shares to measure revenue concentration.

    On the row where ``running_percentage`` crosses 80, ``customer_percentage`` is the share of customers who
    generate 80% of revenue. Undated sales are included, and ties are broken by customer key.
    """
    customer_totals = (
        open_star(spark, source)
        .sales.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(sum_or_zero("sales_amount").alias("total_sales"))
    )
    ranked = add_running_totals(
        customer_totals,
        [F.desc("total_sales"), "customer_key"],
        {"sales_position": F.lit(1), "running_sales": F.col("total_sales")},
    )
    return ranked.select(
        "customer_key",
        "total_sales",
        "sales_position",
        "running_sales",
        percentage("running_sales", "final_running_sales").alias("running_percentage"),
        percentage("sales_position", "final_sales_position").alias(
            "customer_percentage"
        ),
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, as_of: date | None = None, levels: int = 5
) -> DataFrame:
    """Score each customer from 1 to ``levels`` on recency, frequency and monetary value; higher is better.

    Recency is relative to ``as_of``, which defaults to today. Ties get the same score, so the many customers
    with a single order are never split across levels.
    """
    customer_metrics = (
        filter_dated_with_customer(open_star(spark, source).sales)
        .groupBy("customer_key")
        .agg(
            F.datediff(F.expr(as_of_sql(as_of)), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count_distinct("order_number").alias("total_orders"),
            sum_or_zero("sales_amount").alias("total_sales"),
        )
    )
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("total_sales"),
    }
    return add_quantile_scores(customer_metrics, score_inputs, levels)
