"""Data-driven customer segmentation, as an alternative to fixed thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.functions.dates import as_of_sql, month_diff
from tallystar.models.features import clipped_log1p
from tallystar.models.kmeans import assign_clusters
from tallystar.sources.scratch import materialize
from tallystar.sources.star import Source, filter_dated_with_customer, open_star


def customer_clusters(
    spark: SparkSession, source: Source, as_of: date | None = None, k: int = 4
) -> DataFrame:
    """Assign customers with purchases to ``k`` clusters by orders, sales, lifespan and recency on ``as_of``.

    Orders and sales are log-transformed so that a few large accounts do not each form their own cluster. All four
    features are standardized so that none dominates because of its scale. Cluster IDs are arbitrary.
    """
    customers = materialize(
        filter_dated_with_customer(open_star(spark, source).sales)
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_number").alias("total_orders"),
            sum_or_zero("sales_amount").alias("total_sales"),
            month_diff("min(order_date)", "max(order_date)").alias("lifespan"),
            month_diff("max(order_date)", as_of_sql(as_of)).alias("recency"),
        )
    )
    features = [
        clipped_log1p("total_orders"),
        clipped_log1p("total_sales"),
        F.col("lifespan"),
        F.col("recency"),
    ]
    feature_stats = customers.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    return assign_clusters(
        customers, "customer_key", scaled_features, k, "cluster", starts=2
    )
