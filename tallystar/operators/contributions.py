"""Exact distinct counts that can be maintained incrementally.

Sums are additive as order lines arrive, but distinct counts are not. Each line is therefore exploded into three
contributions to its group: the line itself, its order and its customer. Once the contributions are deduplicated,
every measure is a plain sum or count. Deduplication also drops redelivered messages, which handles
at-least-once delivery. The deduplication key includes the counted value, so a hot group spans many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Deduplication key within a group. Exactly one of these columns is non-null in each contribution.
ID_COLUMNS = ("message_id", "order_number", "customer_key")


def build_contributions(
    order_lines: DataFrame, group_col: str, measures: Sequence[str]
) -> DataFrame:
    """Explode a batch or stream into contributions, keeping duplicates. Only line-level rows carry ``measures``."""
    kind = F.col("_kind")
    exploded = order_lines.withColumn(
        "_kind", F.explode(F.array(*[F.lit(column) for column in ID_COLUMNS]))
    ).select(
        group_col,
        *[F.when(kind == column, F.col(column)).alias(column) for column in ID_COLUMNS],
        *[
            F.when(kind == "message_id", F.col(column)).alias(column)
            for column in measures
        ],
    )
    return exploded.dropna(how="all", subset=ID_COLUMNS)


def contribution_aggregates() -> list[Column]:
    """Return aggregates for sales, distinct orders, distinct customers and units over deduplicated contributions."""
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.count("order_number").alias("total_orders"),
        F.count("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
    ]
