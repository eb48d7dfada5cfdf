"""Streaming sales aggregations by month, category and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_columns
from tallystar.functions.dates import month_start
from tallystar.operators.contributions import (
    ID_COLUMNS,
    contribution_aggregates,
    build_contributions,
)
from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.sources import files, scratch
from tallystar.sources.star import filter_dated
from tallystar.sources.stored import KeyedTable, VersionedTable
from tallystar.streaming.jobs import FeedJob, deduplicate_messages

_MONTHLY_SALES_SCHEMA = "order_date date, total_sales bigint, total_orders bigint, total_customers bigint, total_quantity bigint"
_CATEGORY_REVENUE_SCHEMA = (
    "window_start date, category string, order_lines bigint, total_revenue bigint"
)
_PRODUCT_TOTALS_SCHEMA = "sent_month date, product_name string, total_revenue bigint"
_LEADERBOARD_SCHEMA = (
    "sent_month date, sales_position int, product_name string, total_revenue bigint"
)


class MonthlySales(FeedJob):
    """Aggregate sales, quantity and exact distinct order and customer counts by order month.

    The result has only one row per month, so every batch overwrites it in full.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: files.PathLike) -> None:
        super().__init__(
            spark,
            folder,
            VersionedTable(spark, files.join(folder, "months"), _MONTHLY_SALES_SCHEMA),
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        lines = filter_dated(stream).withColumn("order_date", month_start("order_date"))
        return (
            build_contributions(lines, "order_date", ["sales_amount", "quantity"])
            .dropDuplicates(["order_date", *ID_COLUMNS])
            .groupBy("order_date")
            .agg(*contribution_aggregates())
        )

    def _store(self, batch: DataFrame, label: str) -> None:
        self.result.replace(batch, label)


class CategoryRevenue(FeedJob):
    """Aggregate line counts and revenue by category over sliding windows of ``days`` days, starting each midnight.

    Each batch is pre-aggregated by product and day before the dimension join, then by category and day before it
    is exploded into windows. This avoids extra work from skewed product keys and overlapping windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        products: DataFrame,
        days: int = 7,
    ) -> None:
        super().__init__(
            spark,
            folder,
            VersionedTable(
                spark, files.join(folder, "windows"), _CATEGORY_REVENUE_SCHEMA
            ),
        )
        self.products = products
        self.days = days

    def _changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(stream, "sent_at", "product_key", "sales_amount")

    def _store(self, batch: DataFrame, label: str) -> None:
        measures = {"order_lines": "lines", "total_revenue": "sales_amount"}
        lines = batch.withColumns(
            {"day": F.col("sent_at").cast("date"), "lines": F.lit(1)}
        )
        daily_totals = aggregate_by_dimension(
            lines, self.products, "product_key", ["category"], measures, per=["day"]
        )
        window_start = F.explode(
            F.array(*[F.date_sub("day", offset) for offset in range(self.days)])
        )
        windows = self.read().unionByName(
            daily_totals.select(
                window_start.alias("window_start"), "category", *measures
            )
        )
        self.result.replace(
            windows.groupBy("window_start", "category").agg(*sum_columns(*measures)),
            label,
        )


class TopProducts(FeedJob):
    """Maintain a leaderboard of the top ``n`` product names by revenue for each ``sent_at`` month.

    Refunds can drop a product out of the top ``n`` and let any other move up. Totals are therefore kept for all
    product names, and the leaderboard is recomputed from them for each month affected by a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        products: DataFrame,
        n: int = 5,
    ) -> None:
        super().__init__(
            spark,
            folder,
            KeyedTable(
                spark, files.join(folder, "board"), _LEADERBOARD_SCHEMA, ["sent_month"]
            ),
        )
        self.totals = KeyedTable(
            spark,
            files.join(folder, "totals"),
            _PRODUCT_TOTALS_SCHEMA,
            ["sent_month", "product_name"],
        )
        self.products = products
        self.n = n

    def _changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_messages(stream, "sent_at", "product_key", "sales_amount")

    def _store(self, batch: DataFrame, label: str) -> None:
        lines = batch.withColumn("sent_month", month_start("sent_at"))
        revenue = aggregate_by_dimension(
            lines,
            self.products,
            "product_key",
            ["product_name"],
            {"total_revenue": "sales_amount"},
            ["sent_month"],
        )
        rank_window = Window.partitionBy("sent_month").orderBy(
            F.desc("total_revenue"), "product_name"
        )
        with scratch.materialized(revenue, self.spark) as changes:
            self.totals.add(changes, label)
            # Totals are stored sorted by month, so filtering on literals lets the scan skip all other months.
            affected_months = changes.agg(F.collect_set("sent_month")).first()[0]
            leaderboard = (
                self.totals.read(F.col("sent_month").isin(affected_months))
                .withColumn("sales_position", F.row_number().over(rank_window))
                .filter(F.col("sales_position") <= self.n)
            )
            self.result.upsert(leaderboard, label)
