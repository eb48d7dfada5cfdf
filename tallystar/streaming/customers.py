"""Streaming customer segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analyses.reports.segments import spending_history
from tallystar.functions.dates import month_diff, month_diff_sql
from tallystar.functions.segments import DEFAULT_SEGMENT_RULES, SegmentRules
from tallystar.sources import files, scratch
from tallystar.sources.stored import KeyedTable, VersionedTable
from tallystar.streaming.jobs import FeedJob, deduplicate_messages

_HISTORY_SCHEMA = (
    "customer_key bigint, spending bigint, first_order_date date, last_order_date date"
)
_CUSTOMER_SEGMENTS_SCHEMA = """
    customer_key bigint, total_spending bigint, last_order_date date, lifespan int,
    previous_segment string, customer_segment string
"""


class CustomerSegments(FeedJob):
    """Maintain the spending, lifespan and segment of each customer in the feed, including their warehouse history.

    ``previous_segment`` is computed from the history alone and is null for customers with no history. The history
    is loaded into the streaming state once, in the first batch. Later batches update only the state of their own
    customers and need no table lookup.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        rules: SegmentRules = DEFAULT_SEGMENT_RULES,
    ) -> None:
        customers = KeyedTable(
            spark,
            files.join(folder, "customers"),
            _CUSTOMER_SEGMENTS_SCHEMA,
            ["customer_key"],
        )
        super().__init__(spark, folder, customers)
        self.history = VersionedTable(
            spark, files.join(folder, "history"), _HISTORY_SCHEMA
        )
        self.rules = rules

    def start_from(self, sales: DataFrame) -> None:
        """Initialize the per-customer history from ``sales`` if it is missing. Call before the stream first starts."""
        if not self.history.exists():
            self.history.replace(spending_history(sales, "customer_key"), "start")

    def _changes(self, stream: DataFrame) -> DataFrame:
        valid_lines = stream.filter(F.col("customer_key").isNotNull())
        lines = deduplicate_messages(
            valid_lines, "customer_key", "order_date", "sales_amount"
        )
        history = self._history_as_stream().withColumn(
            "previous_segment",
            self.rules.customer_segment(
                month_diff_sql("first_order_date", "last_order_date"), "spending"
            ),
        )
        first_order_sql = "min(coalesce(order_date, first_order_date))"
        last_order_sql = "max(coalesce(order_date, last_order_date))"
        return (
            lines.unionByName(history, allowMissingColumns=True)
            .groupBy("customer_key")
            .agg(
                F.sum(F.coalesce("sales_amount", "spending")).alias("total_spending"),
                F.expr(last_order_sql).alias("last_order_date"),
                month_diff(first_order_sql, last_order_sql).alias("lifespan"),
                F.max("previous_segment").alias("previous_segment"),
                F.count("message_id").alias("messages"),
            )
            .filter(F.col("messages") > 0)
            .withColumn(
                "customer_segment",
                self.rules.customer_segment("lifespan", "total_spending"),
            )
        )

    def _history_as_stream(self) -> DataFrame:
        if not self.history.exists():
            self.history.replace(self.history.read(), "none")
        return self.spark.readStream.schema(_HISTORY_SCHEMA).parquet(
            self.history.current()[0].folder
        )

    def _store(self, batch: DataFrame, label: str) -> None:
        with scratch.materialized(batch, self.spark) as changes:
            self.result.upsert(changes, label)
