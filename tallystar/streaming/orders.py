"""Streaming order totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.bursts import merge_sessions, aggregate_partial_sessions
from tallystar.sources import files, scratch
from tallystar.sources.stored import KeyedTable
from tallystar.streaming.jobs import FeedJob, deduplicate_messages

_ORDER_TOTALS_SCHEMA = """
    order_number string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz,
    order_lines bigint, order_value bigint, total_quantity bigint
"""


class OrderTotals(FeedJob):
    """Sessionize the feed's lines into order totals. A new session starts after inactivity longer than ``gap``.

    Spark's session windows either drop late data or re-emit every session in each batch. Here a batch reads and
    replaces only the sessions of its own orders, so an arbitrarily late line can still extend a session or
    merge two. Totals are clustered by order number, so a batch of recent orders skips the files of older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(
            spark,
            folder,
            KeyedTable(
                spark,
                files.join(folder, "totals"),
                _ORDER_TOTALS_SCHEMA,
                ["order_number"],
            ),
        )
        self.gap = gap

    def _changes(self, stream: DataFrame) -> DataFrame:
        valid_lines = stream.filter(F.col("order_number").isNotNull())
        return deduplicate_messages(
            valid_lines, "order_number", "sent_at", "sales_amount", "quantity"
        )

    def _store(self, batch: DataFrame, label: str) -> None:
        measures = {
            "order_lines": F.lit(1),
            "order_value": F.col("sales_amount"),
            "total_quantity": F.col("quantity"),
        }
        partial_sessions = aggregate_partial_sessions(
            batch, "order_number", "sent_at", self.gap, measures
        )
        with scratch.materialized(partial_sessions, self.spark) as changes:
            sessions = self.result.lookup(changes).unionByName(changes)
            self.result.upsert(
                merge_sessions(sessions, "order_number", "sent_at", self.gap), label
            )
