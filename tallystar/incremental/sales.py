"""An append-only fact table loaded incrementally from the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallystar.schema import SALES
from tallystar.sources import files
from tallystar.sources.ledger import Ledger
from tallystar.sources.stored import VersionedTable


class GrowingSales:
    """The fact table in ``folder``, stored as an initial snapshot plus appended rows keyed by ``message_id``."""

    def __init__(self, spark: SparkSession, folder: files.PathLike) -> None:
        self.start = VersionedTable(spark, files.join(folder, "start"), SALES.schema)
        message_schema = SALES.schema.add("message_id", LongType())
        self.added = Ledger(
            spark, files.join(folder, "added"), message_schema, "message_id"
        )

    def start_from(self, sales: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        if not self.start.exists():
            self.start.replace(sales.select(*SALES.columns), "start")

    def add(self, batch: DataFrame) -> None:
        """Append new messages, deduplicated by ``message_id``. Identical rows with different IDs are separate sales.

        Only stored IDs near those in the batch are read, and none are shuffled, regardless of order date.
        """
        self.added.add_new(batch, "delivery")
        self.added.compact()

    def read(self) -> DataFrame:
        """Return all rows with the ``Star.sales`` schema that the analyses expect."""
        return self.start.read().unionByName(self.added.read().drop("message_id"))

    def monthly_receipt(self) -> DataFrame:
        """Return control totals by order month: stored rows, rows appended from the feed, sales and quantity."""
        sales = self.start.read().unionByName(
            self.added.read(), allowMissingColumns=True
        )
        by_month = sales.groupBy(F.trunc("order_date", "month").alias("order_month"))
        return by_month.agg(
            F.count("*").alias("stored_rows"),
            F.count("message_id").alias("added_rows"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
