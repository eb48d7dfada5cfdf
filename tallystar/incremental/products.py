"""Product report measures, updated incrementally without rescanning all sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_columns
from tallystar.functions.dates import month_diff
from tallystar.functions.segments import DEFAULT_SEGMENT_RULES, SegmentRules
from tallystar.operators.contributions import (
    ID_COLUMNS,
    contribution_aggregates,
    build_contributions,
)
from tallystar.session import small_tasks
from tallystar.sources import files, scratch
from tallystar.sources.ledger import COMPACTED, Ledger
from tallystar.sources.star import filter_dated
from tallystar.sources.stored import KeyedTable

_JOURNAL_SCHEMA = """
    entry string, product_key bigint, message_id bigint, order_number string, customer_key bigint,
    first_sale_date date, last_sale_date date, sales_amount bigint, quantity bigint
"""
_REPORT_SCHEMA = """
    product_key bigint, first_sale_date date, last_sale_date date,
    total_orders bigint, total_customers bigint, total_sales bigint, total_quantity bigint
"""
_TOTAL_COLUMNS = ("total_orders", "total_customers", "total_sales", "total_quantity")


def _date_range_aggs() -> list[Column]:
    return [
        F.min("first_sale_date").alias("first_sale_date"),
        F.max("last_sale_date").alias("last_sale_date"),
    ]


def _with_entry_key(entries: DataFrame) -> DataFrame:
    """Add the ``entry`` key column. Keys sort by ID type and then value, which clusters recent messages and orders."""
    message_id, order_number, customer_key = (F.col(column) for column in ID_COLUMNS)
    key_prefix = (
        F.when(
            message_id.isNotNull(),
            F.concat(F.lit("m"), F.lpad(F.hex(message_id), 16, "0")),
        )
        .when(order_number.isNotNull(), F.concat(F.lit("o"), order_number))
        .when(customer_key.isNotNull(), F.concat(F.lit("c"), F.hex(customer_key)))
        .otherwise("start")
    )
    return entries.withColumn(
        "entry",
        F.concat(key_prefix, F.lit(" "), F.coalesce(F.hex("product_key"), F.lit(""))),
    )


class RunningProductReport:
    """Dated sales aggregated by fact product key, with exact distinct order and customer counts, in ``folder``.

    A journal records every message, order and customer seen for each product. Each batch appends only the
    entries missing from the journal, which are then aggregated and upserted into the report by product.
    The report checkpoints the last journal version it applied, so if a run is interrupted between the two steps,
    the next call applies the pending entries.
    """

    def __init__(self, spark: SparkSession, folder: files.PathLike) -> None:
        self.journal = Ledger(
            spark,
            files.join(folder, "journal"),
            _JOURNAL_SCHEMA,
            "entry",
            cuts=["m", "o"],
        )
        self.report = KeyedTable(
            spark, files.join(folder, "report"), _REPORT_SCHEMA, ["product_key"]
        )

    def start_from(self, sales: DataFrame) -> None:
        """Build the report from the fact table, unless it is already initialized."""
        if not self.journal.exists():
            order_lines = self._lines(sales).withColumn(
                "message_id", F.lit(None).cast("long")
            )
            # The initial rows cannot be redelivered, so they are aggregated into one entry per product.
            initial_totals = order_lines.groupBy("product_key").agg(
                *_date_range_aggs(), *sum_columns("sales_amount", "quantity")
            )
            contributions = build_contributions(
                order_lines, "product_key", []
            ).distinct()
            entries = contributions.unionByName(
                initial_totals, allowMissingColumns=True
            )
            with small_tasks(sales):
                self.journal.replace(
                    _with_entry_key(entries).to(self.journal.schema), "start"
                )
        self._catch_up()

    def add(self, batch: DataFrame) -> None:
        """Update the report with a batch from the sales feed."""
        measures = ["first_sale_date", "last_sale_date", "sales_amount", "quantity"]
        entries = build_contributions(self._lines(batch), "product_key", measures)
        with small_tasks(batch):
            self.journal.add_new(_with_entry_key(entries), "delivery")
        self._catch_up()
        # The report is now up to date, so the compacted journal contains no unapplied entries.
        self.journal.compact()

    def read(self, rules: SegmentRules = DEFAULT_SEGMENT_RULES) -> DataFrame:
        """Return the current report."""
        return self.report.read().select(
            "product_key",
            "last_sale_date",
            month_diff("first_sale_date", "last_sale_date").alias("lifespan"),
            *_TOTAL_COLUMNS,
            rules.product_segment("total_sales").alias("product_segment"),
        )

    @staticmethod
    def _lines(sales: DataFrame) -> DataFrame:
        return filter_dated(sales).withColumns(
            {
                "first_sale_date": F.col("order_date"),
                "last_sale_date": F.col("order_date"),
            }
        )

    def _catch_up(self) -> None:
        last_applied = int(
            (self.report.storage.last_label() or "0").removeprefix("journal-")
        )
        pending = [
            version
            for version in self.journal.current()
            if version.number > last_applied and version.label != COMPACTED
        ]
        if not pending:
            return
        entries = self.journal.read_versions(pending)
        increments = entries.groupBy("product_key").agg(
            *_date_range_aggs(), *contribution_aggregates()
        )
        with scratch.materialized(increments) as changes:
            by_product = (
                self.report.lookup(changes).unionByName(changes).groupBy("product_key")
            )
            self.report.upsert(
                by_product.agg(*_date_range_aggs(), *sum_columns(*_TOTAL_COLUMNS)),
                f"journal-{pending[-1].number}",
            )
