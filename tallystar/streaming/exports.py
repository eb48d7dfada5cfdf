"""Streaming ingestion of sales export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.schema import SALES
from tallystar.sources import files
from tallystar.sources.exports import (
    OUTCOME,
    REJECTED,
    REJECTED_LINE_SCHEMA,
    VALID,
    validate_lines,
    validated_schema,
)
from tallystar.sources.lines import stream_lines
from tallystar.sources.stored import VersionedTable
from tallystar.streaming.jobs import FILES_PER_BATCH, StreamJob


class SalesFileLoader(StreamJob):
    """Append each incoming export file to a fact table exactly once.

    Valid rows and rejected lines are stored in a single write, so a batch commits both or neither.
    """

    def __init__(self, spark: SparkSession, folder: files.PathLike) -> None:
        super().__init__(
            spark,
            folder,
            VersionedTable(spark, files.join(folder, "lines"), validated_schema(SALES)),
        )

    def watch(
        self, input_dir: files.PathLike, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream lines from the export files arriving in ``input_dir`` and its subdirectories."""
        return stream_lines(self.spark, input_dir, files_per_batch)

    def read(self) -> DataFrame:
        """Return the valid rows with their source ``file_name``."""
        return (
            self.result.read()
            .filter(F.col(OUTCOME) == VALID)
            .select(*SALES.columns, "file_name")
        )

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines with their file name and rejection reason."""
        return (
            self.result.read()
            .filter(F.col(OUTCOME) == REJECTED)
            .select(*REJECTED_LINE_SCHEMA.fieldNames())
        )

    def file_receipt(self) -> DataFrame:
        """Return the loaded row count, total sales and order date range for each file."""
        by_file = self.read().groupBy("file_name")
        return by_file.agg(
            F.count("*").alias("loaded_rows"),
            F.sum("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )

    def _store(self, batch: DataFrame, label: str) -> None:
        self.result.append(validate_lines(batch, SALES), label)
