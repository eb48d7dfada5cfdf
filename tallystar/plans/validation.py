"""Validate export files before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.operators.stacking import union_by_name
from tallystar.plans.loading import ExportFolders
from tallystar.schema import Table
from tallystar.sources import files
from tallystar.sources.exports import (
    HEADER,
    OUTCOME,
    REJECTION_REASONS,
    REJECTED,
    REJECTED_LINE_SCHEMA,
    VALID,
    read_export,
)
from tallystar.sources.lines import list_skipped_files
from tallystar.sources.outbox import resolve_export_folder
from tallystar.sources.results import Results
from tallystar.sources.scratch import materialize, release
from tallystar.sources.warehouse import Warehouse


def validate_export_files(
    spark: SparkSession, exports: ExportFolders, output: files.PathLike | None = None
) -> DataFrame:
    """Count each file's lines by first rejection reason and report whether a strict load would accept the file.

    Per-file summaries are written to ``output`` as ``export_files``, and invalid lines, with their file name and
    reason, as ``rejected_lines``. Files skipped because of their names have null counts and are not accepted.
    """
    exports = ExportFolders(
        *(resolve_export_folder(spark, folder, table) for _, table, folder in exports)
    )
    outcome = F.col(OUTCOME)
    validated_exports = [
        read_export(spark, folder, table).select(
            F.lit(name).alias("source"), OUTCOME, *REJECTED_LINE_SCHEMA.fieldNames()
        )
        for name, table, folder in exports
    ]
    # Materialize so the exports are read once. The result is small because valid lines keep only their file name.
    lines = materialize(union_by_name(validated_exports), spark)
    file_summaries = lines.groupBy("source", "file_name").agg(
        F.count_if(outcome != HEADER).alias("data_lines"),
        *[
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ],
        F.count_if(outcome == VALID).alias("valid_lines"),
        (F.count_if(outcome == REJECTED) == 0).alias("accepted"),
    )
    if skipped_files := [
        (name, path, False)
        for name, _, folder in exports
        for path in list_skipped_files(spark, folder)
    ]:
        skipped_summaries = spark.createDataFrame(
            skipped_files, "source string, file_name string, accepted boolean"
        )
        file_summaries = file_summaries.unionByName(
            skipped_summaries, allowMissingColumns=True
        )
    results = Results(spark, output)
    results.write(
        {
            "export_files": file_summaries,
            "rejected_lines": lines.filter(outcome == REJECTED).drop(OUTCOME),
        }
    )
    release(lines)
    return results.read("export_files")


def preview_load(
    warehouse: Warehouse, table: Table, folder: files.PathLike
) -> DataFrame:
    """Dry-run a load of ``folder`` into ``table`` and return a one-row summary of changes. Nothing is written.

    A load is a full overwrite, so a truncated export shows up as a high ``removed_rows`` count. Rows are compared on
    all columns and duplicates count separately. An updated row counts as one removed and one added.
    """
    folder = resolve_export_folder(warehouse.spark, folder, table)
    outcome = F.col(OUTCOME)
    existing_count = F.col("stored")
    incoming_count = F.col("arriving")
    row_counts = (
        union_by_name(
            [read_export(warehouse.spark, folder, table), warehouse.table(table)]
        )
        .groupBy(*table.columns)
        .agg(
            F.count_if(outcome.isNull()).alias("stored"),
            F.count_if(outcome == VALID).alias("arriving"),
            F.count_if(outcome == REJECTED).alias("rejected"),
        )
    )
    unchanged_count = F.least(existing_count, incoming_count)
    return row_counts.agg(
        F.lit(table.name).alias("table_name"),
        sum_or_zero(unchanged_count).alias("unchanged_rows"),
        sum_or_zero(incoming_count - unchanged_count).alias("added_rows"),
        sum_or_zero(existing_count - unchanged_count).alias("removed_rows"),
        sum_or_zero("rejected").alias("rejected_lines"),
    )
