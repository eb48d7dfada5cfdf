"""Load the warehouse from export files.

A load parses and validates each line in a single pass, without a shuffle, and writes both valid rows and
rejected lines. The table location is updated only after the write completes.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.stacking import union_by_name
from tallystar.schema import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES, Table
from tallystar.session import run_concurrently
from tallystar.sources import files
from tallystar.sources.exports import (
    HEADER,
    OUTCOME,
    REJECTED,
    REJECTED_LINE_SCHEMA,
    VALID,
    read_export,
)
from tallystar.sources.lines import has_files, list_skipped_files
from tallystar.sources.outbox import resolve_export_folder
from tallystar.sources.warehouse import TableLocations, Warehouse

log = logging.getLogger(__name__)

# Maximum number of files listed in an error message.
MAX_REPORTED_FILES = 10


@dataclass(frozen=True)
class ExportFolders:
    """Export folder paths for the three star schema tables."""

    customers: files.PathLike
    products: files.PathLike
    sales: files.PathLike

    @classmethod
    def below(cls, root: files.PathLike) -> ExportFolders:
        """Return the ``customers``, ``products`` and ``sales`` subfolders of ``root``."""
        return cls(
            files.join(root, "customers"),
            files.join(root, "products"),
            files.join(root, "sales"),
        )

    def __iter__(self) -> Iterator[tuple[str, Table, files.PathLike]]:
        """Yield the name, table and folder of each export."""
        yield "customers", CUSTOMERS, self.customers
        yield "products", PRODUCTS, self.products
        yield "sales", SALES, self.sales


class ExportRefused(ValueError):
    """A strict load found an invalid line, an unreadable file, or no files. The warehouse is unchanged."""


def load_table(
    warehouse: Warehouse, table: Table, folder: files.PathLike, strict: bool = False
) -> DataFrame:
    """Overwrite ``table`` with the valid lines from the files in ``folder`` and return the loaded rows.

    Invalid lines are quarantined in ``warehouse.rejected_lines(table)``. Files whose names start with ``_`` or ``.``
    cannot be read and are logged. With ``strict``, an invalid line, a skipped file or an empty folder raises
    ``ExportRefused`` instead.
    """
    warehouse.switch_to(
        {table: _stage_export(warehouse, table, folder, strict, resume=False)}
    )
    return warehouse.table(table)


def rebuild_warehouse(
    warehouse: Warehouse,
    exports: ExportFolders,
    strict: bool = False,
    resume: bool = False,
    drop_managed: bool = False,
) -> None:
    """Drop the warehouse namespace and all its objects, then recreate and load the three tables.

    All three exports are staged before anything is dropped, so a failed load leaves the existing warehouse intact.
    With ``resume``, an export staged by a previous resumable run is reused if its files are unchanged.

    The warehouse never creates managed tables itself. With ``drop_managed``, any in the namespace are dropped and
    their files moved to the warehouse's ``_dropped`` folder. Otherwise they raise ``NamespaceInUse`` before any
    export is read. Unrelated files in the namespace folder always raise that error.
    """
    warehouse.namespace.check_droppable(drop_managed)
    warehouse.reset_to(_stage_all(warehouse, exports, strict, resume), drop_managed)


def reload_warehouse(
    warehouse: Warehouse, exports: ExportFolders, strict: bool = False
) -> None:
    """Fully refresh all three tables of a live warehouse, preserving its namespace and views.

    No table changes until all three exports are staged, using the same validation as ``load_table``. The published
    reports then show the new rows in every session. An interrupted run can be resumed by rerunning it: exports that
    are already staged are reused if their files are unchanged.
    """
    warehouse.switch_to(_stage_all(warehouse, exports, strict, resume=True))


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Return each column's null and distinct counts, with its table's loaded row and rejected line counts."""
    return union_by_name([_summarize_table(warehouse, table) for table in STAR_TABLES])


def sales_control_totals(sales: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling the fact table before and after a refresh."""
    return sales.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _stage_all(
    warehouse: Warehouse, exports: ExportFolders, strict: bool, resume: bool
) -> dict[Table, TableLocations]:
    folders = {table: folder for _, table, folder in exports}

    def stage(table: Table) -> tuple[Table, TableLocations]:
        return table, _stage_export(warehouse, table, folders[table], strict, resume)

    return dict(run_concurrently(warehouse.spark, stage, folders))


def _stage_export(
    warehouse: Warehouse,
    table: Table,
    folder: files.PathLike,
    strict: bool,
    resume: bool,
) -> TableLocations:
    """Validate one export and write it to a staging folder that no table references yet."""
    spark = warehouse.spark
    storage = warehouse.storage(table)
    folder = resolve_export_folder(spark, folder, table)
    _check_files(spark, table, folder, strict)
    label = f"files-{_fingerprint_folder(spark, folder)}" if resume else "load"
    if resume and storage.last_label() == label:
        version = storage.current()[-1]
        log.info(
            "The files in %s have not changed since they were written to %s.",
            folder,
            version.folder,
        )
    else:
        lines = read_export(spark, folder, table).filter(F.col(OUTCOME) != HEADER)
        version = storage.replace(lines, label, partition_by=[OUTCOME])

    locations = TableLocations.by_outcome(spark, version.folder)
    if rejects_path := locations.rejects:
        if strict:
            raise ExportRefused(
                f"{table.name} was not loaded. {_describe_errors(spark, rejects_path)} See {rejects_path}."
            )
        log.warning("Some lines for %s were set aside in %s.", table.name, rejects_path)
    return locations


def _check_files(
    spark: SparkSession, table: Table, folder: files.PathLike, strict: bool
) -> None:
    if skipped_files := list_skipped_files(spark, folder):
        message = f"Files in {folder} are passed over for their names: {', '.join(skipped_files[:MAX_REPORTED_FILES])}."
    elif not has_files(spark, folder):
        message = f"There are no export files in {folder}."
    else:
        return
    if strict:
        raise ExportRefused(f"{table.name} was not loaded. {message}")
    log.warning("%s", message)


def _fingerprint_folder(spark: SparkSession, folder: files.PathLike) -> str:
    """Hash the paths, sizes and modification times of the files in ``folder`` without reading their contents."""
    listing = spark.read.format("binaryFile").load(
        os.fspath(folder), recursiveFileLookup=True
    )
    file_digest = F.xxhash64("path", "length", "modificationTime")
    count, digest = listing.agg(F.count("*"), F.hex(F.bit_xor(file_digest))).first()
    return f"{count}-{digest}"


def _describe_errors(spark: SparkSession, rejects_path: str) -> str:
    error_counts = (
        files.read_parquet(spark, REJECTED_LINE_SCHEMA, [rejects_path])
        .groupBy("file_name", "reason")
        .count()
    )
    top_errors = error_counts.orderBy(F.desc("count"), "file_name", "reason").take(
        MAX_REPORTED_FILES
    )
    return " ".join(
        f"{file_name}: {count} x {reason}." for file_name, reason, count in top_errors
    )


def _summarize_table(warehouse: Warehouse, table: Table) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("loaded_rows"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in table.columns
    ]
    rejected_count = warehouse.rejected_lines(table).agg(F.count("*")).scalar()
    return (
        warehouse.table(table)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            "loaded_rows",
            rejected_count.alias("rejected_lines"),
            "null_count",
            "distinct_count",
        )
    )
