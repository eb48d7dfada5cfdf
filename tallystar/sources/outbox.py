"""Versioned exports of a table, in the format that the loaders read.

::

    <folder>/000002-full-export/lines/        the export files
    <folder>/000002-full-export/set_aside/    quarantined rows that the format cannot represent, as Parquet

An export is committed once its row counts reconcile with the source table. Given ``<folder>``, the loaders read only
the latest committed export, so older and interrupted exports are ignored and nothing has to be deleted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tallystar.schema import MAX_TEXT_LENGTH, Table
from tallystar.sources import files
from tallystar.sources.lines import is_first_in_partition
from tallystar.sources.set_aside import (
    REASON,
    check_accounted,
    first_rejection_reason,
    quarantine_schema,
)
from tallystar.sources.stored import VersionedTable

_LINES, _SET_ASIDE = "lines", "set_aside"
_EXPORT_NAME_PATTERN = re.compile(r"\d{6,}-full-export", re.ASCII)
_OUTBOX_ENTRY_PATTERN = re.compile(
    rf"{_EXPORT_NAME_PATTERN.pattern}|from-\d{{6,}}|\..*", re.ASCII
)


class UnusableOutbox(ValueError):
    """Raised when a folder mixes versioned exports with other files, or has no committed export."""


class Outbox(VersionedTable):
    """The versioned exports of ``table`` in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: files.PathLike, table: Table
    ) -> None:
        super().__init__(spark, folder)
        self.table = table
        self.header = ",".join(table.columns)
        if unexpected := [
            name
            for name in files.names_in(spark, folder)
            if not _OUTBOX_ENTRY_PATTERN.fullmatch(name)
        ]:
            raise UnusableOutbox(
                f"{folder} is meant for numbered exports alone, but holds {unexpected[0]}."
            )

    def export(self, df: DataFrame) -> None:
        """Write ``df`` as the latest export, with one file per task and no shuffle."""
        self.replace(df.to(self.table.schema), "export")

    def lines_folder(self) -> str:
        """Return the folder containing the latest export's text files."""
        return files.join(self._latest(), _LINES)

    def read(self) -> DataFrame:
        """Read each ``line`` of the latest export, excluding headers."""
        return self._lines(self._latest())

    def set_aside_rows(self) -> DataFrame:
        """Read the rows quarantined by the latest export, each with a ``reason``."""
        return self._set_aside(self._latest())

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        validated = df.withColumn(
            REASON, first_rejection_reason(_rejection_conditions(self.table))
        )
        fields = [
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in self.table.columns
        ]
        lines = validated.filter(F.col(REASON).isNull()).select(
            F.concat_ws(",", *fields).alias("line")
        )
        # The first task writes a file even if it has no rows. A null placeholder row gives that file a header.
        placeholder = self.spark.range(1, numPartitions=1).select(
            F.lit(None).cast("string").alias("line")
        )
        text_df = placeholder.union(lines).select(
            F.concat_ws("\n", F.when(is_first_in_partition(), self.header), "line")
        )
        text_df.write.option("maxRecordsPerFile", 0).text(files.join(folder, _LINES))
        validated.filter(F.col(REASON).isNotNull()).write.parquet(
            files.join(folder, _SET_ASIDE)
        )
        check_accounted(
            self.table,
            df.count(),
            self._lines(folder).count(),
            self._set_aside(folder).count(),
        )
        files.write_text(self.spark, files.join(folder, "_SUCCESS"), "")

    def _latest(self) -> str:
        versions = self.current()
        if not versions:
            raise UnusableOutbox(f"No export to {self.folder} has been finished.")
        return versions[-1].folder

    def _lines(self, export_folder: str) -> DataFrame:
        # Every table has an integer column, so no data row can equal the header.
        lines = self.spark.read.text(
            files.join(export_folder, _LINES), lineSep="\n"
        ).toDF("line")
        return lines.filter(F.col("line") != self.header)

    def _set_aside(self, export_folder: str) -> DataFrame:
        return files.read_parquet(
            self.spark,
            quarantine_schema(self.table),
            [files.join(export_folder, _SET_ASIDE)],
        )


def resolve_export_folder(
    spark: SparkSession, folder: files.PathLike, table: Table
) -> files.PathLike:
    """Return the latest export's folder if ``folder`` is an outbox, otherwise ``folder`` itself."""
    is_outbox = any(map(_EXPORT_NAME_PATTERN.fullmatch, files.names_in(spark, folder)))
    if is_outbox or VersionedTable(spark, folder).last_label() == "export":
        return Outbox(spark, folder, table).lines_folder()
    return folder


def _rejection_conditions(table: Table) -> dict[str, Column]:
    """Return the conditions under which a loader would reject or misparse a row, keyed by reason, in column order."""
    conditions = {}
    for field in table.fields:
        value = F.col(field.name)
        if isinstance(field.type, StringType):
            conditions[f"{field.name}_has_separator"] = (
                value.contains(",") | value.contains("\r") | value.contains("\n")
            )
            conditions[f"{field.name}_too_long"] = F.length(value) > MAX_TEXT_LENGTH
        elif isinstance(field.type, DateType):
            conditions[f"{field.name}_out_of_range"] = ~F.year(value).between(1, 9999)
        elif field.bounds is not None:
            conditions[f"{field.name}_out_of_range"] = ~value.between(*field.bounds)
    return conditions
