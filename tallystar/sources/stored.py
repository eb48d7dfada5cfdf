"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder leaves it empty or partially written if the job fails, and is not possible while the
folder is being read. Each write therefore goes to a new numbered folder, which is committed once Spark writes its
``_SUCCESS`` marker::

    <table>/000001-full-start/
    <table>/000002-change-batch-0/
    <table>/from-001000/001000-change-batch-998/    later versions are in groups of 1,000 to keep listings short

The current snapshot is the latest full version plus the changes after it. Nothing is deleted;
``superseded`` lists the folders that a retention policy may expire. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallystar.functions.arithmetic import sum_columns
from tallystar.operators.joins import lookup_join
from tallystar.operators.membership import filter_by_keys, build_range_predicate
from tallystar.sources import files

log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(full|change)-([\w.-]+)", re.ASCII)
_VERSION = "_version"
_VERSION_GROUP_PATTERN = re.compile(r"from-(\d+)", re.ASCII)
VERSIONS_PER_SHELF = 1_000

# Compaction is considered at every multiple of this many changes, and forced at the maximum.
MIN_CHANGES_TO_COMPACT = 8
MAX_CHANGES = 256

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True, order=True)
class Version:
    """A single write to a table. The label lets a restarted job detect a write it has already committed."""

    number: int
    is_full: bool
    label: str
    folder: str


class VersionedTable:
    """A table with atomic overwrite and append. Given a ``schema``, it reads as empty before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known_finished: set[Version] = set()

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(self._newest_first())

    def current(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        current = []
        for version in self._newest_first():
            current.append(version)
            if version.is_full:
                break
        return sorted(current)

    def superseded(self) -> list[str]:
        """Return the version folders, committed or not, that a later full version has made obsolete."""
        base_number = min((version.number for version in self.current()), default=0)
        return [
            version.folder
            for version in sorted(self._started())
            if version.number < base_number
        ]

    def exists(self) -> bool:
        return self.last_label() is not None

    def last_label(self) -> str | None:
        """Return the label of the latest committed version, if any."""
        return next((version.label for version in self._newest_first()), None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_versions(self.current())

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows stored in the given versions."""
        folders = [version.folder for version in versions]
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(
                    f"Nothing has been stored in {self.folder} yet."
                )
            self.schema = self.spark.read.parquet(folders[-1]).schema
        return files.read_parquet(self.spark, self.schema, folders)

    def replace(
        self, df: DataFrame, label: str = "rows", partition_by: Sequence[str] = ()
    ) -> Version:
        """Overwrite the table with ``df``."""
        return self._write(df, "full", label, partition_by)

    def append(self, df: DataFrame, label: str = "rows") -> Version:
        """Append ``df`` to the table."""
        return self._write(df, "change", label, ())

    def is_worth_compacting(self) -> bool:
        """Return whether the changes are at least as large as the last full version, or too many to read quickly."""
        versions = self.current()
        change_count = len(versions) - 1
        if change_count < 1 or change_count % MIN_CHANGES_TO_COMPACT:
            return False
        base_size, *change_sizes = (
            files.size_in_bytes(self.spark, version.folder) for version in versions
        )
        return change_count >= MAX_CHANGES or sum(change_sizes) >= base_size

    def _write(
        self, df: DataFrame, version_type: str, label: str, partition_by: Sequence[str]
    ) -> Version:
        number = next((version.number for version in self._started()), 0) + 1
        version = self._parse(
            self._shelf(number), f"{number:06d}-{version_type}-{label}"
        )
        if version is None:
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-' only, not {label!r}."
            )
        self._save(df, version.folder, partition_by)
        log.info("Stored %s.", version.folder)
        self.schema = df.schema
        return version

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
            folder
        )

    def _newest_first(self) -> Iterator[Version]:
        for version in self._started():
            if version in self._known_finished or files.exists(
                self.spark, files.join(version.folder, "_SUCCESS")
            ):
                self._known_finished.add(version)
                yield version

    def _started(self) -> Iterator[Version]:
        """Yield all versions, committed or not, newest first. Older version groups are listed lazily."""
        root_names = files.names_in(self.spark, self.folder)
        group_starts = sorted(
            (
                int(match[1])
                for match in map(_VERSION_GROUP_PATTERN.fullmatch, root_names)
                if match
            ),
            reverse=True,
        )
        for group_start in [*group_starts, 0]:
            group_folder = self._shelf(group_start)
            names = (
                files.names_in(self.spark, group_folder) if group_start else root_names
            )
            yield from sorted(
                filter(None, (self._parse(group_folder, name) for name in names)),
                reverse=True,
            )

    def _shelf(self, number: int) -> files.PathLike:
        group_start = number - number % VERSIONS_PER_SHELF
        return (
            files.join(self.folder, f"from-{group_start:06d}")
            if group_start
            else self.folder
        )

    @staticmethod
    def _parse(group_folder: files.PathLike, name: str) -> Version | None:
        match = _VERSION_FOLDER_PATTERN.fullmatch(name)
        if match is None:
            return None
        return Version(
            int(match[1]), match[2] == "full", match[3], files.join(group_folder, name)
        )


class KeyedTable:
    """A merge-on-read table that supports upserts by key without rewriting other rows.

    An upsert writes only the new rows, and reads select the latest version of each key. Null is treated as a
    regular key value. Once the changes reach the size of the last full version they are compacted into a new one,
    so the bytes written stay proportional to the bytes changed. Rows are sorted by key, so a lookup skips files
    and pages that contain none of the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        schema: StructType | str,
        key: Sequence[str],
    ) -> None:
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.columns = data_schema.fieldNames()
        self.storage = VersionedTable(
            spark,
            folder,
            StructType([*data_schema, StructField(_VERSION, IntegerType())]),
        )

    def exists(self) -> bool:
        return self.storage.exists()

    def last_label(self) -> str | None:
        return self.storage.last_label()

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current snapshot. The optional ``key_filter`` on the key columns is pushed down to the scans."""
        versions = self.storage.current()
        base_df = (
            self.storage.read_versions(versions[:1]).filter(key_filter).drop(_VERSION)
        )
        if len(versions) <= 1:
            return base_df
        changes_df = self.storage.read_versions(versions[1:]).filter(key_filter)
        unchanged_df = lookup_join(
            base_df, changes_df.select(*self.key), self.key, "anti", nulls_match=True
        )
        return unchanged_df.unionByName(self._latest(changes_df))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys``. Each of those keys should have few rows."""
        versions = self.storage.current()
        stored_df = self.storage.read_versions(versions)
        if not versions:
            return stored_df.drop(_VERSION)
        matched_df = filter_by_keys(
            stored_df.filter(build_range_predicate(keys, self.key[0])),
            keys.select(*self.key),
        )
        return (
            self._latest(matched_df) if len(versions) > 1 else matched_df.drop(_VERSION)
        )

    def replace(self, df: DataFrame, label: str = "rows") -> None:
        """Overwrite the table with ``df``."""
        self.storage.replace(self._stamped(df.repartitionByRange(*self.key), 0), label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys.

        Retrying the latest write with the same ``label`` is a no-op.
        """
        versions = self.storage.current()
        if not versions:
            self.replace(df, label or "rows")
        elif versions[-1].label != label:
            new_version = self.storage.append(
                self._stamped(df, len(versions)), label or "rows"
            )
            if self.storage.is_worth_compacting():
                self.replace(self.read(), new_version.label)

    def add(self, increments: DataFrame, label: str) -> None:
        """Add ``increments`` to the stored totals for each key. All non-key columns must be additive."""
        totals = sum_columns(
            *[column for column in self.columns if column not in self.key]
        )
        self.upsert(
            self.lookup(increments)
            .unionByName(increments)
            .groupBy(*self.key)
            .agg(*totals),
            label,
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.select(
            *self.columns, F.lit(version).alias(_VERSION)
        ).sortWithinPartitions(*self.key)

    def _latest(self, df: DataFrame) -> DataFrame:
        is_latest = F.col(_VERSION) == F.max(_VERSION).over(
            Window.partitionBy(*self.key)
        )
        return (
            df.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .select(*self.columns)
        )
