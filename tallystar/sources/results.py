"""Named result tables that a job writes to its output folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import run_concurrently
from tallystar.sources import files, scratch
from tallystar.sources.stored import VersionedTable


class Results:
    """One versioned table per result name under ``folder``, which defaults to a scratch path.

    Writing to an existing name overwrites it atomically. If a job is interrupted, each result is either the old
    version or the new one, and rerunning the job brings all of them up to date.
    """

    def __init__(
        self, spark: SparkSession, folder: files.PathLike | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder or scratch.new_scratch_path(spark, "results")
        self._tables: dict[str, VersionedTable] = {}

    def table(self, name: str) -> VersionedTable:
        return self._tables.setdefault(
            name, VersionedTable(self.spark, files.join(self.folder, name))
        )

    def write(self, results: Mapping[str, DataFrame]) -> None:
        """Compute and write several results concurrently."""
        run_concurrently(
            self.spark, lambda name: self.table(name).replace(results[name]), results
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write one result and read it back from storage."""
        self.table(name).replace(df)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
