"""An insert-only table that deduplicates incoming rows by key without shuffling the stored data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.functions.text import quote_sql_literal
from tallystar.operators.membership import build_range_predicate
from tallystar.session import fits_broadcast, get_shuffle_partitions
from tallystar.sources import files, scratch
from tallystar.sources.stored import SUCCESS_MARKER_OPTIONS, VersionedTable, Version

COMPACTED = "compacted"

_BUCKETS_PREFIX = "_buckets-"


class Ledger(VersionedTable):
    """A table bucketed and sorted by a unique, non-null ``key``.

    Only the incoming batch is shuffled, to match the table's buckets. Scans of the stored data read just the key
    column, and only within the batch's key ranges. The bucket count is the first writer's shuffle partition count.

    If the keys fall into several groups, ``cuts`` are the boundaries at which each new group starts. Each group then
    gets its own range filter, which avoids scanning old keys that merely sort between the recent keys of two groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        schema: StructType | str,
        key: str,
        cuts: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder, schema)
        self.key = key
        self.cuts = cuts

    def add_new(self, batch_df: DataFrame, label: str) -> None:
        """Insert the rows of ``batch_df`` whose key is not yet stored. Rows sharing a key must be exact duplicates."""
        observation = Observation()
        with scratch.materialized(
            batch_df.to(self.schema).distinct().observe(observation, self._spans())
        ) as deduped_df:
            range_filter = F.lit(False)
            for low, high in observation.get["spans"]:
                range_filter |= F.col(self.key).between(low, high)
            self.append(
                deduped_df.join(
                    self.known_keys(deduped_df, range_filter), self.key, "anti"
                ).to(self.schema),
                label,
            )

    def known_keys(
        self, batch_df: DataFrame, range_filter: Column | None = None
    ) -> DataFrame:
        """Return the batch's keys that are already stored. Its keys must be distinct and satisfy ``range_filter``."""
        if not self.exists():
            return self.read().select(self.key)
        candidate_keys = self.read().select(self.key)
        if range_filter is not None:
            candidate_keys = candidate_keys.filter(range_filter)
        # Finer ranges cost a scan and two shuffles of the keys, and prune little when the batch is large.
        if range_filter is None or fits_broadcast(batch_df):
            candidate_keys = candidate_keys.filter(
                build_range_predicate(batch_df, self.key)
            )
        # A shuffle hash join with the batch as the build side avoids sorting the stored buckets.
        return candidate_keys.join(
            batch_df.select(self.key).hint("shuffle_hash"), self.key
        )

    def compact(self) -> None:
        """Compact small appends into one full version if the compaction threshold has been reached."""
        if self.is_worth_compacting():
            self.replace(self.read(), COMPACTED)

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return super().read_versions(versions)
        # Register one table over all versions, because a union of bucketed tables would be shuffled again.
        folders = ",".join(
            version.folder.removeprefix(files.join(self.folder, ""))
            for version in versions
        )
        location = files.join(
            files.qualified(self.spark, self.folder), f"{{{folders}}}"
        )
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self._buckets()} BUCKETS LOCATION {quote_sql_literal(location)}"
            )
            return self.spark.table(table_name)

    def _save(self, df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
        num_buckets = self._buckets()
        writer = (
            df.repartition(num_buckets, self.key)
            .write.bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=files.qualified(self.spark, folder),
                **SUCCESS_MARKER_OPTIONS,
            )

    def _spans(self) -> Column:
        """Build an aggregate of the min and max key of each key group. Both are null for an empty group."""
        key = F.col(self.key)
        group_index = sum(
            ((key >= boundary).cast("int") for boundary in self.cuts), F.lit(0)
        )
        keys_by_group = [
            F.when(group_index == index, key) for index in range(len(self.cuts) + 1)
        ]
        return F.array(
            *[F.struct(F.min(keys), F.max(keys)) for keys in keys_by_group]
        ).alias("spans")

    def _buckets(self) -> int:
        for name in files.names_in(self.spark, self.folder):
            if name.startswith(_BUCKETS_PREFIX):
                return int(name.removeprefix(_BUCKETS_PREFIX))
        num_buckets = get_shuffle_partitions(self.spark)
        files.make_folder(
            self.spark, files.join(self.folder, f"{_BUCKETS_PREFIX}{num_buckets}")
        )
        return num_buckets

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table_name = f"spark_catalog.default.ledger_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
