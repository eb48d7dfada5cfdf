"""A customer dimension maintained from the change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.membership import prefilter_by_keys, find_new_records
from tallystar.schema import CUSTOMER_FEED, CUSTOMERS
from tallystar.session import run_concurrently
from tallystar.sources import files
from tallystar.sources.stored import KeyedTable, VersionedTable


def get_latest_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest change per group, ignoring null customer keys. The highest ``change_id`` breaks ties."""
    latest_change = F.max_by(
        F.struct(*changes.columns), F.struct("changed_at", "change_id")
    )
    valid_changes = changes.filter(F.col("customer_key").isNotNull())
    return (
        valid_changes.groupBy(*group_cols)
        .agg(latest_change.alias("winner"))
        .select("winner.*")
    )


class CurrentCustomers:
    """The current customer dimension, stored in ``folder``.

    Updated rows store their change timestamp and ID, and deletes leave a tombstone. This prevents a
    late-arriving older change from overwriting a newer one or restoring a deleted customer.
    """

    def __init__(self, spark: SparkSession, folder: files.PathLike) -> None:
        self.table = KeyedTable(
            spark,
            files.join(folder, "customers"),
            CUSTOMER_FEED.schema,
            ["customer_key"],
        )
        self.rejects = VersionedTable(
            spark, files.join(folder, "rejected_changes"), CUSTOMER_FEED.schema
        )

    def start_from(self, customers: DataFrame) -> None:
        """Write the initial snapshot as is, unless the table already exists."""
        if not self.table.exists():
            self.table.replace(
                customers.withColumn("is_deleted", F.lit(False)).to(
                    CUSTOMER_FEED.schema
                ),
                "start",
            )

    def add(self, batch: DataFrame) -> None:
        """Apply inserts, updates and deletes. The latest change replaces all rows with the same key."""
        changes = batch.select(*CUSTOMER_FEED.columns)
        run_concurrently(
            batch.sparkSession,
            lambda step: step(changes),
            [self._set_aside_keyless, self._apply],
        )

    def read(self) -> DataFrame:
        """Return the current customers with the ``Star.customers`` schema that the analyses expect."""
        return self.table.read().filter(~F.col("is_deleted")).select(*CUSTOMERS.columns)

    def rejected_changes(self) -> DataFrame:
        """Return the deduplicated changes that were rejected for having a null key."""
        return self.rejects.read()

    def _set_aside_keyless(self, changes: DataFrame) -> None:
        null_key_changes = changes.filter(F.col("customer_key").isNull())
        self.rejects.append(
            find_new_records(null_key_changes, self.rejects.read(), ["change_id"]),
            "delivery",
        )

    def _apply(self, changes: DataFrame) -> None:
        sequence_key = F.struct("changed_at", "change_id")
        # Only newer changes are written, so a customer's max sequence key across versions is that of its current row.
        stored_changes = self.table.storage.read().filter(
            F.col("change_id").isNotNull()
        )
        last_applied = (
            prefilter_by_keys(stored_changes, changes.select("customer_key"))
            .groupBy("customer_key")
            .agg(F.max(sequence_key).alias("applied"))
        )
        candidates = get_latest_changes(changes, "customer_key").join(
            last_applied, "customer_key", "left"
        )
        self.table.upsert(
            candidates.filter(
                F.col("applied").isNull() | (sequence_key > F.col("applied"))
            )
        )
