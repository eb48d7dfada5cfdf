"""Base classes for streaming jobs: triggers, state store configuration and exactly-once batch writes."""

from __future__ import annotations

import logging
import os
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystar.schema import SALES_FEED
from tallystar.session import (
    local_mode_settings,
    temporary_settings,
    filter_unset_settings,
)
from tallystar.sources import files
from tallystar.sources.stored import KeyedTable, VersionedTable

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1_000

# The next two groups of settings are defaults. Values set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, the default manager spawns several shell commands for every checkpoint file that it renames.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and ``result`` in ``folder`` and resumes from them on restart.

    Spark replays the last batch after an interruption. To make writes idempotent, each one is labelled with its
    batch ID, and a batch already committed to the result is not written again.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: files.PathLike,
        result: VersionedTable | KeyedTable,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.result = result

    @abstractmethod
    def watch(
        self, input_dir: files.PathLike, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Create the job's input stream from the files arriving in ``input_dir`` and its subdirectories."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or with ``availableNow`` if none is given."""
        checkpoint = files.qualified(self.spark, files.join(self.folder, "checkpoint"))
        writer = (
            self._changes(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(availableNow=True)
            if every is None
            else writer.trigger(processingTime=every)
        )
        settings = STATE_STORE_SETTINGS | local_mode_settings(self.spark)
        if checkpoint.startswith("file:"):
            settings |= MOUNTED_DISK_SETTINGS
        with temporary_settings(
            self.spark, filter_unset_settings(self.spark, settings)
        ):
            return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(stream).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""
        return self.result.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        """Apply the query's stateful transformations, if any."""
        return stream

    @abstractmethod
    def _store(self, batch: DataFrame, label: str) -> None:
        """Update the tables, writing the result last. Evaluate ``batch`` exactly once, as that updates the state."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.result.last_label() == label:
            log.info(
                "Batch %d was stored before the stop. Only the state has yet to see it.",
                batch_id,
            )
            batch.write.format("noop").mode("append").save()
        else:
            self._store(batch, label)


class FeedJob(StreamJob):
    """A streaming job that consumes the sales feed."""

    def watch(
        self, input_dir: files.PathLike, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the sales feed from the Parquet files arriving in ``input_dir`` and its subdirectories.

        The job accepts any stream with the feed's schema, so a message queue can be used as the source instead.
        """
        reader = files.create_file_stream_reader(self.spark, files_per_batch).schema(
            SALES_FEED.schema
        )
        return reader.parquet(os.fspath(input_dir), recursiveFileLookup=True)


def deduplicate_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``message_id`` and the given columns, keeping only the first delivery of each message."""
    return feed.select("message_id", *columns).dropDuplicates(["message_id"])
