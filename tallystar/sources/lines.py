"""Read text files line by line and flag each file's header, in one pass and without a shuffle.

Spark's text source has no line numbers, but rows can be numbered within a partition. If every partition holds a
single split, a header is the first row of a partition whose split starts at offset 0. Spark packs small splits
into one partition unless the file open cost reaches the maximum partition size, so the files are read through an
isolated session configured that way. Large files are still split and read in parallel.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.session import estimate_size_bytes, create_isolated_session
from tallystar.sources import files

MIN_SPLIT_BYTES = 4 << 20
MAX_SPLIT_BYTES = 256 << 20

# Streams use a fixed split size because micro-batch sizes are not known in advance.
STREAM_SPLIT_BYTES = 32 << 20

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_READER_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(MAX_SPLIT_BYTES),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # Loads write valid and rejected lines in the same pass. Concurrent output writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# ``monotonically_increasing_id`` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33

# File names that Spark ignores, and the subset that are known marker and checksum files.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_\d+|\..*\.crc|\.DS_Store"
)


def read_lines(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Read every ``line`` under ``folder`` recursively, with its ``file_name``, as input for ``mark_headers``."""
    reader_session = create_isolated_session(spark, _READER_SETTINGS)
    text_df = reader_session.read.text(os.fspath(folder), **_TEXT_OPTIONS)
    _set_split_size(
        reader_session,
        estimate_size_bytes(text_df) // spark.sparkContext.defaultParallelism,
    )
    return _lines_with_file_name(text_df)


def list_skipped_files(spark: SparkSession, folder: files.PathLike) -> list[str]:
    """List the hidden files and folders under ``folder`` that ``read_lines`` skips, excluding known marker files."""

    def is_skipped(path: str) -> bool:
        *parents, name = path.split("/")
        parents_visible = not any(map(_HIDDEN_FILE_PATTERN.fullmatch, parents))
        return (
            parents_visible
            and bool(_HIDDEN_FILE_PATTERN.fullmatch(name))
            and not _MARKER_FILE_PATTERN.fullmatch(name)
        )

    return sorted(filter(is_skipped, files.list_paths_recursive(spark, folder)))


def has_files(spark: SparkSession, folder: files.PathLike) -> bool:
    """Return whether ``read_lines`` would find any data, even just a header."""
    return estimate_size_bytes(spark.read.text(os.fspath(folder), **_TEXT_OPTIONS)) > 0


def stream_lines(
    spark: SparkSession, folder: files.PathLike, files_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as ``read_lines``."""
    reader_session = create_isolated_session(spark, _READER_SETTINGS)
    _set_split_size(reader_session, STREAM_SPLIT_BYTES)
    lines = _lines_with_file_name(
        files.create_file_stream_reader(reader_session, files_per_batch).text(
            os.fspath(folder), **_TEXT_OPTIONS
        )
    )
    # Rebind the stream to the caller's session so that the query is visible to its ``streams`` and listeners.
    view_name = f"lines_{uuid.uuid4().hex}"
    lines.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` to ``read_lines`` output or a ``stream_lines`` batch. Call before any filter or shuffle."""
    return lines.withColumn(
        "is_header", is_first_in_partition() & F.col("in_first_split")
    ).drop("in_first_split")


def is_first_in_partition() -> Column:
    """Return a column that is true for the first row of each partition."""
    return F.monotonically_increasing_id() % (1 << _POSITION_BITS) == 0


def _set_split_size(reader_session: SparkSession, target_bytes: int) -> None:
    reader_session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        min(max(target_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES),
    )


def _lines_with_file_name(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    return text_df.select(
        # The file name is URI-encoded, so escape literal plus signs to keep them from decoding to spaces.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
    )
