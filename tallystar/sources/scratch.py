"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss and truncates the lineage of iterative jobs. It also gives Spark
accurate size statistics, so a later join broadcasts it only if it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import is_local_mode, run_concurrently
from tallystar.sources import files

# All scratch data of this process goes under a folder with this name. Nothing outside it is ever deleted.
_RUN_FOLDER = f"tallystar-{uuid.uuid4().hex}"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="tallystar-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_scratch_folder()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return files.join(
        get_checkpoint_folder(spark), _RUN_FOLDER, f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **parquet_options: str
) -> DataFrame:
    """Write ``rows`` to scratch space and read them back for reuse, in ``spark`` if given, else their own session."""
    spark = spark or rows.sparkSession
    folder = new_scratch_path(spark, "table")
    rows.write.options(**parquet_options).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and release them on exit."""
    materialized_df = materialize(rows, spark)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _delete_folder(df.sparkSession, _materialized_paths.pop(df))


def release_all(spark: SparkSession) -> None:
    """Delete all scratch data of this process, invalidating any results that still read from it."""
    _delete_folder(spark, files.join(get_checkpoint_folder(spark), _RUN_FOLDER))


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)
