"""File utilities built on the Hadoop FileSystem API, so they work with any path that Spark can read."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

PathLike = str | os.PathLike


def join(folder: PathLike, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *names])


def resolve_hadoop_path(
    spark: SparkSession, path: PathLike
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(os.fspath(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: PathLike) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: PathLike) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: PathLike) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: PathLike) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names_in(spark: SparkSession, folder: PathLike) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    )


def list_paths_recursive(spark: SparkSession, folder: PathLike) -> Iterator[str]:
    """Yield the relative path of every file and folder under ``folder``, breadth-first, including hidden ones."""
    for depth in count(1):
        fs, pattern = resolve_hadoop_path(spark, join(folder, *["*"] * depth))
        paths = _statuses_to_paths(spark, fs.globStatus(pattern))
        if not paths:
            return
        yield from ("/".join(path.split("/")[-depth:]) for path in paths)


def _statuses_to_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Extract the paths of a listing. They are joined in the JVM, as a Py4J call per entry is slow for large ones."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def move(spark: SparkSession, path: PathLike, target: PathLike) -> None:
    """Move ``path`` to ``target`` on the same file system."""
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, target)
    if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
        raise OSError(f"Could not move {path} to {target}.")


def read_parquet(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read Parquet from ``folders``, or return an empty DataFrame if no folders are given."""
    if not folders:
        return (
            spark.range(1)
            .select(
                [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*folders)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a streaming file reader. Files must appear atomically, for example by being moved into place."""
    # By default Spark ignores files more than a week older than the newest one, even if they have just arrived.
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )


def read_text(spark: SparkSession, path: PathLike) -> str:
    """Read a small control file as a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: PathLike, text: str) -> None:
    """Create a small control file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
