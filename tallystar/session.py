"""Spark session setup and tuning helpers. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 6

# Target on-disk input size for a task that sorts or hashes its rows (roughly 400,000 order lines).
STORED_BYTES_PER_TASK = 4 << 20

# Cap the tasks per shuffle partition because size estimates can be far too high, e.g. for a cached join.
MAX_TASKS_PER_SHUFFLE_PARTITION = 100

# The size Spark reports for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Applied by ``build_session`` unless already set on the session.
DEFAULT_SETTINGS = {
    # Acts as the minimum file split size. The 4 MB default holds half a million rows, which leaves cores idle.
    "spark.sql.files.openCostInBytes": "1m",
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Disable the relation cache to avoid stale file listings after another session reloads a table.
    "spark.sql.filesourceTableRelationCacheSize": "0",
}


def build_session(
    app_name: str = "tallystar",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for name, value in filter_unset_settings(
        spark, DEFAULT_SETTINGS | local_mode_settings(spark)
    ).items():
        spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return local mode settings: one shuffle partition per core instead of Spark's default of 200.

    The result is empty on a cluster, where the right value depends on data volume.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local_mode(spark) else {}


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings``, without affecting the caller's other queries."""
    isolated_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        # Keys outside spark.*, such as credentials, are passed through to the file system.
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            isolated_session.conf.set(name, value)
    return isolated_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_num_partitions(rows: DataFrame) -> int | None:
    """Estimate a partition count from the source table sizes of ``rows``, or None if they are small or unknown."""
    spark = rows.sparkSession
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    ]
    num_partitions = (
        sum(size for size in sizes if size < _UNKNOWN_BYTES) // STORED_BYTES_PER_TASK
    )
    num_partitions = min(
        num_partitions, MAX_TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark)
    )
    return (
        max(
            num_partitions,
            min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        )
        if num_partitions > 1
        else None
    )


def maybe_repartition(
    rows: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` if ``num_partitions`` is given.

    Otherwise Spark coalesces partitions by compressed size, which can give each task millions of narrow rows.
    """
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs can use the cores that large ones leave idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily reduce scan and shuffle partition sizes for high-cardinality aggregations over ``rows``.

    A hash table is roughly 30 times the size of its compressed input, so default-sized tasks would need gigabytes
    of memory. Unlike ``maybe_repartition``, this preserves map-side partial aggregation, which handles hot keys.
    """
    spark, settings = rows.sparkSession, {}
    if num_partitions := estimate_num_partitions(rows):
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        for name in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        ):
            settings[name] = str(
                min(parse_bytes(spark.conf.get(name)), 2 * STORED_BYTES_PER_TASK)
            )
        settings["spark.sql.shuffle.partitions"] = str(
            max(get_shuffle_partitions(spark), num_partitions)
        )
    with temporary_settings(spark, settings):
        yield
