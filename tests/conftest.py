"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallystar.session import build_session, temporary_settings
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    Rows,
    make_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A large UTC offset and daylight saving time expose implicit time zone conversions.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tallystar tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small data: salted joins, Bloom filters and many partitions."""
    with temporary_settings(spark, LARGE_CLUSTER_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def at_either_scale(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-scale and large-scale code paths."""
    if request.param == "large":
        request.getfixturevalue("as_on_a_cluster")


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the path to a sample warehouse of about 50,000 order lines, with its feeds."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., Path]:
    """Return a factory that writes the given rows as Parquet tables in a new directory."""

    def write(**rows: Rows) -> Path:
        return write_tables(tmp_path_factory.mktemp("tables"), **rows)

    return write
