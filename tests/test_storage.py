"""Tests for versioned tables, keyed tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallystar.session import (
    create_isolated_session,
    get_shuffle_partitions,
    temporary_settings,
)
from tallystar.sources import scratch
from tallystar.sources.stored import MIN_CHANGES_TO_COMPACT, KeyedTable, VersionedTable
from tests.support import assert_same_rows, make_df, collect_rows

KEY_VALUE_SCHEMA = "key string, value long"


def test_versioned_table_replace_and_append(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.append(spark.range(3, 4))
    assert table.read().count() == 4
    table.replace(spark.range(9, 10))
    assert collect_rows(VersionedTable(spark, tmp_path).read()) == [(9,)]
    assert snapshot_df.count() == 3
    assert [Path(folder).name for folder in table.superseded()] == [
        "000001-full-rows",
        "000002-change-rows",
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 90, "disk on fire").isNull()
            )
        )
    assert table.read().count() == 2
    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_missing_versioned_table_raises_and_missing_keyed_table_is_empty(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path / "nothing").read()
    assert (
        collect_rows(
            KeyedTable(spark, tmp_path / "nothing", KEY_VALUE_SCHEMA, ["key"]).read()
        )
        == []
    )


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, tmp_path).replace(spark.range(1), "x/../../y")


def test_upsert_replaces_all_rows_for_matching_keys_only(
    spark, tmp_path, at_either_scale
):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.replace(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 5), (None, 6), ("c", 7)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("c", 8), ("c", 9)]))
    assert_same_rows(
        collect_rows(table.read()), [("a", 5), ("b", 3), (None, 6), ("c", 8), ("c", 9)]
    )
    assert_same_rows(
        collect_rows(table.lookup(make_df(spark, "key string", [("b",), (None,)]))),
        [("b", 3), (None, 6)],
    )


def test_add_is_idempotent_across_compaction(spark, tmp_path):
    for batch in range(MIN_CHANGES_TO_COMPACT + 2):
        for _ in ("first try", "replay"):
            table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
            table.add(
                make_df(spark, KEY_VALUE_SCHEMA, [("all", 1), (str(batch), None)]),
                f"batch-{batch}",
            )
    batches = range(MIN_CHANGES_TO_COMPACT + 2)
    assert_same_rows(
        collect_rows(table.read()),
        [("all", len(batches)), *[(str(batch), None) for batch in batches]],
    )
    assert len(table.storage.current()) == 2


def test_scratch_tables_are_stored_in_checkpoint_folder_until_released(spark):
    scratch_df = scratch.materialize(spark.range(3))
    data_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    assert data_file.is_relative_to(urlparse(scratch.get_checkpoint_folder(spark)).path)
    scratch.release(scratch_df)
    assert not data_file.exists()


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(KeyError):
        scratch.release(table.read())
    assert table.read().count() == 3


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
    )
    assert scratch.get_checkpoint_folder(configured_session) == "/shared"


def test_isolated_session_inherits_settings_without_leaking_overrides(spark):
    # fs.example.region is a dummy file system option.
    with temporary_settings(
        spark, {"fs.example.region": "north", "spark.sql.shuffle.partitions": "7"}
    ):
        isolated_session = create_isolated_session(
            spark, {"spark.sql.files.maxPartitionNum": "3"}
        )
    assert (
        isolated_session.conf.get("fs.example.region"),
        get_shuffle_partitions(isolated_session),
    ) == ("north", 7)
    assert spark.conf.get("spark.sql.files.maxPartitionNum", None) is None
