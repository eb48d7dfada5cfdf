"""Tests comparing the generic operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tallystar.operators.bursts import merge_sessions, aggregate_partial_sessions
from tallystar.operators.components import connected_components
from tallystar.operators.cubes import cube
from tallystar.operators.joins import lookup_join, plan_salting
from tallystar.operators.membership import (
    prefilter_by_keys,
    filter_by_keys,
    find_new_records,
)
from tallystar.operators.ordering import (
    next_value,
    previous_value,
    add_ranks,
    add_running_totals,
)
from tallystar.operators.quantiles import add_quantile_scores
from tallystar.session import temporary_settings
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture
def many_slices(spark, as_on_a_cluster):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in 12 partitions: a third with hot key 7 and a third with a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(0, 6_000, 1, 12).withColumn("key", key)


class TestLookupJoin:
    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    @pytest.mark.parametrize("nulls_match", [False, True])
    def test_salting_does_not_change_the_result(
        self, spark, as_on_a_cluster, skewed, how, nulls_match
    ):
        lookup_df = make_df(
            spark,
            "key int, label string",
            [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (-1, "e")],
        )
        condition = (
            skewed.key.eqNullSafe(lookup_df.key)
            if nulls_match
            else skewed.key == lookup_df.key
        )
        expected_df = skewed.join(lookup_df, condition, how).drop(lookup_df.key)
        assert len(plan_salting(skewed, lookup_df, ["key"]).hot_hashes) == 2
        assert_same_rows(
            collect_rows(
                lookup_join(skewed, lookup_df, "key", how, nulls_match=nulls_match)
            ),
            collect_rows(expected_df),
        )

    def test_hot_keys_are_spread_across_partitions(self, spark, many_slices, skewed):
        joined_df = lookup_join(
            skewed, spark.range(6_000).selectExpr("id AS key", "-id AS label"), "key"
        )
        rows = collect_rows(joined_df.select(F.spark_partition_id(), "label"))
        assert (
            max(Counter(partition_id for partition_id, _ in rows).values()) < 6_000 / 4
        )

    def test_small_lookup_skips_salting(self, spark, skewed):
        assert (
            plan_salting(skewed, make_df(spark, "key long", [(7,)]), ["key"]).hot_hashes
            == ()
        )

    def test_rejects_join_types_incompatible_with_salting(self, skewed):
        with pytest.raises(ValueError, match="full"):
            lookup_join(skewed, skewed, "key", "full")


class TestHistoryLookups:
    def test_finds_exact_matches_and_new_records(self, spark, at_either_scale):
        history_df = make_df(
            spark, "a long, b string", [(1, "x"), (1, None), (None, None), (2, "x")]
        )
        incoming_df = make_df(
            spark, "a long, b string", [(1, None), (None, None), (None, "x"), (2, "y")]
        )
        assert_same_rows(
            collect_rows(filter_by_keys(history_df, incoming_df)),
            [(1, None), (None, None)],
        )
        assert_same_rows(
            collect_rows(find_new_records(incoming_df, history_df, ["a", "b"])),
            [(None, "x"), (2, "y")],
        )

    def test_prefilter_has_no_false_negatives_and_few_false_positives(
        self, spark, as_on_a_cluster
    ):
        keys_df = spark.range(0, 100_000, 100).select(F.col("id").cast("int"))
        candidate_keys = {
            key
            for (key,) in collect_rows(prefilter_by_keys(spark.range(100_000), keys_df))
        }
        assert candidate_keys >= set(range(0, 100_000, 100))
        assert len(candidate_keys) < 1_050


class TestOrdering:
    @pytest.fixture
    def tied(self, spark):
        rng = random.Random(3)
        values = [
            rng.choice([None, 5, 5, 5, rng.randrange(-9, 20)]) for _ in range(300)
        ]
        rows = [
            (row_id, rng.choice([1, 1, row_id % 9]), value)
            for row_id, value in enumerate(values)
        ]
        return make_df(spark, "id long, key long, value long", rows)

    def test_ranks_with_ties_across_partitions(self, many_slices, tied):
        rank_window = Window.orderBy(F.desc("value"))
        row_window = Window.orderBy(F.desc("value"), "id")
        expected_df = tied.select(
            "*",
            F.rank().over(rank_window),
            F.dense_rank().over(rank_window),
            F.row_number().over(row_window),
        )
        assert_same_rows(
            collect_rows(add_ranks(tied, "value", ["id"])), collect_rows(expected_df)
        )

    def test_running_totals(self, many_slices, tied):
        df = tied.fillna(0)
        order_by = [F.desc("value"), "id"]
        total = F.sum("value")
        expected_df = df.select(
            "*", total.over(Window.orderBy(*order_by)), total.over(Window.partitionBy())
        )
        assert_same_rows(
            collect_rows(add_running_totals(df, order_by, {"sum": F.col("value")})),
            collect_rows(expected_df),
        )

    @pytest.mark.parametrize(
        ("operator", "frame_bounds"),
        [(previous_value, (-999, -1)), (next_value, (1, 999))],
    )
    def test_values_propagate_across_all_null_partitions(
        self, many_slices, tied, operator, frame_bounds
    ):
        sparse_df = tied.withColumn("value", F.when(F.col("id") % 47 == 0, F.col("id")))
        window_fn = F.last if operator is previous_value else F.first
        window = Window.partitionBy("key").orderBy("id").rowsBetween(*frame_bounds)
        expected_df = sparse_df.select(
            "*", window_fn("value", ignorenulls=True).over(window)
        )
        assert_same_rows(
            collect_rows(operator(sparse_df, "key", ["id"], "value", "nearest")),
            collect_rows(expected_df),
        )

    @pytest.mark.parametrize("levels", [2, 10])
    def test_quantile_scores(self, many_slices, tied, levels):
        scored = add_quantile_scores(
            tied.fillna(0), {"high": F.col("value"), "early": -F.col("id")}, levels
        ).collect()
        for row in scored:
            assert (
                row.high
                == 1 + levels * sum(other.value < row.value for other in scored) // 300
            )
            assert (
                row.early
                == 1 + levels * sum(other.id > row.id for other in scored) // 300
            )


@pytest.mark.parametrize("axes", [["a"], ["a", "b"], ["a", "b", "c", "d"]])
def test_cube_matches_builtin_cube(spark, as_on_a_cluster, axes):
    rng = random.Random(5)
    choices = [[None, 1, 2]] * len("abcd") + [[None, *range(12)]] * len("xyv")
    values = [[rng.choice(column) for column in choices] for _ in range(200)]
    df = make_df(
        spark, ", ".join(f"{name} int" for name in "abcdxyv"), map(tuple, values)
    )
    expected_df = df.cube(*axes).agg(
        F.sum("v"), F.count_distinct("x"), F.count_distinct("y"), F.grouping_id()
    )
    actual_df = cube(df, axes, {"sum": F.col("v")}, {"xs": "x", "ys": "y"})
    assert_same_rows(
        collect_rows(actual_df, *axes, "sum", "xs", "ys", "rolled_up"),
        collect_rows(expected_df),
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, at_either_scale):
    path_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(leaf, 399) for leaf in range(200, 399)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    components_df = connected_components(
        make_df(
            spark,
            "a long, b long",
            path_edges + star_edges + cycle_edges + [(500, 500)],
        )
    )
    component_stats = collect_rows(
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(
        component_stats, [(0, 150, 151), (200, 399, 200), (-3, -1, 3), (500, 500, 1)]
    )


def test_sessions_split_only_when_gap_is_exceeded(spark):
    start = datetime(2025, 1, 1, 23, 50)
    gap = timedelta(minutes=30)
    times = [start, start + gap, start + 2 * gap + timedelta(microseconds=1)]
    events_df = make_df(
        spark,
        "key int, at timestamp_ntz",
        [(1, event_time) for event_time in times] * 2,
    )
    sessions_df = merge_sessions(
        aggregate_partial_sessions(events_df, "key", "at", gap, {"events": F.lit(1)}),
        "key",
        "at",
        gap,
    )
    assert_same_rows(
        collect_rows(sessions_df),
        [(1, times[0], times[1], 4), (1, times[2], times[2], 2)],
    )
