"""Tests for large-table execution plans, using small synthetic tables and scaled-down task sizes."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallystar import Star, open_star
from tallystar.incremental.products import RunningProductReport
from tallystar.operators.joins import ColumnSalting, lookup_join, plan_salting
from tallystar.operators.listing_sets import count_distinct_by_group
from tallystar.plans.mart import build_sales_mart, denormalize_sales
from tallystar.schema import SALES
from tallystar.session import temporary_settings
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    make_df,
    collect_rows,
    make_sale,
    write_tables,
)

NUM_LINES = 20_000
NUM_TASKS = 12


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def largest_shuffle_task_count(stages: list) -> int:
    return max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks()


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a skewed dataset of two-line orders in which one customer places 20% of the orders."""
    rng = random.Random(3)
    customer_keys = [
        0 if order % 5 == 0 else rng.randrange(2_000) for order in range(NUM_LINES // 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        sales=[
            make_sale(
                str(n // 2),
                rng.randrange(300),
                customer_keys[n // 2],
                amount=rng.randrange(900),
            )
            for n in range(NUM_LINES)
        ],
        customers=[
            {"customer_key": key, "country": str(key % 5)} for key in range(1_900)
        ],
        products=[
            {"product_key": key, "product_name": str(key), "category": str(key % 3)}
            for key in range(290)
        ],
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    def scale_task_size(source_dir):
        size_bytes = (source_dir / "fact_sales.parquet").stat().st_size
        monkeypatch.setattr(
            "tallystar.session.STORED_BYTES_PER_TASK",
            size_bytes // NUM_TASKS,
            raising=False,
        )
        return source_dir

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield scale_task_size


def test_column_salting_distributes_hot_key_from_single_input_partition(
    spark, as_on_a_cluster
):
    skewed_df = spark.range(0, 1_000, 1, 1).selectExpr("id", "id div 1000 AS key")
    lookup_df = spark.range(1).toDF("key")
    salting = ColumnSalting(
        plan_salting(skewed_df, lookup_df, ["key"]).hot_hashes,
        ways=64,
        tasks=8,
        columns=("id",),
    )
    joined_df = lookup_join(skewed_df, lookup_df, "key", "inner", salting=salting)
    rows_per_partition = Counter(
        collect_rows(joined_df.selectExpr("spark_partition_id()"))
    )
    assert (
        rows_per_partition.total() == 1_000 and max(rows_per_partition.values()) < 300
    )


def test_incremental_report_initial_load_scales_tasks_with_input_size(
    spark, shop, as_if_large, tmp_path
):
    report = RunningProductReport(spark, tmp_path)
    with stages_run(spark) as stages:
        report.start_from(open_star(spark, as_if_large(shop)).sales)
    assert largest_shuffle_task_count(stages) >= NUM_TASKS
    with connect_duckdb(shop) as connection:
        count_exprs = "count(DISTINCT order_number), count(DISTINCT customer_key)"
        expected = connection.sql(
            f"SELECT product_key, {count_exprs} FROM fact_sales GROUP BY ALL"
        ).fetchall()
    assert_same_rows(
        collect_rows(report.read(), "product_key", "total_orders", "total_customers"),
        expected,
    )


def test_count_distinct_by_group_avoids_shuffle_fan_out(spark):
    members_df = spark.range(NUM_LINES).selectExpr(
        "id AS member", "id % 5 AS set", "1 AS members"
    )
    groups_df = spark.range(50).selectExpr("id % 5 AS set", "id AS group")
    with stages_run(spark) as stages:
        assert dict(
            collect_rows(count_distinct_by_group(members_df, groups_df))
        ) == dict.fromkeys(range(50), NUM_LINES // 5)
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 3 * NUM_LINES


def test_mart_does_not_shuffle_after_dimension_joins(
    spark, odd_folder, as_on_a_cluster
):
    post_shuffle_plan = get_executed_plan(
        denormalize_sales(open_star(spark, odd_folder))
    ).split("Exchange")[0]
    assert post_shuffle_plan.count("Join") == 2


@pytest.mark.parametrize("customer", [1, None])
def test_mart_distributes_duplicate_rows_of_hot_customer_across_files(
    spark, empty_folder, monkeypatch, customer
):
    monkeypatch.setattr("tallystar.plans.mart.LINES_PER_SLICE", 100)
    sales_df = make_df(spark, SALES, [make_sale(customer=customer)] * 400).repartition(
        4
    )
    star = open_star(spark, empty_folder)
    mart_df = build_sales_mart(spark, Star(sales_df, star.customers, star.products))
    assert (mart_df.count(), len(mart_df.inputFiles())) == (400, 4)
