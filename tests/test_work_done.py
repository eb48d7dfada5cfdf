"""Tests for scan and join row counts in expensive jobs, measured with Spark SQL metrics. All input is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallystar import Star, analyses
from tallystar.analyses.reports.drilldown import cube_of_sales
from tallystar.incremental.products import RunningProductReport
from tallystar.plans.mart import build_sales_mart
from tallystar.schema import CUSTOMERS, PRODUCTS, SALES, SALES_FEED
from tallystar.session import temporary_settings
from tallystar.sources import files
from tallystar.sources.ledger import Ledger
from tallystar.sources.stored import KeyedTable, VersionedTable
from tests.support import (
    get_executed_plan,
    make_df,
    make_message,
    collect_rows,
    make_sale,
)


@contextmanager
def rows_made(spark: SparkSession) -> Iterator[Counter]:
    """Count the output rows of the joins and the Parquet scans that run inside a ``with`` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    row_counts = Counter()
    baseline_id = get_last_execution_id()
    yield row_counts
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        entries = status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        metric_values = dict(entry.split(" -> ", 1) for entry in entries if entry)
        for node in to_list(status_store.planGraph(execution_id).allNodes()):
            if operator := next(
                (
                    operator
                    for operator in ("Join", "Scan parquet")
                    if operator in node.name()
                ),
                None,
            ):
                (row_metric,) = [
                    metric
                    for metric in to_list(node.metrics())
                    if metric.name() == "number of output rows"
                ]
                row_counts[operator] += int(
                    metric_values.get(str(row_metric.accumulatorId()), "0").replace(
                        ",", ""
                    )
                )


@pytest.mark.parametrize(
    "analysis",
    [cube_of_sales, analyses.hierarchy_rollup, analyses.top_products_by_country_year],
)
def test_duplicate_dimension_rows_for_hot_key_do_not_cause_join_explosion(
    spark, analysis
):
    sales_df = make_df(
        spark,
        SALES,
        [make_sale(str(line // 2), product=line % 2 + 1) for line in range(4_000)],
    )
    customers_df = make_df(
        spark,
        CUSTOMERS,
        [{"customer_key": 1, "country": str(country)} for country in range(40)],
    )
    hot_key_rows = [
        {"product_key": 1, "category": str(category)} for category in range(60)
    ]
    with rows_made(spark) as row_counts:
        analysis(
            spark,
            Star(
                sales_df,
                customers_df,
                make_df(spark, PRODUCTS, [*hot_key_rows, {"product_key": 2}]),
            ),
        ).collect()
    assert 4_000 <= row_counts["Join"] < 10 * 4_000


@pytest.mark.parametrize(
    ("lines_per_slice", "passes"),
    [(4_000, 3), (1_000, 4)],
    ids=["whole month", "hot customer"],
)
def test_mart_counts_rows_once_to_plan_partitions(
    spark, tables, monkeypatch, lines_per_slice, passes
):
    monkeypatch.setattr("tallystar.plans.mart.LINES_PER_SLICE", lines_per_slice)
    sales = [
        make_sale(str(line), customer=line % 100 if line % 5 else 0)
        for line in range(4_000)
    ]
    folder = tables(
        sales=sales, customers=[{"customer_key": 0}], products=[{"product_key": 1}]
    )
    with rows_made(spark) as row_counts:
        build_sales_mart(spark, folder)
    assert 4_000 <= row_counts["Scan parquet"] < passes * 4_000 + 500


def test_ledger_is_not_shuffled_or_scanned_outside_batch_key_range(
    spark, tmp_path, as_on_a_cluster
):
    ledger = Ledger(spark, tmp_path / "the shop's ids, 100%", "id long", "id")
    for start in (0, 10_000, 20_000):
        ledger.add_new(spark.range(start, start + 10_000), "delivery")
    known_keys_df = ledger.known_keys(spark.range(29_990, 30_010))
    with rows_made(spark) as row_counts:
        plan = get_executed_plan(known_keys_df)
    assert known_keys_df.count() == 10
    assert (plan.count("Bucketed: true"), plan.count("Exchange")) == (1, 1)
    assert 0 < row_counts["Scan parquet"] <= 10_000


def test_large_batch_is_not_rescanned_for_key_ranges(spark, tmp_path, as_on_a_cluster):
    ledger = Ledger(spark, tmp_path, "id long", "id")
    ledger.add_new(spark.range(100), "delivery")
    with rows_made(spark) as row_counts:
        ledger.add_new(spark.range(10_000), "delivery")
    assert 0 < row_counts["Scan parquet"] <= 2 * 10_000 + 100
    assert ledger.read().count() == 10_000


def test_incremental_report_skips_old_orders_when_adding_recent_sales(
    spark, tmp_path, as_on_a_cluster
):
    def make_feed_df(message_ids):
        return make_df(
            spark, SALES_FEED, [make_message(i, order=str(i // 2)) for i in message_ids]
        )

    report = RunningProductReport(spark, tmp_path)
    with temporary_settings(spark, {"parquet.page.row.count.limit": "200"}):
        report.start_from(make_feed_df(range(20_000, 60_000)))
    with rows_made(spark) as row_counts:
        report.add(make_feed_df(range(60_000, 61_000)))
    assert 0 < row_counts["Scan parquet"] < 20_000
    assert collect_rows(report.read(), "total_orders", "total_customers") == [
        (20_500, 1)
    ]


def test_keyed_table_prunes_scans_by_requested_keys(spark, tmp_path, as_on_a_cluster):
    table = KeyedTable(spark, tmp_path, "month date, name long", ["month", "name"])
    month = F.add_months(F.lit(date(2020, 1, 1)), (F.col("id") % 40).cast("int"))
    table.replace(
        spark.range(40_000).select(month.alias("month"), F.col("id").alias("name"))
    )
    keys_df = make_df(spark, "month date, name long", [(date(2020, 1, 1), 40)])
    with rows_made(spark) as row_counts:
        assert table.lookup(keys_df).count() == 1
        assert table.read(F.col("month").isin([date(2020, 2, 1)])).count() == 1_000
    assert 0 < row_counts["Scan parquet"] < 40_000


def test_current_version_is_found_without_listing_all_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallystar.sources.stored.VERSIONS_PER_SHELF", 3)
    table = VersionedTable(spark, tmp_path)
    for batch in range(1, 11):
        (table.replace if batch == 5 else table.append)(
            spark.range(batch, batch + 1), f"batch-{batch}"
        )
    assert sorted(collect_rows(table.read())) == [(batch,) for batch in range(5, 11)]
    assert len(table.superseded()) == 4
    names_in, listed_dirs = files.names_in, []
    monkeypatch.setattr(
        files,
        "names_in",
        lambda session, folder: listed_dirs.append(folder) or names_in(session, folder),
    )
    assert table.last_label() == "batch-10"
    assert listed_dirs == [tmp_path, f"{tmp_path}/from-000009"]
