"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tallystar import analyses, open_star, ordered_between
from tallystar.schema import STAR_TABLES
from tallystar.session import temporary_settings
from tallystar.sources.exports import read_export
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.fixture
def plan_of(spark, odd_folder):
    return lambda name: get_executed_plan(getattr(analyses, name)(spark, odd_folder))


def find_fact_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_sales" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "headline_measures",
        "customer_report",
        "product_report",
        "cohort_retention",
        "segment_migration",
    ],
)
def test_fact_table_is_scanned_once_without_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert len(find_fact_scans(plan)) == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    (scan,) = find_fact_scans(plan_of("product_year_over_year"))
    assert (
        "ReadSchema: struct<product_key:bigint,order_date:date,sales_amount:int>"
        in scan
    )
    assert "PushedFilters: [IsNotNull(order_date)]" in scan


@pytest.mark.parametrize(
    "name",
    ["top_products", "bottom_products", "top_customers", "fewest_order_customers"],
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["ranked_products", "customer_share", "product_share"])
def test_shares_and_top_n_with_ties_avoid_window_functions(plan_of, name):
    assert "Window" not in plan_of(name)


def test_per_group_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("top_products_by_country_year")
    )


@pytest.mark.parametrize(
    "name",
    ["revenue_by_customer", "customer_report", "product_report", "category_margin"],
)
def test_large_dimension_is_not_broadcast(plan_of, as_on_a_cluster, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["customer_report", "product_report", "top_products_by_country_year"]
)
def test_large_dimension_join_is_salted_and_preserves_column_pruning(
    plan_of, as_on_a_cluster, name
):
    plan = plan_of(name)
    assert "SPARK_PARTITION_ID" in plan
    assert "shipping_date" not in find_fact_scans(plan)[0]


def test_date_filter_is_pushed_down_to_scan(spark, odd_folder):
    star = ordered_between(open_star(spark, odd_folder), last=date(2020, 12, 31))
    (scan,) = find_fact_scans(get_executed_plan(analyses.total_sales(spark, star)))
    assert "LessThanOrEqual(order_date,2020-12-31)" in scan


@pytest.mark.parametrize("table", STAR_TABLES, ids=lambda table: table.name)
def test_export_validation_codegen_stays_below_jit_limit(
    spark, tmp_path, capsys, table
):
    """The JVM does not JIT-compile methods over 8,000 bytes, so exceeding the limit halves load throughput."""
    read_export(spark, tmp_path, table).where("outcome != 'header'").explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
