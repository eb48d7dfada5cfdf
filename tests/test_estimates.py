"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar import Results, Star, analyses
from tallystar.analyses.estimates.sketches import (
    ORDER_VALUE_QUANTILES,
    merged_reach_aggs,
)
from tallystar.sources.star import open_star
from tests.support import collect_rows, make_sale


@pytest.fixture(scope="module", params=["sample_tables", "odd_folder", "wide"])
def star(request, spark):
    """Return each dataset. ``wide`` has high enough cardinality to fill every sketch and puts frequent products last."""
    if request.param != "wide":
        return open_star(spark, request.getfixturevalue(request.param))
    sales_df = spark.range(120_000).selectExpr(
        "concat('N', id div 2) AS order_number",
        "CASE WHEN id < 60000 THEN id WHEN id < 90000 THEN -1 ELSE -floor(sqrt((id - 90000) / 6)) END AS product_key",
        "id * 7 % 50021 AS customer_key",
        "date_add(DATE '2024-01-01', int(id % 60)) AS order_date",
        "int(id * 31 % 9973) AS sales_amount",
    )
    return Star(sales_df, None, None)


@pytest.fixture(scope="module")
def lines(star):
    return star.sales.filter(F.col("order_date").isNotNull()).collect()


def assert_approx_counts_close(row, group_lines):
    for estimate, column in (
        (row.approx_customers, "customer_key"),
        (row.approx_orders, "order_number"),
    ):
        exact = len({line[column] for line in group_lines} - {None})
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_distinct_counts_are_within_tolerance_for_every_period(spark, star, lines):
    lines_by_period = defaultdict(list)
    for line in lines:
        month = line.order_date.replace(day=1)
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            lines_by_period[period].append(line)
    rows = analyses.approx_distinct_rollup(spark, star).collect()
    assert len(rows) == len(lines_by_period)
    for row in rows:
        assert row.order_lines == len(lines_by_period[row.grain, row.period_start])
        assert_approx_counts_close(row, lines_by_period[row.grain, row.period_start])


def test_persisted_sketches_can_be_merged_across_months(spark, tables, tmp_path):
    sales = [
        make_sale("", on="2024-01-05"),
        make_sale("B", on="2024-02-05"),
        make_sale("C", customer=2, on="2024-03-05"),
    ]
    analyses.approx_distinct_rollup(spark, tables(sales=sales), tmp_path)
    sketches_df = (
        Results(spark, tmp_path)
        .read("monthly_reach")
        .filter(F.col("order_month") < date(2024, 3, 1))
    )
    assert collect_rows(sketches_df.agg(*merged_reach_aggs())) == [(2, 1, 2)]


def test_product_reach_is_within_tolerance(spark, star, lines):
    lines_by_product = defaultdict(list)
    for line in lines:
        lines_by_product[line.product_key].append(line)
    rows = analyses.approx_product_reach(spark, star).collect()
    assert len(rows) == len(lines_by_product)
    for row in rows:
        amounts = [
            line.sales_amount
            for line in lines_by_product[row.product_key]
            if line.sales_amount is not None
        ]
        assert row.total_sales == (sum(amounts) if amounts else None)
        assert_approx_counts_close(row, lines_by_product[row.product_key])


def test_order_value_quantiles_are_within_tolerance(spark, star, lines):
    lines_by_order = defaultdict(list)
    values_by_year = defaultdict(list)
    for line in lines:
        if line.order_number is not None and line.sales_amount is not None:
            lines_by_order[line.order_number].append(line)
    for order_lines in lines_by_order.values():
        values_by_year[min(line.order_date for line in order_lines).year].append(
            sum(line.sales_amount for line in order_lines)
        )
    rows = analyses.approx_order_value_quantiles(spark, star).collect()
    assert {row.order_year: row.total_orders for row in rows} == {
        year: len(values) for year, values in values_by_year.items()
    }
    for row in rows:
        values = np.array(values_by_year[row.order_year])
        for name, quantile in ORDER_VALUE_QUANTILES.items():
            assert row[name] in values
            assert (
                np.mean(values < row[name]) - 0.005
                <= quantile
                <= np.mean(values <= row[name]) + 0.005
            )


def test_frequent_product_counts_are_within_tolerance(spark, star, lines):
    exact_counts = Counter(
        (line.order_date.year, line.product_key)
        for line in lines
        if line.product_key is not None
    )
    yearly_totals = Counter(
        line.order_date.year for line in lines if line.product_key is not None
    )
    estimates = {
        (row.order_year, row.product_key): row
        for row in analyses.approx_frequent_products(spark, star).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * yearly_totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.year_lines == yearly_totals[row.order_year]
        assert exact_counts[key] >= 0.004 * row.year_lines
        assert abs(row.approx_lines - exact_counts[key]) <= 0.001 * row.year_lines


@pytest.mark.parametrize(
    "name", [name for name in analyses.__all__ if name.startswith("approx_")]
)
def test_empty_input_returns_no_rows(spark, empty_folder, name):
    assert collect_rows(getattr(analyses, name)(spark, empty_folder)) == []
