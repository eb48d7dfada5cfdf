"""Tests that totals reconcile across analyses that group the same sales differently."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallystar import Star, analyses, open_star


@pytest.fixture(scope="module")
def star(spark, odd_folder):
    """Return edge-case sales with dimensions deduplicated by key, so joins do not double-count sales."""
    edge_case_star = open_star(spark, odd_folder)

    def deduplicate(dimension_df, key):
        return (
            dimension_df.groupBy(key)
            .agg(F.min(F.struct("*")).alias("row"))
            .select("row.*")
        )

    return Star(
        edge_case_star.sales,
        deduplicate(edge_case_star.customers, "customer_key"),
        deduplicate(edge_case_star.products, "product_key"),
    )


def total(df, expression):
    return df.selectExpr(f"sum({expression})").first()[0]


@pytest.mark.parametrize(
    ("name", "sales"),
    [
        ("revenue_by_category", "total_revenue"),
        ("revenue_by_customer", "total_revenue"),
        ("country_sales_ignoring_case", "total_revenue"),
        ("product_abc_classes", "total_sales"),
        ("hierarchy_rollup", "IF(depth = 2, total_sales, 0)"),
    ],
)
def test_breakdowns_reconcile_with_total_sales(spark, star, name, sales):
    assert total(getattr(analyses, name)(spark, star), sales) == total(
        star.sales, "sales_amount"
    )


@pytest.mark.parametrize(
    ("name", "sales"),
    [
        ("customer_report", "total_sales"),
        ("product_report", "total_sales"),
        ("sales_by_month_label", "total_sales"),
        ("cumulative_sales", "total_sales"),
        ("product_year_over_year", "current_sales"),
        ("price_volume_bridge", "total_sales"),
        ("customer_revenue_bridge", "total_sales"),
    ],
)
def test_reports_and_trends_reconcile_with_dated_sales(spark, star, name, sales):
    dated_sales = total(star.sales.filter("order_date IS NOT NULL"), "sales_amount")
    assert total(getattr(analyses, name)(spark, star), sales) == dated_sales


@pytest.mark.parametrize(
    ("name", "parts"),
    [
        (
            "customer_revenue_bridge",
            [
                "new_sales",
                "won_back_sales",
                "growth",
                "decline",
                "lost_sales",
                "unattributed_change",
            ],
        ),
        (
            "price_volume_bridge",
            ["volume_effect", "price_effect", "added_sales", "dropped_sales"],
        ),
    ],
)
def test_bridge_components_sum_to_year_over_year_change(spark, odd_folder, name, parts):
    rows = getattr(analyses, name)(spark, odd_folder).collect()
    assert rows
    assert all(
        row.previous_sales + sum(row[part] for part in parts) == row.total_sales
        for row in rows
    )


def test_customer_bridge_totals_match_yearly_sales(spark, sample_tables):
    bridge_totals = dict(
        analyses.customer_revenue_bridge(spark, sample_tables)
        .select("order_year", "total_sales")
        .collect()
    )
    yearly_sales = analyses.cumulative_sales(spark, sample_tables).collect()
    assert bridge_totals == {
        row.order_date.year: row.total_sales for row in yearly_sales
    }
