"""Tests against hand-calculated results for eleven order lines that cover business rule boundary cases."""

from __future__ import annotations

from datetime import date

import pytest

from tallystar import SegmentRules, analyses
from tests.support import (
    assert_same_rows,
    parse_date,
    collect_rows,
    make_sale,
    write_tables,
)

AS_OF = date(2024, 1, 1)

# Synthetic customer data.
CUSTOMERS = [
    (1, "Ada", "Lee", "DE", parse_date("1974-12-31")),
    (2, "Bo", None, "DE", parse_date("2004-12-31")),
    (3, "Cy", "Ng", "FR", None),
    (4, "Di", "Oz", None, parse_date("2005-01-01")),
    (5, "Ed", "Po", "FR", parse_date("1990-06-15")),
]
PRODUCTS = [
    (10, "Bolt", "Parts", 99),
    (11, "Bolt", "Parts", 100),
    (12, "Frame", "Bikes", 500),
    (13, "Motor", "Bikes", 1000),
    (14, "Kit", None, None),
    (15, "Cargo", "Bikes", 1001),
]
SALES = [
    make_sale("O1", 12, 1, "2021-01-31", 5000, 1, 5000),
    make_sale("O2", 10, 1, "2022-01-01", 1, 1, 1),
    make_sale("O3", 12, 2, "2021-04-15", 2500, 1, 2500),
    make_sale("O4", 12, 2, "2023-04-15", 2500, 1, 2500),
    make_sale("O5", 11, 2, None, 7, 1, 7),
    make_sale("O6", 13, 3, "2023-02-10", 50000, 200, 250),
    make_sale("O6", 14, 3, "2023-02-10", 10, 0, None),
    make_sale("O7", 14, 4, "2023-04-01", 10, 3, 3),
    make_sale("O8", 98, 90, "2022-06-01", 20, 2, 10),
    make_sale("O9", 99, 91, "2023-06-01", 31, 1, 31),
    make_sale("O10", 11, 4, "2023-04-30", 50001, 1, 50001),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    customer_columns = (
        "customer_key",
        "first_name",
        "last_name",
        "country",
        "birthdate",
    )
    product_columns = ("product_key", "product_name", "category", "cost")
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        sales=SALES,
        customers=[dict(zip(customer_columns, row, strict=True)) for row in CUSTOMERS],
        products=[dict(zip(product_columns, row, strict=True)) for row in PRODUCTS],
    )


def test_headline_measures(spark, shop):
    assert collect_rows(analyses.headline_measures(spark, shop)) == [
        (110080, 212, 6030, 11, 10, 6, 5, 6)
    ]


def test_kpi_summary_counts_distinct_product_names(spark, shop):
    assert dict(collect_rows(analyses.kpi_summary(spark, shop)))["Total Products"] == 5


def test_cost_buckets_include_upper_bound_and_put_nulls_in_last_bucket(spark, shop):
    expected = {"Below 100": 1, "100-500": 2, "500-1000": 1, "Above 1000": 2}
    assert dict(collect_rows(analyses.product_cost_segments(spark, shop))) == expected


def test_segments_include_undated_sales_and_exclude_unmatched_customers(spark, shop):
    assert dict(collect_rows(analyses.customer_segments(spark, shop))) == {
        "VIP": 2,
        "New": 2,
        "Regular": 0,
    }


def test_category_share(spark, shop):
    expected = [
        ("Bikes", 60000, 110080, 54.51),
        ("Parts", 50009, 110080, 45.43),
        (None, 71, 110080, 0.06),
    ]
    assert collect_rows(analyses.category_share(spark, shop)) == expected


def test_cumulative_sales_truncate_average_price_twice(spark, shop):
    assert collect_rows(analyses.cumulative_sales(spark, shop)) == [
        (date(2021, 1, 1), 7500, 7500, 3750),
        (date(2022, 1, 1), 21, 7521, 1877),
        (date(2023, 1, 1), 102552, 110073, 4770),
    ]


def test_year_over_year_skips_years_without_sales(spark, shop):
    assert collect_rows(analyses.product_year_over_year(spark, shop)) == [
        (2022, None, 20, 25, -5, "Below Avg", None, None, "No Change"),
        (2023, None, 31, 25, 6, "Above Avg", 20, 11, "Increase"),
        (2022, "Bolt", 1, 25001, -25000, "Below Avg", None, None, "No Change"),
        (2023, "Bolt", 50001, 25001, 25000, "Above Avg", 1, 50000, "Increase"),
        (2021, "Frame", 7500, 5000, 2500, "Above Avg", None, None, "No Change"),
        (2023, "Frame", 2500, 5000, -2500, "Below Avg", 7500, -5000, "Decrease"),
        (2023, "Kit", 20, 20, 0, "Avg", None, None, "No Change"),
        (2023, "Motor", 50000, 50000, 0, "Avg", None, None, "No Change"),
    ]


def test_customer_report(spark, shop):
    report_df = analyses.customer_report(spark, shop, AS_OF).drop(
        "customer_number", "last_order_date", "total_quantity"
    )
    assert_same_rows(
        collect_rows(report_df),
        [
            (None, " ", None, "50 and above", "Regular", 7, 2, 51, 2, 12, 25, 4),
            (1, "Ada Lee", 50, "50 and above", "VIP", 24, 2, 5001, 2, 12, 2500, 416),
            (2, "Bo ", 20, "20-29", "Regular", 9, 2, 5000, 1, 24, 2500, 208),
            (3, "Cy Ng", None, "50 and above", "New", 11, 1, 50010, 2, 0, 50010, 50010),
            (4, "Di Oz", 19, "Under 20", "New", 9, 2, 50011, 2, 0, 25005, 50011),
        ],
    )


def test_product_report(spark, shop):
    report_df = analyses.product_report(spark, shop, AS_OF)
    assert_same_rows(
        collect_rows(
            report_df.drop(
                "product_name",
                "category",
                "subcategory",
                "cost",
                "last_sale_date",
                "total_quantity",
            )
        ),
        [
            (None, 7, "Low-Performer", 12, 2, 51, 2, 20.5, 25, 4),
            (10, 24, "Low-Performer", 0, 1, 1, 1, 1.0, 1, 1),
            (11, 9, "High-Performer", 0, 1, 50001, 1, 50001.0, 50001, 50001),
            (12, 9, "Mid-Range", 27, 3, 10000, 2, 3333.3, 3333, 370),
            (13, 11, "Mid-Range", 0, 1, 50000, 1, 250.0, 50000, 50000),
            (14, 9, "Low-Performer", 2, 2, 20, 2, 3.3, 10, 10),
        ],
    )


def test_reports_compute_age_as_of_today_by_default(spark, shop):
    current_year = spark.sql("SELECT year(current_date())").first()[0]
    assert (
        dict(
            collect_rows(analyses.customer_report(spark, shop), "customer_key", "age")
        )[1]
        == current_year - 1974
    )


def test_segment_thresholds_are_configurable(spark, shop):
    rules = SegmentRules(
        loyal_months=0, vip_spending=50010, cost_edges=(100, 1000), age_edges=(21, 65)
    )
    report_df = analyses.customer_report(spark, shop, AS_OF, rules).filter(
        "customer_key IN (1, 4)"
    )
    assert_same_rows(
        collect_rows(report_df, "age_group", "customer_segment"),
        [("21-64", "Regular"), ("Under 21", "VIP")],
    )
    bucket_counts = dict(
        collect_rows(analyses.product_cost_segments(spark, shop, rules))
    )
    assert bucket_counts == {"Below 100": 1, "100-1000": 3, "Above 1000": 2}


def test_report_revenue_reconciles_with_sales(spark, shop):
    expected = [
        (name, 110080, 7, 0, 51, 110073)
        for name in ("report_customers", "report_products")
    ]
    assert_same_rows(
        collect_rows(analyses.revenue_reconciliation(spark, shop)), expected
    )


def test_customers_keep_their_segment_through_years_without_purchases(spark, shop):
    assert_same_rows(
        collect_rows(analyses.segment_migration(spark, shop)),
        [
            (2021, None, "New", 2),
            (2022, None, "New", 1),
            (2022, "New", "New", 1),
            (2022, "New", "VIP", 1),
            (2023, None, "New", 3),
            (2023, "New", "New", 1),
            (2023, "New", "Regular", 1),
            (2023, "VIP", "VIP", 1),
        ],
    )


def test_unknown_label_puts_nulls_in_separate_bucket(spark, shop):
    rules = SegmentRules(unknown_label="Don't know")
    assert (
        dict(collect_rows(analyses.product_cost_segments(spark, shop, rules)))[
            "Don't know"
        ]
        == 1
    )
    age_groups = dict(
        collect_rows(
            analyses.customer_report(spark, shop, AS_OF, rules),
            "customer_key",
            "age_group",
        )
    )
    assert (age_groups[1], age_groups[3]) == ("50 and above", "Don't know")


def test_customer_churns_in_inactive_year_and_reactivates_on_next_purchase(spark, shop):
    assert_same_rows(
        collect_rows(analyses.customer_revenue_bridge(spark, shop)),
        [
            (2021, 0, 7500, 0, 0, 0, 0, 0, 7500),
            (2022, 7500, 20, 0, 0, -4999, -2500, 0, 21),
            (2023, 21, 100052, 2500, 0, 0, -21, 0, 102552),
        ],
    )


def test_year_to_date_excludes_later_months_of_prior_year(spark, shop):
    uncategorised_df = analyses.year_to_date_sales(spark, shop).filter(
        "category IS NULL AND order_year = 2023"
    )
    assert_same_rows(
        collect_rows(
            uncategorised_df,
            "order_month",
            "ytd_sales",
            "py_ytd_sales",
            "growth_percentage",
        ),
        [(2, 10, None, None), (4, 20, None, None), (6, 51, 20, 155.0)],
    )


def test_product_crossing_abc_threshold_stays_in_higher_class(spark, shop):
    classes = dict(
        collect_rows(
            analyses.product_abc_classes(spark, shop), "product_name", "abc_class"
        )
    )
    assert classes == {"Bolt": "A", "Motor": "A", "Frame": "B", None: "C", "Kit": "C"}
