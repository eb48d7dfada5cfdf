"""Tests for the analyses on small synthetic inputs, with hand-calculated results independent of the reference SQL."""

from __future__ import annotations

from datetime import date

from tallystar import analyses
from tallystar.analyses.reports.drilldown import cube_of_sales
from tests.support import assert_same_rows, collect_rows, make_sale

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def test_launch_curve_aligns_products_by_earliest_start_date(spark, tables):
    start_dates = [(1, date(2024, 1, 31)), (1, date(2024, 6, 1)), (2, MARCH), (3, None)]
    products = [
        {"product_key": key, "product_line": "Trail", "start_date": start}
        for key, start in start_dates
    ]
    order_lines = [
        (1, "2023-12-31", 1),
        (1, "2024-02-01", 10),
        (2, "2024-04-30", 5),
        (3, "2024-04-30", 99),
        (1, None, 99),
    ]
    data_dir = tables(
        products=products,
        sales=[
            make_sale(product=key, on=order_date, amount=amount)
            for key, order_date, amount in order_lines
        ],
    )
    curve_df = analyses.product_launch_curve(spark, data_dir)
    assert_same_rows(
        collect_rows(curve_df), [("Trail", -1, 1, 1, 1, 1), ("Trail", 1, 2, 15, 2, 7)]
    )


def test_repurchase_intervals_use_distinct_order_dates_and_group_by_end_year(
    spark, tables
):
    dates_by_customer = {
        1: ["2023-12-30", "2024-01-02", "2024-01-02", "2024-01-12"],
        2: ["2024-02-28", "2024-03-01"],
        3: [None],
    }
    data_dir = tables(
        sales=[
            make_sale(customer=key, on=order_date)
            for key, dates in dates_by_customer.items()
            for order_date in dates
        ]
    )
    assert collect_rows(analyses.repurchase_intervals(spark, data_dir)) == [
        (2024, 3, 5.0, 3, 10, 10)
    ]


def test_age_groups_use_birth_year_and_exclude_unmatched_customers(spark, tables):
    birthdates = {
        1: date(2005, 12, 31),
        2: date(1996, 1, 1),
        3: date(2006, 1, 1),
        4: None,
    }
    customers = [
        {"customer_key": key, "birthdate": birthdate}
        for key, birthdate in birthdates.items()
    ]
    amounts = {1: 10, 2: 5, 3: 7, 4: 6_000, 9: 1}
    sales = [
        make_sale(str(key), customer=key, amount=amount)
        for key, amount in amounts.items()
    ]
    data_dir = tables(
        customers=customers,
        sales=[*sales, make_sale("again", customer=4, on="2025-01-01")],
    )
    assert_same_rows(
        collect_rows(analyses.sales_by_age_group(spark, data_dir, date(2025, 7, 1))),
        [
            ("20-29", "New", 2, 2, 15, 7),
            ("Under 20", "New", 1, 1, 7, 7),
            ("50 and above", "VIP", 1, 2, 6_001, 6_001),
        ],
    )


def test_cohort_retention_omits_inactive_months(spark, tables):
    order_days = [
        (1, "01-31"),
        (1, "03-01"),
        (1, "03-02"),
        (2, "01-01"),
        (3, "03-05"),
        (None, "02-01"),
    ]
    order_lines = [(key, f"2024-{day}") for key, day in order_days]
    cohorts_df = analyses.cohort_retention(
        spark,
        tables(
            sales=[
                make_sale(customer=key, on=order_date)
                for key, order_date in order_lines
            ]
        ),
    )
    expected = [
        (JANUARY, 0, 2, 2, 1.0, 2),
        (JANUARY, 2, 2, 1, 0.5, 2),
        (MARCH, 0, 1, 1, 1.0, 1),
    ]
    assert_same_rows(collect_rows(cohorts_df), expected)


def test_category_margin_excludes_lines_with_null_cost_or_amount(spark, tables):
    products = [
        {"product_key": 1, "category": "Tents", "cost": 30},
        {"product_key": 2, "category": "Tents"},
    ]
    sales = [
        make_sale(amount=80, quantity=2),
        make_sale(amount=None),
        make_sale(product=2, amount=500),
        make_sale(product=9),
    ]
    margins_df = analyses.category_margin(spark, tables(products=products, sales=sales))
    assert_same_rows(
        collect_rows(margins_df),
        [(2024, "Tents", 1, 2, 80, 60, 20, 25.0), (2024, None, 0, 1, 0, 0, 0, None)],
    )


def test_moving_average_price_spans_three_months_with_sales_and_truncates_both_averages(
    spark, tables
):
    prices = [
        ("2024-01-01", 10),
        ("2024-01-09", 11),
        ("2024-02-01", 21),
        ("2024-06-01", 30),
        ("2025-01-01", 50),
    ]
    moving_avg_df = analyses.moving_average_price(
        spark,
        tables(
            sales=[
                make_sale(on=order_date, price=price) for order_date, price in prices
            ]
        ),
    )
    expected = [(10, 10), (21, 15), (30, 20), (50, 33)]
    assert (
        collect_rows(
            moving_avg_df.orderBy("order_month"), "avg_price", "moving_average_price"
        )
        == expected
    )


def test_sales_by_date_part_aggregates_across_years_and_starts_weeks_on_monday(
    spark, tables
):
    sales = [
        make_sale(on="2024-01-01"),
        make_sale(on="2023-01-01", amount=10),
        make_sale(on="2024-04-01", customer=2, amount=100),
    ]
    assert_same_rows(
        collect_rows(
            analyses.sales_by_date_part(
                spark, tables(sales=[*sales, make_sale(on=None)])
            )
        ),
        [
            *[("quarter", 1, 11, 1, 2), ("quarter", 2, 100, 1, 1)],
            *[("month", 1, 11, 1, 2), ("month", 4, 100, 1, 1)],
            *[("weekday", 1, 101, 2, 2), ("weekday", 7, 10, 1, 1)],
        ],
    )


def test_revenue_bridge_reports_null_customer_sales_separately(spark, tables):
    order_lines = [
        (1, "2023-01-01", 10),
        (None, "2023-01-01", 7),
        (1, "2024-01-01", 15),
        (None, "2024-01-01", 3),
    ]
    data_dir = tables(
        sales=[
            make_sale(customer=key, on=order_date, amount=amount)
            for key, order_date, amount in order_lines
        ]
    )
    bridge_rows = collect_rows(analyses.customer_revenue_bridge(spark, data_dir))
    assert_same_rows(
        bridge_rows,
        [(2023, 0, 10, 0, 0, 0, 0, 7, 17), (2024, 17, 0, 0, 5, 0, 0, -4, 18)],
    )


def test_rollup_and_cube_count_distinct_orders_with_duplicate_product_keys(
    spark, tables
):
    product_categories = [
        (1, "Camp"),
        (1, "Hike"),
        (2, "Camp"),
        (3, "Hike"),
        (3, "Ski"),
    ]
    products = [
        {"product_key": key, "category": category}
        for key, category in product_categories
    ]
    order_lines = [
        ("A", 1, 1),
        ("A", 2, 10),
        ("A", 3, 100),
        ("B", 2, 1_000),
        (None, 9, 5),
    ]
    data_dir = tables(
        products=products,
        sales=[
            make_sale(order, key, amount=amount) for order, key, amount in order_lines
        ],
    )
    expected = [("Camp", 1_011, 2), ("Hike", 101, 1), ("Ski", 100, 1), (None, 5, 0)]
    columns = ["category", "total_sales", "total_orders"]
    assert_same_rows(
        collect_rows(
            analyses.hierarchy_rollup(spark, data_dir).filter("depth = 1"), *columns
        ),
        expected,
    )
    assert_same_rows(
        collect_rows(cube_of_sales(spark, data_dir).filter("rolled_up = 6"), *columns),
        expected,
    )
