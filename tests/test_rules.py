"""Minimal test cases for rules that a naive Spark implementation gets wrong."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallystar import SegmentRules, Star, analyses, ignoring_case
from tallystar.sources.star import open_star
from tests.support import assert_same_rows, parse_date, collect_rows, make_sale


def make_product_tables(*amounts):
    """Build rows for products named a, b, c and so on, assigning one sale of each given amount in order."""
    return {
        "sales": [
            make_sale(product=key, amount=amount) for key, amount in enumerate(amounts)
        ],
        "products": [
            {"product_key": key, "product_name": name, "category": name}
            for key, name in enumerate("abcdefgh")
        ],
    }


def test_means_are_truncated_toward_zero(spark, tables):
    assert collect_rows(
        analyses.average_price(
            spark, tables(sales=[make_sale(price=-3), make_sale(price=-4)])
        )
    ) == [(-3,)]


def test_totals_do_not_overflow_at_32_bits(spark, tables):
    assert collect_rows(
        analyses.total_sales(spark, tables(sales=[make_sale(amount=2_000_000_000)] * 2))
    ) == [(4_000_000_000,)]


def test_duplicate_dimension_rows_fan_out_sales(spark, tables):
    products = [
        {"product_key": 1, "category": name} for name in ("Tents", "Tents", "Boots")
    ]
    revenue_df = analyses.revenue_by_category(
        spark, tables(sales=[make_sale(amount=10)], products=products)
    )
    assert collect_rows(revenue_df) == [("Tents", 20), ("Boots", 10)]


def test_null_join_keys_do_not_match(spark, tables):
    folder = tables(
        sales=[make_sale(product=None, amount=10)],
        products=[{"product_key": None, "category": "Tents"}],
    )
    assert collect_rows(analyses.revenue_by_category(spark, folder)) == [(None, 10)]


def test_order_shared_by_unmatched_customers_counts_once(spark, tables):
    folder = tables(
        sales=[
            make_sale("A", customer=8),
            make_sale("A", customer=9),
            make_sale("A", customer=None),
        ]
    )
    assert collect_rows(
        analyses.customer_report(spark, folder), "customer_key", "total_orders"
    ) == [(None, 1)]
    assert collect_rows(analyses.fewest_order_customers(spark, folder)) == [
        (None, None, None, 1)
    ]


def test_avg_order_value_is_zero_when_order_numbers_are_null(spark, tables):
    report_df = analyses.customer_report(
        spark, tables(sales=[make_sale(order=None, amount=9)])
    )
    assert collect_rows(report_df, "total_orders", "avg_order_value") == [(0, 0)]


def test_rankings_handle_ties_at_cutoff(spark, tables):
    folder = tables(**make_product_tables(9, 9, 7, 7, 5, None))
    ranks = {"a": 1, "b": 1, "c": 3, "d": 3}
    dense_ranks = {"a": 1, "b": 1, "c": 2, "d": 2, "e": 3}
    assert collect_rows(analyses.top_products(spark, folder, n=3)) == [
        ("a", 9),
        ("b", 9),
        ("c", 7),
    ]
    assert collect_rows(analyses.bottom_products(spark, folder, n=3)) == [
        ("f", None),
        ("e", 5),
        ("c", 7),
    ]
    assert (
        dict(
            collect_rows(
                analyses.ranked_products(spark, folder, n=3),
                "product_name",
                "rank_products",
            )
        )
        == ranks
    )
    assert (
        dict(
            collect_rows(
                analyses.dense_ranked_products(spark, folder, n=3),
                "product_name",
                "rank_products",
            )
        )
        == dense_ranks
    )


def test_null_revenues_tie_for_last_rank(spark, tables):
    ranked_df = analyses.ranked_products(
        spark, tables(**make_product_tables(None, -5, None))
    )
    assert_same_rows(
        collect_rows(ranked_df), [("b", -5, 1), ("a", None, 2), ("c", None, 2)]
    )


def test_share_is_null_when_total_is_zero(spark, tables):
    shares_df = analyses.category_share(spark, tables(**make_product_tables(5, -5)))
    assert collect_rows(shares_df) == [("a", 5, 0, None), ("b", -5, 0, None)]


def test_rounds_half_away_from_zero_despite_floating_point_error(spark, tables):
    shares_df = analyses.category_share(
        spark, tables(**make_product_tables(100_000, 1_005, -1_005))
    )
    assert collect_rows(shares_df, "percentage_of_total") == [
        (100.0,),
        (1.01,),
        (-1.01,),
    ]


def test_grouping_is_case_sensitive_unless_case_is_ignored(spark, tables):
    spellings = ["Île", "îLE  ", " Île"]
    folder = tables(
        customers=[
            {"customer_key": key, "country": name} for key, name in enumerate(spellings)
        ]
    )
    assert analyses.customers_by_country(spark, folder).count() == 3
    merged_df = analyses.country_sales_ignoring_case(spark, folder)
    assert dict(collect_rows(merged_df, "country", "spellings")) == {
        "île": 2,
        " île": 1,
    }


def test_month_labels_sort_lexicographically(spark, tables):
    labels_df = analyses.sales_by_month_label(
        spark, tables(sales=[make_sale(on="2020-01-05"), make_sale(on="2020-04-05")])
    )
    assert collect_rows(labels_df, "order_date") == [("2020-Apr",), ("2020-Jan",)]


def test_active_customer_window_is_exactly_90_days(spark, tables):
    sales = [
        make_sale(on="2024-01-01"),
        make_sale(customer=None, on="2024-03-30"),
        make_sale(customer=None, on="2024-03-31"),
    ]
    daily_df = analyses.rolling_active_customers(spark, tables(sales=sales)).orderBy(
        "order_date"
    )
    assert collect_rows(daily_df, "active_customers", "window_sales") == [
        (1, 1),
        (1, 2),
        (0, 2),
    ]


def test_anomaly_score_is_null_for_large_constant_baseline(spark, tables):
    days = [
        (date(2024, 1, 1) + timedelta(days=offset)).isoformat() for offset in range(30)
    ]
    amounts = [2**31 - 1] * 28 + [0, -(2**31)]
    sales = [
        make_sale(on=day, amount=amount)
        for day, amount in zip(days, amounts, strict=True)
    ] * 7
    scored_rows = collect_rows(
        analyses.daily_sales_anomalies(spark, tables(sales=sales)).orderBy("order_date")
    )
    assert scored_rows[27][2:] == (None, None, False)
    assert scored_rows[28][2:] == (7.0 * (2**31 - 1), None, False)
    assert scored_rows[29][4] is True


def test_shipping_percentiles_are_not_interpolated(spark, tables):
    sales = [
        make_sale(shipping_date=parse_date("2024-01-01") + timedelta(days=delay))
        for delay in [-1, *range(1, 21)]
    ]
    delays_df = analyses.shipping_delays(spark, tables(sales=sales))
    stats = collect_rows(
        delays_df, "order_lines", "shipped_lines", "avg_days", "median_days", "p95_days"
    )
    assert stats == [(21, 20, 10.5, 10, 19)]


def test_rejects_unknown_grain(spark, empty_folder):
    with pytest.raises(ValueError, match="grain"):
        analyses.cumulative_sales(spark, empty_folder, "decade")


def test_analyses_accept_star_built_from_dataframes(spark, tables):
    star = open_star(spark, tables(**make_product_tables(1, 2, 3)))
    filtered_star = Star(
        star.sales.filter("sales_amount < 3"), star.customers, star.products
    )
    assert collect_rows(analyses.top_products(spark, filtered_star)) == [
        ("b", 2),
        ("a", 1),
    ]


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("distinct_countries", ["country"], False),
        ("product_hierarchy", ["category", "subcategory", "product_name"], False),
        ("customers_by_country", ["total_customers"], True),
        ("customers_by_gender", ["total_customers"], True),
        ("products_by_category", ["total_products"], True),
        ("average_cost_by_category", ["avg_cost"], True),
        ("revenue_by_category", ["total_revenue"], True),
        ("revenue_by_customer", ["total_revenue"], True),
        ("items_by_country", ["total_sold_items"], True),
        ("top_customers", ["total_revenue"], True),
        ("fewest_order_customers", ["total_orders", "customer_key"], False),
        ("product_cost_segments", ["total_products"], True),
        ("customer_segments", ["total_customers"], True),
        ("sales_by_year_month", ["order_year", "order_month"], False),
        ("sales_by_month", ["order_date"], False),
        ("cumulative_sales_monthly", ["order_date"], False),
    ],
)
def test_sorted_results_treat_null_as_lowest(
    spark, odd_folder, as_on_a_cluster, name, columns, descending
):
    rows = getattr(analyses, name)(spark, odd_folder).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in columns] for row in rows
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_any_analysis_can_ignore_case(spark, tables):
    folder = tables(
        sales=[
            make_sale("A1", product=1),
            make_sale("a1 ", product=2),
            make_sale(" a1", product=2),
        ],
        products=[
            {"product_key": 1, "product_name": "Écho"},
            {"product_key": 2, "product_name": "éCHO "},
        ],
    )
    star = ignoring_case(open_star(spark, folder))
    assert collect_rows(analyses.order_count(spark, star)) == [(2,)]
    assert collect_rows(analyses.top_products(spark, star)) == [("écho", 3)]


def test_volume_effect_uses_prior_year_price(spark, tables):
    sales = [
        make_sale(on="2023-05-01", amount=100, quantity=10),
        make_sale(on="2024-05-01", amount=180, quantity=15),
    ]
    bridge_df = analyses.price_volume_bridge(spark, tables(sales=sales))
    components = collect_rows(
        bridge_df, "order_year", "added_sales", "volume_effect", "price_effect"
    )
    assert_same_rows(components, [(2023, 100, 0, 0), (2024, 0, 50, 30)])


def test_order_line_is_overdue_from_day_after_due_date_until_shipped(spark, tables):
    due_date = parse_date("2024-01-03")
    sales = [
        make_sale(amount=5, due_date=due_date, shipping_date=parse_date("2024-01-09")),
        make_sale(amount=70, due_date=due_date, shipping_date=parse_date("2024-01-04")),
        make_sale(amount=900),
    ]
    backlog_df = analyses.order_backlog(spark, tables(sales=sales))
    assert_same_rows(
        collect_rows(backlog_df, "day", "open_sales", "overdue_lines"),
        [
            (parse_date("2024-01-01"), 975, 0),
            (parse_date("2024-01-04"), 905, 1),
            (parse_date("2024-01-09"), 900, 0),
        ],
    )


@pytest.mark.parametrize(
    "changes",
    ['{"age_edges": [30, 20]}', '{"cost_edges": []}', '{"vip_spending": "1 OR true"}'],
)
def test_rejects_invalid_segment_rules(changes):
    with pytest.raises(ValueError, match="must"):
        SegmentRules.from_json(changes)
