"""Tests for tables updated incrementally from feed batches."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallystar.incremental.customers import CurrentCustomers
from tallystar.incremental.history import customer_history, revenue_by_country_at_sale
from tallystar.incremental.products import RunningProductReport
from tallystar.incremental.sales import GrowingSales
from tallystar.schema import CUSTOMER_FEED, CUSTOMERS, SALES, SALES_FEED
from tallystar.sources.star import read_table
from tallystar.sources.stored import KeyedTable
from tests.support import (
    assert_same_rows,
    make_change,
    make_df,
    make_message,
    collect_rows,
    make_sale,
)


def test_deduplicates_messages_within_and_across_batches(
    spark, tmp_path, at_either_scale
):
    first_batch = [make_message(1), make_message(1), make_message(2)]
    second_batch = [
        make_message(2),
        make_message(3, on="2019-05-05"),
        make_message(4, on=None, amount=None),
    ]
    for batch in (first_batch, second_batch, first_batch):
        sales = GrowingSales(spark, tmp_path)
        sales.start_from(make_df(spark, SALES, [make_sale(), make_sale()]))
        sales.add(make_df(spark, SALES_FEED, batch))
    expected = [
        (date(2024, 1, 1), 4, 2, 4, 4),
        (date(2019, 5, 1), 1, 1, 1, 1),
        (None, 1, 1, None, 1),
    ]
    assert_same_rows(collect_rows(sales.monthly_receipt()), expected)
    assert sales.read().schema == SALES.schema


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_applies_latest_change_regardless_of_arrival_order(spark, tmp_path, order):
    initial_rows = [
        (1, "old"),
        (1, "old too"),
        (2, "old"),
        (3, "kept"),
        (3, "kept"),
        (4, "old"),
        (None, "keyless"),
    ]
    batches = [
        [
            make_change(1, "2025-03-01", 1, country="late in time"),
            make_change(2, "2025-03-01", 2, deleted=True),
            make_change(3, "2025-01-01", 4, deleted=True),
            make_change(4, "2025-01-01", 5, country="lower id"),
            make_change(5, "2025-01-01", None, country="lost"),
        ],
        [
            make_change(6, "2025-02-01", 1, country="early in time"),
            make_change(7, "2025-02-01", 2, country="before deletion"),
            make_change(8, "2025-02-01", 4, country=None),
            make_change(9, "2025-01-01", 5, country="higher id"),
            make_change(10, "2025-01-01", 6, deleted=True),
        ],
    ]
    for batch_index in order:
        customers = CurrentCustomers(spark, tmp_path)
        customers.start_from(
            make_df(
                spark,
                CUSTOMERS,
                [
                    {"customer_key": key, "country": country}
                    for key, country in initial_rows
                ],
            )
        )
        customers.add(make_df(spark, CUSTOMER_FEED, batches[batch_index]))
    expected = [
        (1, "late in time"),
        (3, "kept"),
        (3, "kept"),
        (4, None),
        (5, "higher id"),
        (None, "keyless"),
    ]
    assert_same_rows(
        collect_rows(customers.read(), "customer_key", "country"), expected
    )
    assert collect_rows(customers.rejected_changes(), "change_id") == [(5,)]


def test_product_report_aggregates_batches_after_interrupted_upsert(
    spark, tmp_path, monkeypatch, at_either_scale
):
    report = RunningProductReport(spark, tmp_path)
    report.start_from(
        make_df(
            spark,
            SALES,
            [
                make_sale("A", amount=4_000),
                make_sale("A", amount=4_000),
                make_sale("Z", on=None),
            ],
        )
    )
    first_batch_df = make_df(
        spark,
        SALES_FEED,
        [make_message(1, order="A", customer=2, on="2023-12-31", amount=1_999)] * 2,
    )
    second_batch_df = make_df(
        spark,
        SALES_FEED,
        [
            make_message(2, order="B", customer=2),
            make_message(3, order=None, product=None),
        ],
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        report.add(first_batch_df)
    for batch_df in (second_batch_df, first_batch_df, second_batch_df):
        RunningProductReport(spark, tmp_path).add(batch_df)
    assert_same_rows(
        collect_rows(report.read()),
        [
            (1, date(2024, 1, 1), 1, 2, 2, 10_000, 4, "Mid-Range"),
            (None, date(2024, 1, 1), 0, 0, 1, 1, 1, "Low-Performer"),
        ],
    )


def test_product_report_handles_empty_batches_null_dates_and_null_keys(
    spark, tables, tmp_path, at_either_scale
):
    report = RunningProductReport(spark, tmp_path)
    report.start_from(make_df(spark, SALES, [make_sale("", product=None, customer=-1)]))
    null_key_batch = [make_message(-1, order=None, product=None, customer=None)] * 2
    existing_key_batch = [
        *null_key_batch,
        make_message(2, order="", product=None, customer=-1),
    ]
    for batch in ([], [make_message(1, on=None)], null_key_batch, existing_key_batch):
        report.add(read_table(spark, tables(messages=batch), SALES_FEED))
    assert collect_rows(
        report.read(), "product_key", "total_orders", "total_customers", "total_sales"
    ) == [(None, 1, 1, 3)]


def test_does_not_double_count_after_journal_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallystar.sources.stored.MIN_CHANGES_TO_COMPACT", 2)
    report = RunningProductReport(spark, tmp_path)
    report.start_from(make_df(spark, SALES, [make_sale()]))
    for message_id in (1, 2, 1):
        report.add(
            make_df(
                spark,
                SALES_FEED,
                [make_message(message_id, order=str(message_id), amount=10)],
            )
        )
    assert [version.label for version in report.journal.current()] == [
        "compacted",
        "delivery",
    ]
    assert collect_rows(
        report.read(), "total_orders", "total_customers", "total_sales"
    ) == [(3, 1, 21)]


COUNTRY_CHANGE_TABLES = {
    "customers": [
        {"customer_key": 1, "country": "B"},
        {"customer_key": 1, "country": "A"},
    ],
    "changes": [
        make_change(1, "2025-01-10", 1, country="overruled"),
        make_change(2, "2025-01-10", 1, country="C"),
        make_change(3, "2025-01-20", 1, deleted=True),
        make_change(4, "2025-01-30", 1, country="D"),
    ],
}


def test_delete_closes_scd2_version_without_opening_new_one(spark, tables, tmp_path):
    source_dir = tables(**COUNTRY_CHANGE_TABLES)
    for _ in ("run", "rerun"):
        history_df = customer_history(spark, source_dir, tmp_path)
    jan_10, jan_20, jan_30 = (datetime(2025, 1, day) for day in (10, 20, 30))
    assert_same_rows(
        collect_rows(history_df, "country", "valid_from", "valid_to", "is_current"),
        [
            ("A", None, jan_10, False),
            ("B", None, jan_10, False),
            ("C", jan_10, jan_20, False),
            ("D", jan_30, None, True),
        ],
    )


def test_attributes_revenue_to_country_at_time_of_sale(spark, tables):
    timestamps = ["2025-01-09 23:59:59", "2025-01-10", "2025-01-25", "2025-01-31"]
    source_dir = tables(
        messages=[
            make_message(i, sent_at, amount=10**i)
            for i, sent_at in enumerate(timestamps)
        ],
        **COUNTRY_CHANGE_TABLES,
    )
    revenue = dict(
        collect_rows(
            revenue_by_country_at_sale(spark, source_dir), "country", "total_revenue"
        )
    )
    assert revenue == {"A": 1, "C": 10, None: 100, "D": 1_000}
