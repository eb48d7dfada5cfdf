"""Tests for the streaming jobs. The ``deliver`` fixture restarts the job for each file and fails each batch once."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallystar.schema import PRODUCTS, SALES, SALES_FEED
from tallystar.sources.stored import VersionedTable
from tallystar.streaming.customers import CustomerSegments
from tallystar.streaming.exports import SalesFileLoader
from tallystar.streaming.jobs import STATE_STORE_SETTINGS
from tallystar.streaming.orders import OrderTotals
from tallystar.streaming.trends import CategoryRevenue, MonthlySales, TopProducts
from tests.support import (
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    make_sale,
    write_parquet,
)


def fail_after_write(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        raise InterruptedError("stopped by the test")

    return write_then_fail


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Feed one file to a job, fail it between its first write and Spark's batch commit, then restart it."""
    input_dir = tmp_path / "inbox"

    def run_with_restart(job, *messages):
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            SALES_FEED,
            messages,
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(
                VersionedTable, "replace", fail_after_write(VersionedTable.replace)
            )
            patch.setattr(
                VersionedTable, "append", fail_after_write(VersionedTable.append)
            )
            job.catch_up(job.watch(input_dir))
        return collect_rows(job.catch_up(job.watch(input_dir)))

    return run_with_restart


@pytest.fixture
def products(spark):
    rows = [(1, "Tent"), (2, "Boot"), (2, "Boot"), (3, "Lamp")]
    return make_df(
        spark,
        PRODUCTS,
        [
            {"product_key": key, "product_name": name, "category": name}
            for key, name in rows
        ],
    )


def test_late_events_update_past_months(spark, tmp_path, deliver):
    job = MonthlySales(spark, tmp_path / "job")
    message = make_message(1, "2025-06-30", on="2022-03-05", amount=10)
    deliver(
        job,
        message,
        message,
        make_message(
            2, "2025-06-30", on="2025-06-30", order=None, customer=None, amount=None
        ),
    )
    months = deliver(
        job,
        message,
        make_message(3, "2025-01-01", on="2022-03-31", customer=2, amount=5),
        make_message(4, on=None),
    )
    assert_same_rows(
        months, [(date(2022, 3, 1), 15, 1, 2, 2), (date(2025, 6, 1), None, 0, 0, 1)]
    )


def test_event_is_counted_in_every_overlapping_window(
    spark, tmp_path, deliver, products
):
    job = CategoryRevenue(spark, tmp_path / "job", products, days=2)
    midnight_message = make_message(1, "2025-01-10 00:00", product=2, amount=10)
    deliver(
        job,
        midnight_message,
        make_message(2, "2025-01-10 08:00", product=9, amount=None),
    )
    windows = deliver(
        job,
        midnight_message,
        make_message(3, "2025-01-09 23:59:59", product=2, amount=1),
    )
    jan_8, jan_9, jan_10 = (date(2025, 1, day) for day in (8, 9, 10))
    unmatched_rows = [(jan_9, None, 1, None), (jan_10, None, 1, None)]
    assert_same_rows(
        windows,
        [
            (jan_8, "Boot", 2, 2),
            (jan_9, "Boot", 4, 22),
            (jan_10, "Boot", 2, 20),
            *unmatched_rows,
        ],
    )


def test_refund_moves_another_product_into_top_n(spark, tmp_path, deliver, products):
    job = TopProducts(spark, tmp_path / "job", products, n=2)
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    initial_messages = [
        make_message(key, product=key, amount=amount)
        for key, amount in [(1, 100), (2, 20), (3, 30)]
    ]
    rankings = deliver(job, *initial_messages, make_message(4, "2025-02-01"))
    assert_same_rows(
        rankings,
        [(january, 1, "Tent", 100), (january, 2, "Boot", 40), (february, 1, "Tent", 1)],
    )
    rankings = deliver(job, make_message(5, product=1, amount=-100))
    assert_same_rows(
        rankings,
        [(january, 1, "Boot", 40), (january, 2, "Lamp", 30), (february, 1, "Tent", 1)],
    )


def test_customer_segments_bootstrap_from_sales_history(spark, tmp_path, deliver):
    job = CustomerSegments(spark, tmp_path / "job")
    regular_customer_sales = [
        make_sale(on="2023-01-01", amount=4_999),
        make_sale(on="2024-01-01", amount=0),
    ]
    history = [
        *regular_customer_sales,
        make_sale(customer=2, on=None),
        make_sale(customer=9),
    ]
    job.start_from(make_df(spark, SALES, history))
    deliver(
        job,
        make_message(1, on="2025-01-01"),
        make_message(2, customer=2, on=None),
        make_message(3, customer=None),
    )
    next_batch = [
        make_message(1, on="2025-01-01"),
        make_message(4, on="2022-12-31"),
        make_message(5, customer=3, amount=None),
    ]
    customers = deliver(job, *next_batch)
    assert_same_rows(
        customers,
        [
            (1, 5_001, date(2025, 1, 1), 25, "Regular", "VIP"),
            (2, 2, None, None, "New", "New"),
            (3, None, date(2024, 1, 1), 0, None, "New"),
        ],
    )


def test_late_event_merges_two_order_sessions(spark, tmp_path, deliver):
    job = OrderTotals(spark, tmp_path / "job")
    ten_am, eleven_am, one_pm = (datetime(2025, 1, 1, hour) for hour in (10, 11, 13))
    initial_messages = [
        make_message(i, str(sent_at))
        for i, sent_at in enumerate([ten_am, eleven_am, one_pm])
    ]
    assert len(deliver(job, *initial_messages, make_message(8, order=None))) == 3
    totals = deliver(job, initial_messages[0], make_message(9, "2025-01-01 10:30"))
    assert_same_rows(
        totals, [("A", ten_am, eleven_am, 3, 3, 3), ("A", one_pm, one_pm, 1, 1, 1)]
    )


def test_running_job_processes_new_files_without_changing_session_settings(
    spark, tmp_path
):
    job = MonthlySales(spark, tmp_path / "job")
    (tmp_path / "inbox").mkdir()
    query = job.start(job.watch(tmp_path / "inbox"), every="100 milliseconds")
    try:
        assert collect_rows(job.read()) == []
        write_parquet(tmp_path / "new.parquet", SALES_FEED, [make_message(1)]).rename(
            tmp_path / "inbox/new.parquet"
        )
        query.processAllAvailable()
        metrics = [
            operator.customMetrics
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
    finally:
        query.stop()
    assert job.read().count() == 1
    assert any(name.startswith("rocksdb") for name in metrics[0])
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_batch_written_before_failure_is_not_reloaded(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("header\nA,1,1,2024-05-05,,,10,1,10\n")
    job = SalesFileLoader(spark, tmp_path / "job")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(VersionedTable, "append", fail_after_write(VersionedTable.append))
        job.catch_up(job.watch(input_dir))
    assert job.catch_up(job.watch(input_dir)).count() == 1


def test_export_files_are_loaded_exactly_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    valid_line = "A,1,1,2024-05-05,,,10,1,10\n"
    job = SalesFileLoader(spark, tmp_path / "job")
    assert collect_rows(job.catch_up(job.watch(input_dir))) == []

    # The malformed line is synthetic test data.
    (input_dir / "a.csv").write_text("header\n" + valid_line + valid_line + "broken\n")
    (input_dir / "b.csv").write_text("header\n")
    assert job.catch_up(job.watch(input_dir, files_per_batch=1)).count() == 2
    (input_dir / "c.csv").write_text(valid_line + valid_line)
    os.utime(input_dir / "c.csv", (1e9, 1e9))
    job.catch_up(job.watch(input_dir))

    order_date = date(2024, 5, 5)
    expected = [
        ("a.csv", 2, 20, order_date, order_date),
        ("c.csv", 1, 10, order_date, order_date),
    ]
    assert_same_rows(collect_rows(job.file_receipt()), expected)
    assert collect_rows(job.rejected_lines()) == [
        ("a.csv", "bad_field_count", None, "broken")
    ]
