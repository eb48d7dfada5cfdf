"""Tests for seasonal decomposition, using series with known trend and seasonality."""

from __future__ import annotations

import pytest

from tallystar import analyses
from tests.support import collect_rows, make_sale


def collect_seasonal_decomposition(spark, tables, amounts, *columns):
    sales = [
        make_sale(on=f"{2020 + offset // 12}-{offset % 12 + 1:02}-15", amount=amount)
        for offset, amount in amounts.items()
    ]
    return collect_rows(
        analyses.seasonally_adjusted_sales(spark, tables(sales=sales)).orderBy(
            "order_month"
        ),
        *columns,
    )


def test_purely_seasonal_series_is_constant_after_adjustment(spark, tables):
    amounts = dict(enumerate(([50] * 11 + [650]) * 2))
    trend, index, adjusted = zip(
        *collect_seasonal_decomposition(
            spark, tables, amounts, "trend", "seasonal_index", "adjusted_sales"
        )
    )
    assert trend == (None,) * 6 + (100,) * 12 + (None,) * 6
    assert index == pytest.approx(([0.5] * 11 + [6.5]) * 2)
    assert adjusted == pytest.approx([100] * 24)


def test_missing_months_are_zero_filled_and_short_series_has_no_seasonal_index(
    spark, tables
):
    rows = collect_seasonal_decomposition(
        spark,
        tables,
        {0: 24, 3: None, 12: 48},
        "total_sales",
        "trend",
        "seasonal_index",
    )
    empty_months = [(0, None, None)] * 5
    assert rows == [
        (24, None, None),
        *empty_months,
        (0, 3, None),
        *empty_months,
        (48, None, None),
    ]
