"""Helpers for building test tables and comparing results. All customer, product and sales data is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.schema import (
    CUSTOMER_FEED,
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SALES_FEED,
    Table,
)

Row = dict[str, Any]
Rows = Sequence[Row]

TABLES = {
    "sales": SALES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "messages": SALES_FEED,
    "changes": CUSTOMER_FEED,
}

LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def parse_date(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def make_sale(
    order="A",
    product=1,
    customer=1,
    on="2024-01-01",
    amount=1,
    quantity=1,
    price=1,
    **overrides: Any,
) -> Row:
    """Build an order line, using valid defaults for omitted arguments."""
    return {
        "order_number": order,
        "product_key": product,
        "customer_key": customer,
        "order_date": parse_date(on),
        "sales_amount": amount,
        "quantity": quantity,
        "price": price,
        **overrides,
    }


def make_message(
    message_id: int, sent_time: str = "2025-01-01 12:00", **sale_kwargs: Any
) -> Row:
    return {
        "message_id": message_id,
        "sent_at": datetime.fromisoformat(sent_time),
        **make_sale(**sale_kwargs),
    }


def make_change(
    change_id: int,
    change_time: str,
    key: int | None,
    deleted: bool = False,
    **columns: Any,
) -> Row:
    changed_at = datetime.fromisoformat(change_time)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "is_deleted": deleted,
        "customer_key": key,
        **columns,
    }


def write_parquet(path: Path, table: Table, rows: Rows) -> Path:
    """Write ``rows`` to Parquet with the table's schema, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )
    return path


def write_tables(data_dir: Path, **rows: Rows) -> Path:
    """Write all five tables to ``data_dir``. Omitted tables are written empty."""
    for name, table in TABLES.items():
        write_parquet(data_dir / f"{table.name}.parquet", table, rows.get(name, []))
    return data_dir


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Row | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using a table definition or DDL string as the schema."""
    spark_schema = (
        schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.fieldNames(), row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate small random tables with a high rate of edge cases.

    They cover nulls in every column, duplicate rows and keys, orphaned foreign keys, ties, hot customer, product and
    order keys, extreme amounts, a year without sales, and strings that differ only in case, whitespace or Unicode form.
    """
    rng = random.Random(seed)
    words = [
        "Oak",
        "oak",
        "Oak ",
        " Oak",
        "",
        "n/a",
        "Écho",
        "Écho",
        "～",
        "\U0001f332",
        "x" * 60,
    ]

    def pick_or_null(*values: Any) -> Any:
        return None if rng.random() < 0.1 else rng.choice(values)

    def pick_skewed_key(hot_key: Any, other_key: Any) -> Any:
        return pick_or_null(hot_key, other_key, other_key)

    def pick_date(*years: int) -> date | None:
        return pick_or_null(
            date(rng.choice(years), 1, 1)
            + timedelta(days=rng.choice([0, 30, 31, 364, rng.randrange(365)]))
        )

    def make_order_line() -> Row:
        order_date = pick_date(2019, 2020, 2022, 2023, 2024, 2026)
        return {
            "order_number": pick_skewed_key(
                "HOT",
                rng.choice(
                    ["", "hot", "HOT ", *[f"N{number}" for number in range(60)]]
                ),
            ),
            "product_key": pick_skewed_key(1, rng.randrange(-2, 25)),
            "customer_key": pick_skewed_key(1, rng.choice([2**40, *range(-2, 50)])),
            "order_date": order_date,
            "shipping_date": order_date
            and pick_or_null(order_date + timedelta(days=rng.randrange(-2, 9))),
            "due_date": order_date and pick_or_null(order_date + timedelta(days=4)),
            "sales_amount": pick_or_null(
                -7,
                0,
                7,
                7,
                100,
                2_500,
                5_000,
                rng.choice([1] * 20 + [2**31 - 1, -(2**31)]),
            ),
            "quantity": pick_or_null(0, 1, 1, 3, 255),
            "price": pick_or_null(-4, -3, 7, 100, rng.choice([1] * 20 + [2**31 - 1])),
        }

    def make_customer() -> Row:
        return {
            "customer_key": pick_or_null(1, *range(40)),
            "customer_id": pick_or_null(*range(120)),
            "customer_number": pick_or_null(
                "", "", *[f"K{number}" for number in range(120)]
            ),
            **{
                name: pick_or_null(*words)
                for name in (
                    "first_name",
                    "last_name",
                    "country",
                    "marital_status",
                    "gender",
                )
            },
            "birthdate": pick_date(1900, 1975, 1976, 1995, 1996, 2005, 2006, 2030),
            "create_date": pick_date(2018),
        }

    def make_product() -> Row:
        return {
            "product_key": pick_or_null(1, *range(20), 99),
            "product_name": pick_or_null(*words),
            "category": pick_or_null(*words[:3]),
            "subcategory": pick_or_null(*words[:3]),
            "cost": pick_or_null(-5, 0, 99, 100, 500, 501, 1_000, 1_001, 2**31 - 1),
            "start_date": pick_date(2018),
        }

    def pick_timestamp() -> datetime:
        start = rng.choice(
            [
                datetime(2025, 1, 31, 23),
                datetime(2025, 4, 6, 1),
                datetime(2025, 9, 28, 1),
            ]
        )
        return start + timedelta(
            minutes=15 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
        )

    def add_duplicates(rows: list[Row]) -> list[Row]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), k=len(rows) + len(rows) // 8
        )

    return {
        "sales": add_duplicates([make_order_line() for _ in range(400)]),
        "customers": add_duplicates([make_customer() for _ in range(50)]),
        "products": add_duplicates([make_product() for _ in range(25)]),
        "messages": add_duplicates(
            [
                {"message_id": i, "sent_at": pick_timestamp(), **make_order_line()}
                for i in range(200)
            ]
        ),
        "changes": add_duplicates(
            [
                {
                    "change_id": i,
                    "changed_at": pick_timestamp(),
                    "is_deleted": rng.random() < 0.2,
                    **make_customer(),
                }
                | {"customer_key": pick_skewed_key(1, rng.randrange(45))}
                for i in range(90)
            ]
        ),
    }


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""

    def get_sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
            for value in floats_last
        ]

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=get_sort_key)
    expected = sorted(expected, key=get_sort_key)
    assert len(actual) == len(expected), f"{actual[:10]} is not {expected[:10]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(collect_rows(df), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
