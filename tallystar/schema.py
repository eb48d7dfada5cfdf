"""Schemas for the warehouse tables and the two feeds that update them.

No keys or constraints are enforced. Every column is nullable, dimension keys can be duplicated, and a sale can
reference a key that is missing from its dimension (an *orphan*).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_LENGTH = 50

# Product hierarchy levels, from coarsest to finest.
PRODUCT_PATH = ("category", "subcategory", "product_name")


@dataclass(frozen=True)
class Field:
    """A column definition. ``bounds`` restricts an integer column to an inclusive range."""

    name: str
    type: DataType
    bounds: tuple[int, int] | None = None

    @property
    def declaration(self) -> str:
        """The column's DDL for a ``CREATE TABLE`` statement."""
        if isinstance(self.type, StringType):
            return f"{self.name} varchar({MAX_TEXT_LENGTH})"
        return f"{self.name} {self.type.simpleString()}"


@dataclass(frozen=True)
class Table:
    """A table name and its ordered columns. Export files use the same column order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_key", LongType()),
        Field("customer_id", LongType()),
        Field("customer_number", StringType()),
        Field("first_name", StringType()),
        Field("last_name", StringType()),
        Field("country", StringType()),
        Field("marital_status", StringType()),
        Field("gender", StringType()),
        Field("birthdate", DateType()),
        Field("create_date", DateType()),
    ),
)

PRODUCTS = Table(
    "dim_products",
    (
        Field("product_key", LongType()),
        Field("product_id", LongType()),
        Field("product_number", StringType()),
        Field("product_name", StringType()),
        Field("category_id", StringType()),
        Field("category", StringType()),
        Field("subcategory", StringType()),
        Field("maintenance", StringType()),
        Field("cost", IntegerType()),
        Field("product_line", StringType()),
        Field("start_date", DateType()),
    ),
)

SALES = Table(
    "fact_sales",
    (
        Field("order_number", StringType()),
        Field("product_key", LongType()),
        Field("customer_key", LongType()),
        Field("order_date", DateType()),
        Field("shipping_date", DateType()),
        Field("due_date", DateType()),
        Field("sales_amount", IntegerType()),
        Field("quantity", ShortType(), bounds=(0, 255)),
        Field("price", IntegerType()),
    ),
)

STAR_TABLES = (CUSTOMERS, PRODUCTS, SALES)

# New order lines with at-least-once delivery. Rows with the same message_id are duplicates.
SALES_FEED = Table(
    "sales_feed",
    (
        Field("message_id", LongType()),
        Field("sent_at", TimestampNTZType()),
        *SALES.fields,
    ),
)

# Customer CDC events with full after-images; deletes carry only the key. Rows with the same change_id are duplicates.
CUSTOMER_FEED = Table(
    "customer_feed",
    (
        Field("change_id", LongType()),
        Field("changed_at", TimestampNTZType()),
        Field("is_deleted", BooleanType()),
        *CUSTOMERS.fields,
    ),
)
