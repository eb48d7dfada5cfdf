"""The star schema that every analysis reads: the sales fact table and the customer and product dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.text import normalize_text
from tallystar.schema import CUSTOMERS, PRODUCTS, SALES, Table
from tallystar.sources import files


class StarTables(Protocol):
    """Any object that exposes the fact table and its two dimensions, such as a ``Star`` or a ``Warehouse``."""

    @property
    def sales(self) -> DataFrame: ...

    @property
    def customers(self) -> DataFrame: ...

    @property
    def products(self) -> DataFrame: ...


# The input to an analysis: a ``StarTables`` object, or a folder with one ``<table>.parquet`` per table.
Source = StarTables | files.PathLike


@dataclass(frozen=True)
class Star:
    """A star schema built from any three DataFrames, for example with sales filtered to one region."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class ParquetStar:
    """A star schema stored as Parquet in a folder. A table's files are listed only when it is accessed."""

    spark: SparkSession
    folder: files.PathLike

    @property
    def sales(self) -> DataFrame:
        return read_table(self.spark, self.folder, SALES)

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.folder, PRODUCTS)


@dataclass(frozen=True)
class CatalogStar:
    """An externally maintained star schema in a catalog ``namespace``, in any table format that Spark reads."""

    spark: SparkSession
    namespace: str

    @property
    def sales(self) -> DataFrame:
        return self._read(SALES)

    @property
    def customers(self) -> DataFrame:
        return self._read(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self._read(PRODUCTS)

    def _read(self, table: Table) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{table.name}").select(*table.columns)


def table_path(folder: files.PathLike, table: Table) -> str:
    """Return the Parquet path of ``table`` under ``folder``. It may be a single file or a folder of files."""
    return files.join(folder, f"{table.name}.parquet")


def read_table(spark: SparkSession, folder: files.PathLike, table: Table) -> DataFrame:
    """Read ``table`` from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def open_star(spark: SparkSession, source: Source) -> StarTables:
    """Return a ``ParquetStar`` if ``source`` is a path, otherwise ``source`` itself."""
    return ParquetStar(spark, source) if isinstance(source, files.PathLike) else source


def ignoring_case(star: StarTables) -> Star:
    """Normalize all string columns so that values differing only in case or trailing spaces compare equal.

    Groups and counts then match those of a database with a case-insensitive collation, with names in lower case.
    """

    def normalize_strings(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: normalize_text(name)
                for name, dtype in df.dtypes
                if dtype == "string"
            }
        )

    return Star(
        normalize_strings(star.sales),
        normalize_strings(star.customers),
        normalize_strings(star.products),
    )


def ordered_between(
    star: StarTables, first: date | None = None, last: date | None = None
) -> Star:
    """Filter the star's sales to order dates from ``first`` to ``last``, inclusive. Both bounds are optional.

    The filter is pushed down to the scan, so Parquet row groups outside the date range are skipped.
    """
    sales = filter_dated(star.sales)
    if first is not None:
        sales = sales.filter(F.col("order_date") >= first)
    if last is not None:
        sales = sales.filter(F.col("order_date") <= last)
    return Star(sales, star.customers, star.products)


def filter_dated(sales: DataFrame) -> DataFrame:
    """Return sales lines with an order date. Time-based analyses use these; plain totals include undated lines."""
    return sales.filter(F.col("order_date").isNotNull())


def filter_dated_with_customer(sales: DataFrame) -> DataFrame:
    """Return sales lines with an order date and a customer key, whether or not the key exists in the dimension."""
    return filter_dated(sales).filter(F.col("customer_key").isNotNull())
