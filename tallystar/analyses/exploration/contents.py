"""Distinct dimension values and the date ranges covered by the data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import as_of_sql, month_diff, year_diff
from tallystar.schema import PRODUCT_PATH
from tallystar.sources.star import Source, open_star


def distinct_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct raw customer country values, sorted with nulls first, to expose inconsistent spellings."""
    return (
        open_star(spark, source)
        .customers.select("country")
        .distinct()
        .orderBy("country")
    )


def product_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct combinations of category, subcategory and product name, sorted with nulls first."""
    return (
        open_star(spark, source)
        .products.select(*PRODUCT_PATH)
        .distinct()
        .orderBy(*PRODUCT_PATH)
    )


def order_date_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last order dates and the number of months between them."""
    date_bounds = open_star(spark, source).sales.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return date_bounds.withColumn(
        "order_range_months", month_diff("first_order_date", "last_order_date")
    )


def customer_age_range(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the birthdates and ages of the oldest and youngest customers on ``as_of``, which defaults to today.

    Implausible birthdates are deliberately included so they can be detected, so an age can be negative.
    """
    as_of_expr = as_of_sql(as_of)
    return open_star(spark, source).customers.agg(
        F.min("birthdate").alias("oldest_birthdate"),
        year_diff("min(birthdate)", as_of_expr).alias("oldest_age"),
        F.max("birthdate").alias("youngest_birthdate"),
        year_diff("max(birthdate)", as_of_expr).alias("youngest_age"),
    )
