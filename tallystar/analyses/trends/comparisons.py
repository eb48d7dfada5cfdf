"""Period-over-period analysis: compare each entity's sales with its average and its previous period."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.operators.periods import compare_periods
from tallystar.sources.star import Source, filter_dated, open_star


@dataclass(frozen=True)
class Period:
    """A calendar grain: its output column, the SQL expression that derives it, and its prior-period abbreviation."""

    column: str
    sql: str
    previous: str


YEAR = Period("order_year", "year(order_date)", "py")
MONTH = Period("order_month", "trunc(order_date, 'month')", "pm")


def period_over_period(
    sales: DataFrame, dimension: DataFrame, key: str, attribute: str, period: Period
) -> DataFrame:
    """Compare sales period over period for each value of the dimension column ``attribute``."""
    lines = filter_dated(sales).withColumn(period.column, F.expr(period.sql))
    totals = aggregate_by_dimension(
        lines,
        dimension,
        key,
        [attribute],
        {"current_sales": "sales_amount"},
        [period.column],
    )
    return compare_periods(totals, attribute, period.column, period.previous)


def product_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product name's yearly sales with its average and previous active year, sorted by name and year."""
    star = open_star(spark, source)
    comparison = period_over_period(
        star.sales, star.products, "product_key", "product_name", YEAR
    )
    return comparison.orderBy("product_name", "order_year")


def product_month_over_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product name's monthly sales with its average and previous active month."""
    star = open_star(spark, source)
    return period_over_period(
        star.sales, star.products, "product_key", "product_name", MONTH
    )


def customer_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each customer's yearly spending with their average and previous active year."""
    star = open_star(spark, source)
    return period_over_period(
        star.sales, star.customers, "customer_key", "customer_key", YEAR
    )


def country_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each country's yearly sales with its average and previous active year."""
    star = open_star(spark, source)
    return period_over_period(
        star.sales, star.customers, "customer_key", "country", YEAR
    )
