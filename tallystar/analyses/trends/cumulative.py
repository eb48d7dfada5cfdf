"""Running totals and moving averages.

Average prices are not weighted by quantity. They are truncated to integers twice: once per period and
again when averaging across periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import int_avg, percentage
from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.operators.periods import with_previous_year
from tallystar.sources.star import Source, filter_dated, open_star


def cumulative_sales(
    spark: SparkSession, source: Source, grain: str = "year"
) -> DataFrame:
    """Return sales, their running total and the moving average price by ``year``, ``quarter``, ``month`` or ``week``.

    ``moving_average_price`` is the mean of the per-period average prices up to and including the current period.
    """
    if grain not in ("year", "quarter", "month", "week"):
        raise ValueError(f"The grain is year, quarter, month or week, not {grain!r}.")
    period_totals = (
        filter_dated(open_star(spark, source).sales)
        .groupBy(F.trunc("order_date", grain).alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            int_avg("price").alias("avg_price"),
        )
    )
    # One row per period, so this unpartitioned window stays small regardless of sales volume.
    cumulative_window = Window.orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return period_totals.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(cumulative_window).alias("running_total_sales"),
        int_avg("avg_price", cumulative_window).alias("moving_average_price"),
    ).orderBy("order_date")


def cumulative_sales_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``cumulative_sales`` by month. Running values do not reset at year boundaries."""
    return cumulative_sales(spark, source, "month")


def year_to_date_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each category's year-to-date sales with the same prior-year period, for each month with sales."""
    star = open_star(spark, source)
    date_parts = {
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
    }
    lines = filter_dated(star.sales).withColumns(date_parts)
    measures = {"sales": "sales_amount"}
    monthly_totals = aggregate_by_dimension(
        lines,
        star.products,
        "product_key",
        ["category"],
        measures,
        per=list(date_parts),
    )
    ytd_window = Window.partitionBy("category", "order_year").orderBy("order_month")
    ytd_columns = {
        "ytd_sales": F.sum("current.sales").over(ytd_window),
        "py_ytd_sales": F.sum("previous.sales").over(ytd_window),
    }
    return (
        with_previous_year(
            monthly_totals, ["category", "order_month"], "order_year", ["sales"]
        )
        .withColumns(ytd_columns)
        .filter(F.col("current").isNotNull())
        .select(
            "category",
            *date_parts,
            F.col("current.sales").alias("total_sales"),
            *ytd_columns,
        )
        .withColumn(
            "growth_percentage",
            percentage(
                F.col("ytd_sales") - F.col("py_ytd_sales"), F.abs("py_ytd_sales")
            ),
        )
    )


def moving_average_price(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Return each product's monthly average price and its moving average over the last ``months`` months with sales."""
    prices = (
        filter_dated(open_star(spark, source).sales)
        .groupBy("product_key", F.trunc("order_date", "month").alias("order_month"))
        .agg(int_avg("price").alias("avg_price"))
    )
    trailing_window = (
        Window.partitionBy("product_key")
        .orderBy("order_month")
        .rowsBetween(1 - months, Window.currentRow)
    )
    return prices.withColumn(
        "moving_average_price", int_avg("avg_price", trailing_window)
    )
