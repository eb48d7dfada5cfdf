"""Classical multiplicative decomposition of monthly sales into trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import month_diff, month_start
from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.sources.star import Source, filter_dated, open_star


def seasonally_adjusted_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's monthly sales into trend and seasonal components.

    Returns one row per category and month from its first sale to its last, with missing months filled with 0.

    - ``trend`` is the centred 12-month moving average. It is null for the first and last six months.
    - ``seasonal_index`` is the mean ratio of sales to a positive trend for that calendar month, normalized so that
      the twelve indices average 1. It is null unless all twelve are non-null and their mean is positive.
    - ``adjusted_sales`` is sales divided by the seasonal index, where the index is positive.

    Order lines are aggregated first, so the windows process one row per month and share one shuffle.
    """
    star = open_star(spark, source)
    order_lines = filter_dated(star.sales).withColumn(
        "order_month", month_start("order_date")
    )
    measures = {"total_sales": "sales_amount"}
    monthly_sales = aggregate_by_dimension(
        order_lines,
        star.products,
        "product_key",
        ["category"],
        measures,
        per=["order_month"],
    )

    category_window = Window.partitionBy("category")
    ordered_window = category_window.orderBy("order_month")
    sales = F.col("total_sales")
    trend = F.col("trend")
    seasonal_index = F.col("seasonal_index")
    # 2x12 moving average: two 12-month frames offset by one month give the outermost months half weight.
    weighted_sum = F.sum(sales).over(ordered_window.rowsBetween(-6, 5)) + F.sum(
        sales
    ).over(ordered_window.rowsBetween(-5, 6))
    has_full_window = F.count("*").over(ordered_window.rowsBetween(-6, 6)) == 13
    month = F.month("order_month")
    ratio = F.when(trend > 0, sales / trend)
    factors = [
        F.avg(F.when(month == month_num, ratio)).over(category_window)
        for month_num in range(1, 13)
    ]
    mean_factor = (
        F.aggregate("factors", F.lit(0.0), lambda acc, factor: acc + factor) / 12
    )
    return (
        _fill_missing_months(monthly_sales)
        .withColumn("trend", F.when(has_full_window, weighted_sum / 24))
        .withColumn("factors", F.array(*factors))
        .withColumn(
            "seasonal_index",
            F.when(mean_factor > 0, F.element_at("factors", month) / mean_factor),
        )
        .withColumn(
            "adjusted_sales", F.when(seasonal_index > 0, sales / seasonal_index)
        )
        .drop("factors")
    )


def _fill_missing_months(monthly_sales: DataFrame) -> DataFrame:
    """Add a zero-sales row for each missing month between a category's first and last sale."""
    ordered_window = Window.partitionBy("category").orderBy("order_month")
    gap_months = F.coalesce(month_diff("order_month", "next_month") - 1, F.lit(0))
    return (
        monthly_sales.withColumn(
            "next_month", F.lead("order_month").over(ordered_window)
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), gap_months)))
        .select(
            "category",
            F.add_months("order_month", "ahead").alias("order_month"),
            F.coalesce(
                F.when(F.col("ahead") == 0, F.col("total_sales")), F.lit(0)
            ).alias("total_sales"),
        )
    )
