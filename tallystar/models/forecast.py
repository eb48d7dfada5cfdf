"""Year-ahead forecast of monthly sales by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.models.settings import resolve_prediction_year
from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.sources.star import Source, filter_dated, open_star

MONTHS = range(1, 13)

# Number of order lines at which a category's own seasonality and the pooled seasonality get equal weight.
SEASONALITY_PRIOR_LINES = 1_000


def category_sales_forecast(
    spark: SparkSession, source: Source, year: int | None = None, decay: float = 0.5
) -> DataFrame:
    """Forecast each category's monthly sales for ``year`` from all prior years.

    Each year has ``decay`` times the weight of the following year. The annual total is extrapolated from a weighted
    least-squares trend of the category's yearly totals, then allocated to months by their historical shares.
    Shares for small categories shrink toward the pooled shares of all categories. The output also includes actual
    sales and a naive baseline: one twelfth of the previous year's total.
    """
    if not 0 < decay <= 1:
        raise ValueError(f"An earlier year's weight lies in (0, 1], not at {decay}.")
    star = open_star(spark, source)
    year = resolve_prediction_year(star.sales, year)
    order_lines = filter_dated(star.sales).filter(F.year("order_date") <= year)
    order_lines = order_lines.withColumns(
        {"order_month": F.trunc("order_date", "month"), "line": F.lit(1)}
    )
    sums = {"sales": "sales_amount", "lines": "line"}
    monthly = aggregate_by_dimension(
        order_lines,
        star.products,
        "product_key",
        ["category"],
        sums,
        per=["order_month"],
    )

    years_ago = year - F.year("order_month")
    sales = F.col("sales")

    def sum_with_decay(value: Column) -> Column:
        return sum_or_zero(F.when(years_ago > 0, value * F.pow(decay, years_ago - 1)))

    months = [
        F.struct(
            F.make_date(F.lit(year), F.lit(month), F.lit(1)).alias("order_month"),
            sum_or_zero(
                F.when((years_ago == 0) & (F.month("order_month") == month), sales)
            ).alias("actual_sales"),
            F.greatest(
                sum_with_decay(F.when(F.month("order_month") == month, sales)), F.lit(0)
            ).alias("past_sales"),
        )
        for month in MONTHS
    ]
    categories = monthly.groupBy("category").agg(
        F.max(years_ago).alias("years_known"),
        (sum_or_zero(F.when(years_ago == 1, sales)) / 12).alias("baseline_sales"),
        sum_with_decay(sales).alias("level"),
        sum_with_decay(sales.cast("double") * years_ago).alias("moment"),
        sum_with_decay(F.col("lines")).alias("lines"),
        F.array(*months).alias("months"),
    )
    category_months = categories.filter(F.col("years_known") > 0).select(
        "category",
        "lines",
        "baseline_sales",
        _extrapolate_trend(
            F.col("level"), F.col("moment"), F.col("years_known"), decay
        ).alias("year_forecast"),
        F.aggregate("months.past_sales", F.lit(0.0), lambda acc, x: acc + x).alias(
            "past_total"
        ),
        F.inline("months"),
    )

    # Each window partition holds only one row per category.
    month_window = Window.partitionBy("order_month")
    pooled_ratio = F.try_divide(
        F.sum("past_sales").over(month_window), F.sum("past_total").over(month_window)
    )
    pooled_share = F.coalesce(pooled_ratio, F.lit(1 / 12))
    category_share = F.coalesce(F.try_divide("past_sales", "past_total"), pooled_share)
    category_weight = F.col("lines") / (F.col("lines") + SEASONALITY_PRIOR_LINES)
    forecast = F.col("year_forecast") * (
        category_weight * category_share + (1 - category_weight) * pooled_share
    )
    return category_months.select(
        "category",
        "order_month",
        "actual_sales",
        "baseline_sales",
        forecast.alias("forecast_sales"),
    )


def _extrapolate_trend(
    level: Column, moment: Column, num_years: Column, decay: float
) -> Column:
    """Extrapolate the weighted least-squares trend of the last ``num_years`` totals by one year, floored at 0.

    ``level`` is the weighted sum of the totals, and ``moment`` is the weighted sum of each total times its age.
    A year without sales counts as 0.
    """

    def sum_weighted_ages(power: int) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), num_years),
            F.lit(0.0),
            lambda acc, age: acc + F.pow(decay, age - 1) * age**power,
        )

    sum_w, sum_wx, sum_wxx = (sum_weighted_ages(power) for power in range(3))
    intercept = F.try_divide(
        sum_wxx * level - sum_wx * moment, sum_w * sum_wxx - sum_wx * sum_wx
    )
    return F.greatest(F.coalesce(intercept, level), F.lit(0.0))
