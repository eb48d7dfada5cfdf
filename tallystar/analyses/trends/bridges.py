"""Revenue bridges: decompose the change in sales between calendar years into components that reconcile exactly.

Null amounts and quantities are treated as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import int_div, sum_or_zero
from tallystar.operators.dimensions import WEIGHT, join_dimension_to_totals
from tallystar.operators.periods import with_previous_year
from tallystar.sources.star import Source, filter_dated, open_star


def customer_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose the year-over-year change in sales by new, won-back, growing, declining and lost customers.

    ``previous_sales`` plus the six components equals ``total_sales``. A customer is *won back* if they buy after
    at least one calendar year without purchases, and *lost* in the first such year. The sixth component,
    ``unattributed_change``, is the change in sales with a null customer key.
    """
    sales = open_star(spark, source).sales
    customer_totals = _yearly_totals_with_previous(filter_dated(sales), "customer_key")
    current = F.col("current.sales")
    previous = F.col("previous.sales")
    has_customer_key = F.col("customer_key").isNotNull()
    components = {
        "new_sales": F.when(F.col("is_first"), current),
        "won_back_sales": F.when(~F.col("is_first") & previous.isNull(), current),
        "growth": F.when(current > previous, current - previous),
        "decline": F.when(current < previous, current - previous),
        "lost_sales": F.when(current.isNull(), -previous),
    }
    bridge = customer_totals.groupBy("order_year").agg(
        sum_or_zero(previous).alias("previous_sales"),
        *[
            sum_or_zero(F.when(has_customer_key, component)).alias(name)
            for name, component in components.items()
        ],
        (
            sum_or_zero(F.when(~has_customer_key, current))
            - sum_or_zero(F.when(~has_customer_key, previous))
        ).alias("unattributed_change"),
        sum_or_zero(current).alias("total_sales"),
    )
    return _drop_trailing_year(bridge, sales)


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's year-over-year change in sales into volume, price, and added or dropped products.

    ``previous_sales`` plus the four components equals ``total_sales``. For a product sold in both years,
    ``volume_effect`` is the change in units at the prior year's price, and ``price_effect`` is the remainder.
    """
    star = open_star(spark, source)
    current = F.col("current.sales")
    previous = F.col("previous.sales")
    # Cast to decimal because units times sales can overflow 64 bits even when the quotient fits.
    units_delta = (F.col("current.units") - F.col("previous.units")).cast(
        "decimal(19, 0)"
    )
    volume_effect = F.coalesce(
        int_div(units_delta * previous, F.col("previous.units")), F.lit(0)
    )
    components = {
        "previous_sales": previous,
        "volume_effect": volume_effect,
        "price_effect": current - previous - volume_effect,
        "added_sales": F.when(previous.isNull(), current),
        "dropped_sales": F.when(current.isNull(), -previous),
        "total_sales": current,
    }
    bridge = (
        join_dimension_to_totals(
            _yearly_totals_with_previous(filter_dated(star.sales), "product_key"),
            star.products,
            "product_key",
            ["category"],
        )
        .groupBy("order_year", "category")
        .agg(
            *[
                sum_or_zero(component * F.col(WEIGHT)).alias(name)
                for name, component in components.items()
            ]
        )
    )
    return _drop_trailing_year(bridge, star.sales)


def _yearly_totals_with_previous(sales: DataFrame, key: str) -> DataFrame:
    totals = sales.groupBy(key, F.year("order_date").alias("order_year")).agg(
        sum_or_zero("sales_amount").alias("sales"),
        sum_or_zero("quantity").alias("units"),
    )
    return with_previous_year(totals, [key], "order_year", ["sales", "units"])


def _drop_trailing_year(summary: DataFrame, sales: DataFrame) -> DataFrame:
    """Drop the year after the last sale, which would otherwise report all revenue as lost."""
    return summary.filter(
        F.col("order_year") <= sales.agg(F.year(F.max("order_date"))).scalar()
    )
