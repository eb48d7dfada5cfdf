"""Repeat-purchase and spend predictions for existing customers.

Both models are trained on the preceding period: features are computed at a cutoff date, and labels cover the time
from the cutoff to the prediction year. The period is a year, or half the history if that is shorter. Time features
are measured in twelfths of the prediction horizon, so a model trained on a short period applies to a full year.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.functions.dates import month_diff
from tallystar.models.features import assemble_features, clipped_log1p
from tallystar.models.settings import resolve_prediction_year
from tallystar.sources.scratch import materialize
from tallystar.sources.star import Source, filter_dated_with_customer, open_star

log = logging.getLogger(__name__)

# A small ridge penalty keeps the coefficients finite under collinearity or perfect separation.
L2_REG_PARAM = 1e-3

# Extra regularization, in pseudo-examples, that shrinks the fit toward the mean on small training sets.
PRIOR_EXAMPLES = 1.0


@dataclass(frozen=True)
class _Period:
    """The date range ``[start, end)``. The preceding period begins on ``previous_start``."""

    previous_start: date
    start: date
    end: date


def repeat_purchase_model(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Return each existing customer's ``probability`` of buying again in ``year``, with the actual outcome."""
    sales = open_star(spark, source).sales
    snapshots = build_customer_snapshots(sales, resolve_prediction_year(sales, year))
    probability = _fit_regression(
        snapshots.filter("is_example"), F.col("bought_again"), "binomial"
    )
    return snapshots.filter("NOT is_example").select(
        "customer_key",
        "total_orders",
        "recency",
        "bought_again",
        probability.alias("probability"),
    )


def customer_spend_forecast(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Return each existing customer's ``predicted_sales`` for ``year``, with their previous and actual sales.

    Spend is zero-inflated and long-tailed, so this uses a two-part model: the purchase probability times the
    expected log spend given a purchase. The result is a typical amount suitable for ranking customers.
    Summing the predictions underestimates expected revenue.
    """
    sales = open_star(spark, source).sales
    snapshots = build_customer_snapshots(sales, resolve_prediction_year(sales, year))
    examples = snapshots.filter("is_example")
    probability = _fit_regression(examples, F.col("bought_again"), "binomial")
    log_spend = _fit_regression(
        examples.filter("bought_again"), clipped_log1p("actual_sales"), "gaussian"
    )
    predicted = F.expm1(probability * F.greatest(log_spend, F.lit(0.0)))
    return snapshots.filter("NOT is_example").select(
        "customer_key",
        "previous_sales",
        "actual_sales",
        predicted.alias("predicted_sales"),
    )


def build_customer_snapshots(sales: DataFrame, year: int) -> DataFrame:
    """Snapshot each existing customer at the start of ``year`` and at the training cutoff (``is_example``).

    Only the labels, ``bought_again`` and ``actual_sales``, use data from the period after a snapshot.
    """
    order_lines = filter_dated_with_customer(sales).filter(F.year("order_date") <= year)
    horizon = _Period(*(date(year + offset, 1, 1) for offset in (-1, 0, 1)))
    history = horizon.start - (
        order_lines.agg(F.min("order_date")).first()[0] or horizon.start
    )
    length = min(
        horizon.start - horizon.previous_start,
        timedelta(days=max(history.days // 2, 1)),
    )
    periods = {
        "example": _Period(
            horizon.start - 2 * length, horizon.start - length, horizon.start
        ),
        "ahead": horizon,
    }

    orders = order_lines.groupBy(
        "customer_key",
        F.when(F.col("order_date") < horizon.start, F.col("order_number")).alias(
            "order_number"
        ),
    ).agg(
        F.min("order_date").alias("first_date"),
        *[
            _aggregate_order_snapshot(period).alias(name)
            for name, period in periods.items()
        ],
    )
    snapshots = [
        _aggregate_customer_snapshot(period, F.col(name)).withField(
            "is_example", F.lit(name == "example")
        )
        for name, period in periods.items()
    ]
    return materialize(
        orders.groupBy("customer_key")
        .agg(
            F.min("first_date").alias("first_date"),
            F.array(*snapshots).alias("snapshots"),
        )
        .select("customer_key", "first_date", F.inline("snapshots"))
        .filter(F.col("last_date").isNotNull())
        .withColumn("recency", month_diff("last_date", "start"))
    )


def _aggregate_order_snapshot(period: _Period) -> Column:
    """Aggregate an order's lines into a struct of metrics before and during ``period``."""
    order_date = F.col("order_date")
    amount = F.col("sales_amount")
    is_before = order_date < period.start
    is_within = (order_date >= period.start) & (order_date < period.end)
    return F.struct(
        F.max(F.when(is_before, order_date)).alias("last_date"),
        F.sum(F.when(is_before, amount)).alias("total_sales"),
        F.sum(F.when(is_before & (order_date >= period.previous_start), amount)).alias(
            "previous_sales"
        ),
        F.sum(F.when(is_within, amount)).alias("actual_sales"),
        F.bool_or(is_within).alias("bought_again"),
    )


def _aggregate_customer_snapshot(period: _Period, order: Column) -> Column:
    """Aggregate ``_aggregate_order_snapshot`` structs into a customer snapshot at the start of ``period``."""
    has_order_number = F.col("order_number").isNotNull()
    return F.struct(
        F.lit(period.start).alias("start"),
        F.lit((period.end - period.start).days).alias("days_ahead"),
        F.max(order["last_date"]).alias("last_date"),
        F.count_if(has_order_number & order["last_date"].isNotNull()).alias(
            "total_orders"
        ),
        F.count_if(
            has_order_number & (order["last_date"] >= period.previous_start)
        ).alias("previous_orders"),
        *[
            sum_or_zero(order[name]).alias(name)
            for name in ("total_sales", "previous_sales", "actual_sales")
        ],
        F.bool_or(order["bought_again"]).alias("bought_again"),
    )


def _build_features() -> list[Column]:
    tenure, recency = (
        12 * F.datediff("start", column) / F.col("days_ahead")
        for column in ("first_date", "last_date")
    )
    lifespan = tenure - recency + 1
    # Expected number of orders since the last purchase, at the customer's historical order rate.
    missed_orders = (F.col("total_orders") - 1) / lifespan * recency
    measures = ["total_orders", "previous_orders", "total_sales", "previous_sales"]
    return [
        clipped_log1p(value)
        for value in (recency, tenure, *measures, lifespan, missed_orders)
    ]


def _fit_regression(examples: DataFrame, label: Column, family: str) -> Column:
    """Fit a ``binomial`` or ``gaussian`` regression of ``label`` and return its prediction as a column expression."""
    features = _build_features()
    train_df = examples.select(
        assemble_features(features), label.cast("double").alias("label")
    )
    count, mean, has_variance = train_df.agg(
        F.count("*"), F.avg("label"), F.min("label") < F.max("label")
    ).first()
    if not has_variance:
        log.warning(
            "The history has %d examples and no two differ in outcome, so all customers score alike.",
            count,
        )
        return F.lit(
            ((mean or 0.0) * count + 1) / (count + 2)
            if family == "binomial"
            else mean or 0.0
        )
    model = GeneralizedLinearRegression(
        family=family, regParam=L2_REG_PARAM + PRIOR_EXAMPLES / count, tol=1e-2
    ).fit(train_df)
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    ]
    linear_predictor = sum(terms, F.lit(model.intercept))
    return (
        1 / (1 + F.exp(-linear_predictor)) if family == "binomial" else linear_predictor
    )
