"""Date-dependent jobs, pinned to the last period close.

Age and recency change from day to day. Figures reported at a close must be reproducible later,
so these entry points use a fixed date. Update ``CLOSING_DATE`` when the next period is closed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.analyses.customers import value
from tallystar.analyses.exploration import contents
from tallystar.analyses.reports import entities, segments
from tallystar.models import clusters, customers, forecast, recommendations
from tallystar.plans import analysis, publishing
from tallystar.sources.star import Source
from tallystar.sources.warehouse import WarehouseSource

CLOSING_DATE = date(2025, 7, 1)

# The last full year before the close, used as the test period for predictions.
TEST_YEAR = CLOSING_DATE.year - 1


def customer_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer report as of the closing date."""
    return entities.customer_report(spark, source, CLOSING_DATE)


def product_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product report as of the closing date."""
    return entities.product_report(spark, source, CLOSING_DATE)


def customer_age_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer age range as of the closing date."""
    return contents.customer_age_range(spark, source, CLOSING_DATE)


def sales_by_age_group(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers and sales by age group and segment as of the closing date."""
    return segments.sales_by_age_group(spark, source, CLOSING_DATE)


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores as of the closing date."""
    return value.customer_rfm_scores(spark, source, CLOSING_DATE)


def customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers into segments as of the closing date."""
    return clusters.customer_clusters(spark, source, CLOSING_DATE)


def repeat_purchase_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each customer's repeat purchase probability, tested on the last full year."""
    return customers.repeat_purchase_model(spark, source, TEST_YEAR)


def customer_spend_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each customer's spend, tested on the last full year."""
    return customers.customer_spend_forecast(spark, source, TEST_YEAR)


def category_sales_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each category's monthly sales, tested on the last full year."""
    return forecast.category_sales_forecast(spark, source, TEST_YEAR)


def product_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend products for each customer as of the start of the last full year."""
    return recommendations.product_recommendations(spark, source, TEST_YEAR)


def explore_warehouse(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Run the exploration job as of the closing date."""
    return analysis.explore_warehouse(spark, source, as_of=CLOSING_DATE)


def publish_reports(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Run the reporting job as of the closing date."""
    return publishing.publish_reports(spark, source, as_of=CLOSING_DATE)


def reports_ignoring_case(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Run the case-insensitive reports as of the closing date."""
    return publishing.reports_ignoring_case(spark, source, as_of=CLOSING_DATE)
