"""Customer history (SCD Type 2) and point-in-time lookups, built from the dimension and its change feed.

If a customer has several changes with the same timestamp, only the one with the highest ``change_id`` applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_start
from tallystar.incremental.customers import get_latest_changes
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import next_value, previous_value
from tallystar.operators.stacking import union_by_name
from tallystar.schema import CUSTOMER_FEED, CUSTOMERS, SALES_FEED
from tallystar.sources import files
from tallystar.sources.results import Results
from tallystar.sources.star import read_table


def build_customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build every version of each customer, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Dimension rows are the initial versions and have a null ``valid_from``. A delete closes the current
    version without opening a new one.
    """
    deduplicated = get_latest_changes(changes, "customer_key", "changed_at")
    new_versions = next_value(
        deduplicated, "customer_key", ["changed_at"], "changed_at", "valid_to"
    ).filter(~F.col("is_deleted"))
    first_changes = changes.groupBy("customer_key").agg(
        F.min("changed_at").alias("valid_to")
    )
    initial_versions = lookup_join(
        customers.filter(F.col("customer_key").isNotNull()),
        first_changes,
        "customer_key",
    )
    return initial_versions.unionByName(new_versions, allowMissingColumns=True).select(
        *CUSTOMERS.columns,
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_history(
    spark: SparkSession, folder: files.PathLike, output: files.PathLike | None = None
) -> DataFrame:
    """Write and return every version of each customer with its validity period."""
    versions = build_customer_versions(
        read_table(spark, folder, CUSTOMERS), read_table(spark, folder, CUSTOMER_FEED)
    )
    return Results(spark, output).store("customer_history", versions)


def point_in_time_revenue_by_country(
    messages: DataFrame, customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate the sales feed's order lines and revenue by month and by customer country as of ``sent_at``.

    Sales and changes are unioned into one timeline per customer, and the country is forward-filled onto each
    sale. This avoids joining a sale to all of its customer's changes. Before the first change, the customer's
    country is the first in sort order among their dimension rows.
    """
    sales = messages.select(
        "message_id", "customer_key", F.col("sent_at").alias("at"), "sales_amount"
    ).distinct()
    initial_countries = customers.groupBy("customer_key").agg(
        F.min("country").alias("country")
    )
    new_country = F.when(~F.col("is_deleted"), F.col("country")).alias("country")
    dedup_keys = ["customer_key", "changed_at"]
    country_changes = get_latest_changes(
        changes.select(*dedup_keys, "change_id", new_country), *dedup_keys
    )
    # The struct distinguishes a change to a null country from a row with no change. On equal timestamps a country
    # event sorts before a sale, because its message_id is null.
    country_events = (
        union_by_name([initial_countries, country_changes])
        .filter(F.col("customer_key").isNotNull())
        .select(
            "customer_key",
            F.col("changed_at").alias("at"),
            F.struct("country").alias("residence"),
        )
    )
    timeline = union_by_name([sales, country_events])
    return (
        previous_value(
            timeline,
            "customer_key",
            ["at", "message_id"],
            "residence",
            "residence_then",
        )
        .filter(F.col("message_id").isNotNull())
        .groupBy(
            month_start("at").alias("sent_month"),
            F.col("residence_then.country").alias("country"),
        )
        .agg(
            F.count("*").alias("order_lines"),
            F.sum("sales_amount").alias("total_revenue"),
        )
    )


def revenue_by_country_at_sale(
    spark: SparkSession, folder: files.PathLike
) -> DataFrame:
    """Attribute each order line in the sales feed to the customer's country at the time it was sent."""
    tables = [
        read_table(spark, folder, table)
        for table in (SALES_FEED, CUSTOMERS, CUSTOMER_FEED)
    ]
    return point_in_time_revenue_by_country(*tables)
