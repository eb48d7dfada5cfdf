"""Identity resolution for customers registered under multiple customer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_or_zero
from tallystar.operators.components import connected_components
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize
from tallystar.sources.star import Source, open_star


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer dimension keys that belong to the same person and sum each group's sales.

    Two keys are linked if they share a ``customer_id`` or a non-empty ``customer_number``. Each group is a
    connected component, and ``master_key`` is its smallest key. Duplicate dimension rows do not cause sales
    to be double-counted.
    """
    star = open_star(spark, source)
    customers = star.customers.filter(F.col("customer_key").isNotNull())
    components = connected_components(_build_identity_edges(customers)).toDF(
        "customer_key", "person"
    )
    sales_by_key = star.sales.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("sales")
    )
    customer_keys = materialize(
        customers.select("customer_key")
        .distinct()
        .join(sales_by_key, "customer_key", "left")
        .join(components, "customer_key", "left")
        .fillna({"sales": 0})
    )
    # Most keys have no links. These singleton groups can skip the final aggregation and join.
    singletons = customer_keys.filter(F.col("person").isNull()).select(
        "customer_key",
        F.col("customer_key").alias("master_key"),
        F.lit(1).cast("long").alias("group_size"),
        F.col("sales").alias("group_sales"),
    )
    linked_keys = customer_keys.filter(F.col("person").isNotNull())
    group_totals = linked_keys.groupBy("person").agg(
        F.min("customer_key").alias("master_key"),
        F.count("*").alias("group_size"),
        sum_or_zero("sales").alias("group_sales"),
    )
    return singletons.unionByName(
        lookup_join(linked_keys, group_totals, "person").select(*singletons.columns)
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each key to the smallest key with the same identifier, producing n - 1 edges for n matching keys."""
    by_id = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_key", "customer_id"
    )
    by_number = customers.filter(F.col("customer_number") != "").select(
        "customer_key", "customer_number"
    )
    identifiers = by_id.unionByName(by_number, allowMissingColumns=True)
    identifier_cols = ["customer_id", "customer_number"]
    shared_identifiers = materialize(
        identifiers.groupBy(*identifier_cols)
        .agg(F.min("customer_key").alias("a"), F.max("customer_key").alias("highest"))
        .filter(F.col("a") < F.col("highest"))
        .drop("highest")
    )
    edges = lookup_join(
        identifiers, shared_identifiers, identifier_cols, "inner", nulls_match=True
    )
    return edges.select("a", F.col("customer_key").alias("b")).filter(
        F.col("a") != F.col("b")
    )
