"""Build the sales mart, a denormalized table of order lines for tools that do not support joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import month_start
from tallystar.operators.joins import (
    NO_SALTING,
    SALT,
    Salting,
    lookup_join,
    plan_aggregation_salting,
)
from tallystar.schema import SALES
from tallystar.session import small_tasks, temporary_settings
from tallystar.sources import files
from tallystar.sources.results import Results
from tallystar.sources.scratch import materialize
from tallystar.sources.star import Source, StarTables, open_star

CUSTOMER_ATTRIBUTES = (
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "gender",
    "birthdate",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory", "cost")

# Approximate maximum rows per slice (a sub-partition of a month). Each slice is one join task and one output file.
LINES_PER_SLICE = 500_000

# Chunks per slice for skew detection. A customer with less than one chunk of rows in every month cannot cause skew.
CHUNKS_PER_PARTITION = 20


def build_sales_mart(
    spark: SparkSession, source: Source, output: files.PathLike | None = None
) -> DataFrame:
    """Write order lines enriched with customer and product attributes to ``sales_mart`` and return them.

    The table is partitioned by ``order_month`` to allow partition pruning. It replaces the previous mart only
    after the write completes.
    """
    star = open_star(spark, source)
    mart = Results(spark, output).table("sales_mart")
    with small_tasks(star.sales):
        order_lines = denormalize_sales(star)
        mart.replace(order_lines, partition_by=["order_month"])
    return mart.read().select(order_lines.columns)


def denormalize_sales(star: StarTables) -> DataFrame:
    """Left join all order lines, including undated ones, to the customer and product dimensions.

    Duplicate dimension keys cause fan-out, as they do in the reports. Orphan rows keep their key and get null
    attributes; ``has_customer`` and ``has_product`` distinguish them from matched rows whose attributes are null.

    Order lines are shuffled once into monthly slices while they are still narrow. The matching dimension rows are
    co-partitioned by slice, so the wide, joined rows are never shuffled.
    """
    sales, customer_keys, slice_count = _partition_sales(star)

    def join_dimension(
        order_lines: DataFrame,
        slice_keys: DataFrame,
        dimension: DataFrame,
        entity: str,
        attributes: Sequence[str],
    ) -> DataFrame:
        join_key = f"{entity}_key"
        match_flag = f"has_{entity}"
        lookup = dimension.select(join_key, F.lit(True).alias(match_flag), *attributes)
        slice_lookup = lookup_join(
            slice_keys, lookup, join_key, "inner", salting=NO_SALTING
        )
        slice_lookup = slice_lookup.repartitionById(slice_count, "slice").hint(
            "shuffle_hash"
        )
        return lookup_join(
            order_lines, slice_lookup, ["slice", join_key], salting=NO_SALTING
        ).fillna({match_flag: False})

    order_lines, product_keys = (
        sales.repartitionById(slice_count, "slice"),
        sales.select("slice", "product_key").distinct(),
    )
    order_lines = join_dimension(
        order_lines, customer_keys, star.customers, "customer", CUSTOMER_ATTRIBUTES
    )
    return join_dimension(
        order_lines, product_keys, star.products, "product", PRODUCT_ATTRIBUTES
    ).drop("slice")


def _partition_sales(star: StarTables) -> tuple[DataFrame, DataFrame, int]:
    """Return sales with ``order_month`` and ``slice``, the distinct customer keys per slice, and the slice count.

    Rows for the same customer and month share a slice unless the customer is a hot key. Month sizes, hot keys and
    the customers in each slice are all derived from a single row count by month and customer.
    """
    order_lines = star.sales.select(
        month_start("order_date").alias("order_month"), *SALES.columns
    )
    customer_months = materialize(
        order_lines.groupBy("order_month", "customer_key").agg(
            F.count("*").alias("lines")
        )
    )
    months = customer_months.groupBy("order_month").agg(
        F.ceil(F.sum("lines") / LINES_PER_SLICE).alias("slices")
    )
    slice_ranges = months.withColumn(
        "end", F.sum("slices").over(Window.orderBy("order_month"))
    ).toArrow()
    months, slice_count = order_lines.sparkSession.createDataFrame(slice_ranges), sum(
        slice_ranges["slices"].to_pylist()
    )
    # Salting has no effect when every month fits in a single slice.
    salting = _find_hot_customers(
        customer_months.filter(F.lit(slice_count > len(slice_ranges))), star.customers
    )

    def join_slice_ranges(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, F.broadcast(months), "order_month", nulls_match=True, salting=NO_SALTING
        )

    slice_offset = (F.pmod(F.xxhash64("customer_key"), "slices") + F.col(SALT)) % F.col(
        "slices"
    )
    slice_id = (F.col("end") - 1 - slice_offset).cast("int").alias("slice")
    salted = join_slice_ranges(order_lines).withColumn(
        SALT, F.expr(salting.row_salt_sql(["customer_key"]))
    )
    sliced = salted.select(*order_lines.columns, slice_id)
    if salting.hot_hashes:
        # Materialize so that every consumer sees the same slice assignment for salted rows.
        sliced = materialize(sliced)
    max_salt = F.when(
        salting.is_salted(["customer_key"]), F.col("slices") - 1
    ).otherwise(0)
    customer_months = join_slice_ranges(customer_months).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return sliced, customer_months.select(slice_id, "customer_key"), slice_count or 1


def _find_hot_customers(customer_months: DataFrame, customers: DataFrame) -> Salting:
    """Find the customer keys to salt across a month's slices, using one row per full chunk of their ``lines``."""
    chunk_size = max(LINES_PER_SLICE // CHUNKS_PER_PARTITION, 1)
    candidates = customer_months.filter(F.col("lines") >= chunk_size)
    chunks = candidates.select(
        "customer_key",
        F.explode(F.sequence(F.lit(chunk_size), "lines", F.lit(chunk_size))),
    )
    # Disable auto-broadcast: slices need salting even when the customer dimension is small enough to broadcast.
    with temporary_settings(
        customer_months.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return plan_aggregation_salting(chunks, customers, ["customer_key"])
