"""Sales rollup and cube, so dashboards can drill down without querying the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import percentage, sum_columns
from tallystar.operators.cubes import cube
from tallystar.operators.dimensions import aggregate_by_dimension
from tallystar.operators.joins import ColumnSalting, lookup_join, plan_salting
from tallystar.operators.listing_sets import VariantSets, count_distinct_by_group
from tallystar.schema import PRODUCT_PATH
from tallystar.session import (
    fits_broadcast,
    run_concurrently,
    get_shuffle_partitions,
    small_tasks,
    estimate_num_partitions,
)
from tallystar.sources.scratch import materialize
from tallystar.sources.star import Source, open_star

CUBE_DIMENSIONS = ["order_year", "country", "category"]

# Number of times a cube task sorts each row: for the join, by order, by customer and for the sums. Partition size is
# reduced by the same factor.
SORTED_COPIES = 4

# Columns used to salt the rows of a skewed customer key, chosen from those the cube already reads.
_ORDER_LINE_COLUMNS = ("order_number", "product_key", "sales_amount", "quantity")


def hierarchy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales and orders over the product hierarchy, with each group's share of its parent.

    ``depth`` is 0 for the grand total, 1 for a category, 2 for a subcategory and 3 for a product name. It
    distinguishes a subtotal from a group whose value is null.
    """
    star = open_star(spark, source)
    product_sets = VariantSets.of(star.products, "product_key", PRODUCT_PATH)
    totals = materialize(
        aggregate_by_dimension(
            star.sales,
            star.products,
            "product_key",
            PRODUCT_PATH,
            {"total_sales": "sales_amount"},
        )
        .rollup(*PRODUCT_PATH)
        .agg(_rollup_depth(), *sum_columns("total_sales"))
        .withColumn("group", F.monotonically_increasing_id())
    )
    tagged = product_sets.tag(star.sales.filter(F.col("order_number").isNotNull()))
    order_set_pairs = materialize(
        tagged.select(
            F.col("order_number").alias("member"), F.col(product_sets.name).alias("set")
        )
    )
    order_counts = count_distinct_by_group(
        order_set_pairs.withColumn("total_orders", F.lit(1)),
        _map_sets_to_groups(product_sets, totals),
    )
    groups = totals.join(order_counts, "group", "left").fillna(0, "total_orders")

    depth = F.col("depth")
    parents = totals.filter(depth < len(PRODUCT_PATH)).select(
        (depth + 1).alias("depth"),
        F.col("category").alias("parent_category"),
        F.col("subcategory").alias("parent_subcategory"),
        F.col("total_sales").alias("parent_sales"),
    )
    parent_keys = {
        "parent_category": F.when(depth > 1, F.col("category")),
        "parent_subcategory": F.when(depth > 2, F.col("subcategory")),
    }
    salting = plan_salting(
        totals.withColumns(parent_keys), parents, ["depth", *parent_keys]
    )
    joined = lookup_join(
        groups.withColumns(parent_keys),
        parents,
        ["depth", *parent_keys],
        nulls_match=True,
        salting=salting,
    )
    share = percentage("total_sales", "parent_sales").alias("percentage_of_parent")
    return joined.select("depth", *PRODUCT_PATH, "total_sales", "total_orders", share)


def cube_of_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Cube sales, quantity and exact distinct order and customer counts by year, country and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for country and 1 for category. It
    distinguishes a subtotal from a group whose value is null.
    """
    star = open_star(spark, source)
    lines = star.sales.withColumn("order_year", F.year("order_date"))
    dimensions = [
        (star.customers, "customer_key", ["country"]),
        (star.products, "product_key", ["category"]),
    ]
    sum_measures = {
        "total_sales": F.col("sales_amount"),
        "total_quantity": F.col("quantity"),
    }
    distinct_measures = {
        "total_orders": "order_number",
        "total_customers": "customer_key",
    }
    with small_tasks(lines):
        variant_sets = run_concurrently(
            spark, lambda dimension: VariantSets.of(*dimension), dimensions
        )
        country_sets, category_sets = variant_sets
        customer_salting = country_sets.salting_for(star.sales)
        # Join customers last. If the join shuffles, it co-locates rows by customer, and therefore for most orders too.
        is_colocated = estimate_num_partitions(
            star.sales
        ) is not None and not fits_broadcast(country_sets.keys)
        if is_colocated:
            num_salts = customer_salting.ways * SORTED_COPIES
            num_partitions = get_shuffle_partitions(spark) * SORTED_COPIES
            customer_salting = ColumnSalting(
                customer_salting.hot_hashes,
                num_salts,
                num_partitions,
                columns=_ORDER_LINE_COLUMNS,
            )
        lines = country_sets.tag(
            category_sets.tag(lines, category_sets.salting_for(star.sales)),
            customer_salting,
        )
        return materialize(
            cube(
                lines,
                CUBE_DIMENSIONS,
                sum_measures,
                distinct_measures,
                variant_sets,
                is_colocated,
            )
        )


def _rollup_depth() -> Column:
    return (len(PRODUCT_PATH) - F.bit_count(F.grouping_id())).alias("depth")


def _map_sets_to_groups(product_sets: VariantSets, groups: DataFrame) -> DataFrame:
    """Map each variant ``set``, including the null set for orphan sales, to its ``group`` IDs at every depth."""
    orphan_row = product_sets.members.sparkSession.range(1).select()
    variants = product_sets.members.withColumnRenamed(
        product_sets.name, "set"
    ).unionByName(orphan_row, allowMissingColumns=True)
    grouping_sets = [
        ["set", *PRODUCT_PATH[:depth]] for depth in range(len(PRODUCT_PATH) + 1)
    ]
    paths = variants.groupingSets(grouping_sets, "set", *PRODUCT_PATH).agg(
        _rollup_depth()
    )
    joined = lookup_join(
        paths, groups, ["depth", *PRODUCT_PATH], "inner", nulls_match=True
    )
    return materialize(joined.select("set", "group"))
