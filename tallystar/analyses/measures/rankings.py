"""Top and bottom rankings of products and customers.

Products are ranked by name, so all versions of a product are aggregated together, and the null name of orphan sales
is ranked like any other. Ties are broken by name or key to keep results deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.analyses.measures.breakdowns import (
    CUSTOMER_NAME_COLUMNS,
    REVENUE,
    customer_revenue,
)
from tallystar.operators.dimensions import (
    WEIGHT,
    join_dimension,
    join_dimension_to_totals,
    aggregate_by_dimension,
)
from tallystar.operators.joins import plan_aggregation_salting
from tallystar.operators.leaders import top_n, top_n_with_ties, lowest
from tallystar.operators.listing_sets import VariantSets
from tallystar.operators.ordering import add_ranks
from tallystar.sources.star import Source, filter_dated, open_star


def _product_revenue(spark: SparkSession, source: Source) -> DataFrame:
    star = open_star(spark, source)
    return aggregate_by_dimension(
        star.sales, star.products, "product_key", ["product_name"], REVENUE
    )


def top_products(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue."""
    return top_n(_product_revenue(spark, source), "total_revenue", ["product_name"], n)


def bottom_products(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return the ``n`` product names with the lowest revenue, excluding products with no sales."""
    return lowest(_product_revenue(spark, source), "total_revenue", ["product_name"], n)


def ranked_products(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return product names with a revenue rank of at most ``n``. Ties share a rank and can yield extra rows."""
    return top_n_with_ties(
        _product_revenue(spark, source), "total_revenue", n, "rank_products"
    )


def dense_ranked_products(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return product names with the ``n`` highest distinct revenues, using dense rank."""
    return top_n_with_ties(
        _product_revenue(spark, source), "total_revenue", n, "rank_products", dense=True
    )


def row_numbered_products(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return ``top_products`` with a row number from 1 to ``n``."""
    row_number = F.row_number().over(
        Window.orderBy(F.desc("total_revenue"), "product_name")
    )
    return top_products(spark, source, n).withColumn("rank_products", row_number)


def product_rankings(spark: SparkSession, source: Source) -> DataFrame:
    """Return every sold product name with its rank, dense rank and row number by revenue."""
    ranked = add_ranks(
        _product_revenue(spark, source), "total_revenue", ["product_name"]
    )
    return ranked.withColumnsRenamed(
        {name: f"{name}_products" for name in ("rank", "dense_rank", "row_number")}
    )


def top_customers(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue. Orphan sales are ranked as one customer with null attributes."""
    return top_n(
        customer_revenue(open_star(spark, source)),
        "total_revenue",
        CUSTOMER_NAME_COLUMNS,
        n,
    )


def fewest_order_customers(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Return the ``n`` customers with the fewest distinct orders, excluding customers with no sales."""
    star = open_star(spark, source)
    # Orphan keys can share an order number, so map them to null before counting distinct orders.
    lines = join_dimension(star.sales, star.customers, "customer_key", ["customer_key"])
    order_counts = lines.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders")
    )
    enriched = join_dimension_to_totals(
        order_counts, star.customers, "customer_key", CUSTOMER_NAME_COLUMNS
    )
    return lowest(
        enriched.select(*CUSTOMER_NAME_COLUMNS, "total_orders"),
        "total_orders",
        CUSTOMER_NAME_COLUMNS,
        n,
    )


def top_products_by_country_year(
    spark: SparkSession, source: Source, n: int = 5
) -> DataFrame:
    """Return the top ``n`` product names by revenue for each country and year, including ties."""
    star = open_star(spark, source)
    country_sets = VariantSets.of(star.customers, "customer_key", ["country"])
    sales = filter_dated(star.sales)
    salting = plan_aggregation_salting(sales, country_sets.keys, ["customer_key"])
    tagged = country_sets.tag(sales, salting)
    grouped = tagged.groupBy(
        country_sets.name, F.year("order_date").alias("order_year"), "product_key"
    )
    lines = country_sets.spread(
        grouped.agg(F.sum("sales_amount").alias("sales_amount"), F.lit(1).alias(WEIGHT))
    )
    lines = lines.withColumn("sales_amount", F.col("sales_amount") * F.col(WEIGHT))
    partition_columns = ["country", "order_year"]
    revenue = aggregate_by_dimension(
        lines,
        star.products,
        "product_key",
        ["product_name"],
        REVENUE,
        partition_columns,
        salting.tasks,
    )
    # Spark also applies the rank limit before the shuffle, so each map task shuffles only its local top rows.
    rank = F.rank().over(
        Window.partitionBy(*partition_columns).orderBy(F.desc("total_revenue"))
    )
    return revenue.withColumn("rank_products", rank).filter(F.col("rank_products") <= n)
