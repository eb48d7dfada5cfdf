"""Product recommendations based on the purchases of similar customers.

Neither scoring every customer-product pair nor generating each customer's product pairs scales to a large
catalog. Instead, customers are clustered into a few preference groups, the catalog is ranked once per group, and
each customer gets their group's top products that they have not purchased. Every step is linear in the number
of purchases, and the result is the model's exact top N.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.models.kmeans import assign_clusters
from tallystar.models.settings import SEED, resolve_prediction_year
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import add_running_totals
from tallystar.sources.scratch import materialize, release
from tallystar.sources.star import Source, open_star

EMBEDDING_DIMENSIONS = 16

# Purchase weights decay with this half-life so that discontinued products drop out of the recommendations.
HALF_LIFE_DAYS = 365

# Smooth each group's purchase rates with this many average customers to stabilize small groups.
PRIOR_CUSTOMERS = 50


def product_recommendations(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    n: int = 5,
    groups: int = 12,
) -> DataFrame:
    """Return the top ``n`` products that each customer had not purchased before ``year``.

    ``score`` is the recency-weighted share of the customer's group that purchased the product.
    """
    sales = open_star(spark, source).sales
    cutoff = F.lit(date(resolve_prediction_year(sales, year), 1, 1))
    purchases = materialize(
        sales.filter(F.col("order_date") < cutoff)
        .dropna(subset=["customer_key", "product_key"])
        .groupBy("customer_key", "product_key")
        .agg(
            F.pow(0.5, F.datediff(cutoff, F.max("order_date")) / HALF_LIFE_DAYS).alias(
                "weight"
            )
        )
    )
    customers = _cluster_customers(purchases, groups)
    group_purchases = materialize(lookup_join(purchases, customers, "customer_key"))
    rankings = materialize(_rank_products_by_group(group_purchases, customers, groups))
    top_ranks = materialize(
        _top_unpurchased_ranks(
            customers,
            lookup_join(group_purchases, rankings, ["group", "product_key"]),
            n,
        )
    )
    release(purchases, customers, group_purchases)
    return lookup_join(top_ranks, rankings, ["group", "place"], "inner").select(
        "customer_key", "list_position", "product_key", "score"
    )


def _cluster_customers(purchases: DataFrame, groups: int) -> DataFrame:
    """Return each ``customer_key`` with its ``group`` and number of products purchased (``bought``).

    Embeddings are random projections propagated over the purchase graph (Chen et al., "Fast and accurate network
    embeddings via very sparse random projection", CIKM 2019). Each customer starts with a random sign per
    dimension. A product's embedding sums its buyers' signs, and a customer's embedding sums their products'
    embeddings. Products with the same buyers get similar embeddings, as do the customers who buy them.
    """
    embedding_cols = [f"taste_{dim}" for dim in range(EMBEDDING_DIMENSIONS)]
    customer_hash = F.xxhash64("customer_key", F.lit(SEED))
    signs = [
        F.getbit(customer_hash, F.lit(position)) * 2 - 1
        for position in range(EMBEDDING_DIMENSIONS)
    ]
    product_embeddings = materialize(
        purchases.groupBy("product_key").agg(
            *[
                (F.sum(sign) / F.sqrt(F.count("*"))).alias(name)
                for name, sign in zip(embedding_cols, signs, strict=True)
            ]
        )
    )
    customer_embeddings = materialize(
        lookup_join(purchases, product_embeddings, "product_key")
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("bought"),
            *[F.sum(name).alias(name) for name in embedding_cols],
        )
        .withColumn(
            "length",
            F.sqrt(sum((F.col(name) ** 2 for name in embedding_cols), F.lit(1e-12))),
        )
    )
    unit_vector = [F.col(name) / F.col("length") for name in embedding_cols]
    clustered = assign_clusters(
        customer_embeddings, "customer_key", unit_vector, groups, "group", max_passes=10
    )
    assignments = materialize(clustered.select("customer_key", "group", "bought"))
    release(product_embeddings, customer_embeddings)
    return assignments


def _rank_products_by_group(
    purchases: DataFrame, customers: DataFrame, groups: int
) -> DataFrame:
    """Return every product's ``score`` and 1-based rank (``place``) within each ``group``."""
    group_sizes = dict(customers.groupBy("group").count().collect())
    overall_rate = F.sum("weight") / max(sum(group_sizes.values()), 1)
    scores = [
        (
            F.sum(F.when(F.col("group") == group, F.col("weight")).otherwise(0.0))
            + PRIOR_CUSTOMERS * overall_rate
        )
        / (group_sizes.get(group, 0) + PRIOR_CUSTOMERS)
        for group in range(groups)
    ]
    scored = purchases.groupBy("product_key").agg(F.array(*scores).alias("scores"))
    scored = scored.select(
        "product_key", F.posexplode("scores").alias("group", "score")
    )
    numbered = add_running_totals(
        scored, ["group", F.desc("score"), "product_key"], {"row": F.lit(1)}
    )
    # Every group ranks all products, so each group's offset in the global row numbering is known.
    rank = F.expr(f"row - `group` * (final_row div {groups})")
    return numbered.select("group", rank.alias("place"), "product_key", "score")


def _top_unpurchased_ranks(
    customers: DataFrame, ranked_purchases: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` ranks in each customer's group ranking, excluding products they have purchased.

    Each such rank is within ``n`` positions after the top of the ranking or after a purchased product. Candidates
    can therefore be generated row by row, without collecting a large purchase history into a single row.
    """
    top_purchases = ranked_purchases.filter(
        F.col("place") < F.col("bought") + n
    ).select("customer_key", "group", "place")
    anchors = top_purchases.unionByName(
        customers.select("customer_key", "group", F.lit(0).alias("place"))
    )
    candidates = (
        anchors.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(n))))
        .groupBy(
            "customer_key", "group", (F.col("place") + F.col("step")).alias("place")
        )
        .agg(F.min("step").alias("step"))
        .filter(F.col("step") > 0)
    )
    position = F.row_number().over(Window.partitionBy("customer_key").orderBy("place"))
    return (
        candidates.drop("step")
        .withColumn("list_position", position)
        .filter(F.col("list_position") <= n)
    )
