"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020. In each iteration, every
node picks the node with the lowest hash among itself and its neighbours as its representative, and the edges are
relabelled to match. The graph shrinks by a constant factor on average, so even a long chain needs only a
logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.joins import lookup_join, plan_salting
from tallystar.session import fits_broadcast
from tallystar.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node."""
    edges = materialize(edges.select("a", "b"))
    components = None
    for iteration in count():
        labels = materialize(_choose_representatives(edges, iteration))
        components = (
            labels.toDF("node", "component")
            if components is None
            else _relabel_components(components, labels)
        )
        contracted = materialize(_contract_edges(edges, labels))
        release(edges)
        edges = contracted
        if edges.isEmpty():
            release(edges)
            return components


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        # The first iteration prefers the lowest ID, so stars centred on their lowest node collapse in one step.
        return F.xxhash64(node_col, F.lit(iteration)) if iteration else F.col(node_col)

    preferred = F.when(get_priority("a") <= get_priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), preferred.alias("candidate")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("candidate", get_priority("candidate")).alias("name")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        lookup = labels.toDF(endpoint, f"new_{endpoint}")
        relabelled = lookup_join(
            relabelled,
            lookup,
            endpoint,
            salting=plan_salting(edges, lookup, [endpoint]),
        )
    endpoints = [
        F.least("new_a", "new_b").alias("a"),
        F.greatest("new_a", "new_b").alias("b"),
    ]
    return relabelled.select(*endpoints).filter(F.col("a") != F.col("b")).distinct()


def _relabel_components(components: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = lookup_join(components, labels.toDF("component", "name"), "component")
    relabelled = relabelled.select(
        "node", F.coalesce("name", "component").alias("component")
    )
    # Broadcast joins pipeline within one stage. Materialize a shuffle join so later iterations do not recompute it.
    return relabelled if fits_broadcast(labels) else materialize(relabelled)
