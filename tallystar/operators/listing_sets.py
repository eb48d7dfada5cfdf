"""Aggregation by dimension attributes without join fan-out from duplicate dimension keys.

If a dimension lists a key with forty countries, a direct join turns each of its fact rows into forty. Instead, keys
with the same *set* of attribute variants share a set ID. Facts get that ID through a many-to-one join and are
aggregated by it. Only the few aggregated rows are then expanded to one row per variant.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_columns
from tallystar.operators.dimensions import (
    DUPLICATE_COUNT,
    WEIGHT,
    count_dimension_variants,
)
from tallystar.operators.joins import (
    NO_SALTING,
    SALT,
    Salting,
    lookup_join,
    plan_aggregation_salting,
    plan_salting,
)
from tallystar.session import fits_broadcast
from tallystar.sources.scratch import materialize


@dataclass(frozen=True)
class VariantSets:
    """The distinct sets of attribute variants in a dimension.

    A set's ID is the lowest ``key`` that has it; unmatched keys get a null ID. ``keys`` maps each key to its set
    ID, in the column ``name``. ``members`` has one row per variant of each set.
    """

    key: str
    attributes: Sequence[str]
    keys: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls, dimension: DataFrame, key: str, attributes: Sequence[str]
    ) -> VariantSets:
        variants = F.sort_array(
            F.collect_list(F.struct(*attributes, DUPLICATE_COUNT))
        ).alias("ways")
        by_key = (
            count_dimension_variants(dimension, key, attributes)
            .groupBy(key)
            .agg(variants)
        )
        by_key = materialize(
            by_key.withColumn("digest", F.unhex(F.sha2(F.to_json("ways"), 256)))
        )
        sets = materialize(
            by_key.groupBy("digest", "ways").agg(F.min(key).alias(f"{key}_set"))
        )
        keys = lookup_join(by_key.drop("ways"), sets.drop("ways"), "digest").drop(
            "digest"
        )
        return cls(
            key,
            attributes,
            materialize(keys),
            sets.select(f"{key}_set", F.inline("ways")),
        )

    @property
    def name(self) -> str:
        return f"{self.key}_set"

    def salting_for(self, facts: DataFrame) -> Salting:
        return plan_salting(facts, self.keys, [self.key])

    def tag(self, facts: DataFrame, salting: Salting | None = None) -> DataFrame:
        """Add the set ID to each fact row."""
        return lookup_join(facts, self.keys, self.key, salting=salting)

    def spread(self, aggregated: DataFrame) -> DataFrame:
        """Join each row to the variants of its set and multiply its ``WEIGHT`` by the variant's duplicate count."""
        expanded = lookup_join(aggregated, self.members, self.name, salting=NO_SALTING)
        return expanded.withColumn(
            WEIGHT, F.col(WEIGHT) * F.coalesce(DUPLICATE_COUNT, F.lit(1))
        ).drop(self.name, DUPLICATE_COUNT)


def count_distinct_by_group(memberships: DataFrame, set_groups: DataFrame) -> DataFrame:
    """For each ``group``, sum each count column over the distinct members of the sets in that group.

    ``memberships`` has a ``member``, a ``set``, and the member's count columns. ``set_groups`` has the distinct
    groups of each ``set``. A member's largest set by number of groups is its primary set (``home``), provided it
    is larger than the smallest set overall. Members are aggregated by primary set, and only those totals are
    expanded to its groups. Other memberships count only toward groups that the primary set does not cover.
    """
    count_cols = memberships.drop("member", "set").columns
    group_lists = materialize(
        set_groups.groupBy("set").agg(
            F.sort_array(F.collect_list("group")).alias("groups")
        )
    )
    set_sizes = group_lists.select("set", F.size("groups").alias("width"))
    large_sets = materialize(
        set_sizes.filter(F.col("width") > set_sizes.agg(F.min("width")).scalar())
    )
    set_salting = plan_salting(memberships, group_lists, ["set"])
    large_set_rows, small_set_rows = (
        lookup_join(
            memberships,
            large_sets,
            "set",
            how,
            salting=NO_SALTING if fits_broadcast(large_sets) else set_salting,
        )
        for how in ("inner", "anti")
    )
    primary_sets = materialize(
        large_set_rows.groupBy("member").agg(
            F.max_by("set", "width").alias("home"), *_max_counts(count_cols)
        )
    )
    primary_groups = set_groups.withColumnRenamed("set", "home")
    primary_counts = (
        primary_sets.groupBy("home")
        .agg(*sum_columns(*count_cols))
        .join(primary_groups, "home")
    )

    primary_sets = primary_sets.drop(*count_cols)
    member_salting = plan_aggregation_salting(memberships, primary_sets, ["member"])
    large_set_rows = lookup_join(
        large_set_rows, primary_sets, "member", salting=member_salting
    ).filter(F.col("set") != F.col("home"))
    other_rows = small_set_rows.unionByName(large_set_rows.drop("width", "home"))
    other_rows = lookup_join(
        other_rows, group_lists, "set", "inner", nulls_match=True, salting=set_salting
    )
    other_counts = _count_distinct_by_partition(
        other_rows, primary_sets, count_cols, member_salting
    ).join(primary_groups, ["home", "group"], "anti")
    return (
        primary_counts.unionByName(other_counts)
        .groupBy("group")
        .agg(*sum_columns(*count_cols))
    )


def _count_distinct_by_partition(
    memberships: DataFrame,
    primary_sets: DataFrame,
    count_cols: Sequence[str],
    salting: Salting,
) -> DataFrame:
    """Sum the counts of distinct members per primary set (``home``) and ``group``, exploded from ``groups``.

    Each row is shuffled once by member, before its group list is exploded, and deduplicated within the partition.
    Only members that are salted across several partitions need a second shuffle by member.
    """
    keys = ["member", SALT] if salting.hot_hashes else ["member"]
    if salting.hot_hashes:
        memberships = salting.salt_rows(memberships, ["member"])
        primary_sets = salting.salt_lookup(primary_sets, ["member"])
    partitioned = (
        memberships.repartition(salting.tasks, *keys)
        if salting.tasks
        else memberships.repartition(*keys)
    )
    deduplicated_counts = [
        F.when(F.col("salted").isNull(), F.sum(name)).otherwise(F.max(name)).alias(name)
        for name in count_cols
    ]
    return (
        partitioned.join(primary_sets, keys, "left")
        .withColumn("group", F.explode("groups"))
        .groupBy(*keys, "home", "group")
        .agg(*_max_counts(count_cols))
        .withColumn("salted", F.when(salting.is_salted(["member"]), F.col("member")))
        .groupBy("home", "group", "salted")
        .agg(*deduplicated_counts)
        .groupBy("home", "group")
        .agg(*sum_columns(*count_cols))
    )


def _max_counts(count_cols: Sequence[str]) -> list[Column]:
    return [F.max(name).alias(name) for name in count_cols]
