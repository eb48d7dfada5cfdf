"""Cube aggregation with exact distinct counts that avoids expanding every row for every grouping set.

``cube().agg(count_distinct(...))`` replicates each row per grouping set and again per distinct count: 24 times for
three dimensions and two counts. Here, rows are pre-aggregated per cell, and members (such as orders) that occur in
exactly the same cells are counted as one *membership pattern*. Only cells and patterns are expanded to grouping sets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_columns
from tallystar.operators.dimensions import WEIGHT
from tallystar.operators.joins import NO_SALTING, lookup_join
from tallystar.operators.listing_sets import VariantSets, count_distinct_by_group
from tallystar.sources.scratch import materialize


def cube(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column],
    distinct_cols: Mapping[str, str],
    variant_sets: Sequence[VariantSets] = (),
    colocated: bool = False,
) -> DataFrame:
    """Sum ``measures`` and compute distinct counts for every subset of a few low-cardinality ``dimensions``.

    ``rolled_up`` is a bitmask of the dimensions that a row omits, with the first dimension as the highest bit.
    ``distinct_cols`` maps each output name to the string or integer column whose distinct non-null values are
    counted. For dimensions that are attributes of ``variant_sets``, input rows only identify their variant set.

    Set ``colocated`` if partitions are small and most members fall within a single partition. This saves a shuffle
    and never changes the result.
    """
    variant_attrs = [
        attribute for variants in variant_sets for attribute in variants.attributes
    ]
    cell_cols = [dim for dim in dimensions if dim not in variant_attrs] + [
        variants.name for variants in variant_sets
    ]
    patterns = _count_membership_patterns(
        df, cell_cols, measures, distinct_cols, colocated
    ).withColumn("member", F.monotonically_increasing_id())
    memberships = materialize(patterns).withColumn("set", F.explode("cells"))

    cells = memberships.filter(F.size("cells") == 1).select(
        "set", "set.*", *measures, F.lit(1).alias(WEIGHT)
    )
    for variants in variant_sets:
        cells = variants.spread(cells)
    weighted_measures = [(F.col(name) * F.col(WEIGHT)).alias(name) for name in measures]
    groups = materialize(
        cells.select(
            "set",
            F.explode(_grouping_sets(dimensions)).alias("group"),
            *weighted_measures,
        )
    )
    totals = groups.groupBy("group").agg(*sum_columns(*measures), F.count("*"))
    totals = materialize(
        totals.select(
            "group", *measures, F.monotonically_increasing_id().alias("number")
        )
    )

    # Join members to groups using a surrogate ID, which is much smaller than the dimension values.
    group_ids = lookup_join(
        groups.select("set", "group").distinct(),
        totals,
        "group",
        "inner",
        salting=NO_SALTING,
    )
    group_ids = materialize(group_ids.select("set", F.col("number").alias("group")))
    counts = count_distinct_by_group(
        memberships.select("member", "set", *distinct_cols), group_ids
    ).withColumnRenamed("group", "number")
    return (
        totals.join(counts, "number", "left")
        .select("group.*", *measures, *distinct_cols)
        .fillna(0, list(distinct_cols))
    )


def _count_membership_patterns(
    df: DataFrame,
    cell_cols: Sequence[str],
    measures: Mapping[str, Column],
    distinct_cols: Mapping[str, str],
    colocated: bool,
) -> DataFrame:
    """Count members by the exact set of ``cells`` they occur in. Single-cell rows also carry that cell's sums."""
    # Replicate each row once per distinct-count column, plus once with a null member to carry the measures.
    members = F.array(
        F.lit(None),
        *[F.col(column).cast("string") for column in distinct_cols.values()],
    )
    copy_index = F.col("_copy")
    member = F.col("_member")
    cell = F.struct(*cell_cols)
    counts = [
        F.count(F.when(copy_index == index, member)).alias(name)
        for index, name in enumerate(distinct_cols, 1)
    ]
    exploded = df.select("*", F.posexplode(members).alias("_copy", "_member"))
    exploded = exploded.withColumns(
        {name: F.when(copy_index == 0, value) for name, value in measures.items()}
    )
    if not colocated:
        # collect_set sorts each partition, so first reduce potentially large ones to one row per member and cell.
        exploded = exploded.groupBy(member, copy_index, *cell_cols).agg(
            *sum_columns(*measures)
        )
    return (
        exploded.groupBy(member, copy_index, F.when(member.isNull(), cell))
        .agg(F.sort_array(F.collect_set(cell)).alias("cells"), *sum_columns(*measures))
        .groupBy("cells")
        .agg(*sum_columns(*measures), *counts)
    )


def _grouping_sets(dimensions: Sequence[str]) -> Column:
    """Return an array of a row's grouping keys, one for each subset of ``dimensions``."""
    groups = [
        F.struct(
            F.lit(grouping_id).alias("rolled_up"),
            *[
                F.when(F.lit(is_included), F.col(dim)).alias(dim)
                for dim, is_included in zip(dimensions, mask)
            ],
        )
        for grouping_id, mask in enumerate(
            product([True, False], repeat=len(dimensions))
        )
    ]
    return F.array(*groups)
