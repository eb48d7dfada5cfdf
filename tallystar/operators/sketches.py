"""Two-stage sketch aggregation.

Every input task builds one sketch per group. With a million tasks, a single-stage aggregation would send all of a
group's sketches to one task, which is a lot of data even though each sketch is small. They are therefore first
merged into a fixed number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SKETCH_BUCKETS = 1_024


def sketch_bucket() -> Column:
    """Return the first-stage grouping key. It is constant within a partition, so it creates no extra sketches."""
    return (F.spark_partition_id() % NUM_SKETCH_BUCKETS).alias("lane")


def approx_frequent_values(
    df: DataFrame, group_col: str, value_col: str, k: int, max_items_tracked: int
) -> DataFrame:
    """Estimate the ``k`` most frequent non-null values per group, using a sketch of ``max_items_tracked`` counters.

    ``estimated_rows`` never underestimates, and overestimates by at most ``3 * group_rows / max_items_tracked``.
    """
    sketch = F.expr(f"approx_top_k_accumulate({value_col}, {max_items_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .select(group_col, value_col, sketch_bucket())
        .groupBy(group_col, "lane")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("rows").alias("group_rows"), top_k.alias("leaders"))
        .select(
            group_col,
            "group_rows",
            F.inline("leaders").alias(value_col, "estimated_rows"),
        )
    )
