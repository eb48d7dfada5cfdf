"""Percent-of-total calculations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import percentage


def add_share_of_total(
    groups: DataFrame, measure: str, total_col: str, share_col: str
) -> DataFrame:
    """Add the grand total of ``measure`` as ``total_col`` and each group's percentage of it as ``share_col``.

    The total is a scalar subquery that reuses the shuffle behind ``groups``. Unlike an unpartitioned window,
    it does not move the groups to a single partition, so it scales to billions of groups.
    """
    total = groups.agg(F.sum(measure)).scalar()
    return groups.withColumn(total_col, total).withColumn(
        share_col, percentage(measure, total_col)
    )
