"""Sessionization of events by key and inactivity gap.

A session is a row with the key, ``first_<time_col>``, ``last_<time_col>`` and summed measures. Sessions are
mergeable, so late-arriving events need only the stored sessions for their key, not the original events.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.arithmetic import sum_columns


def aggregate_partial_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate events by key in tumbling windows of length ``gap``.

    A key's events in one window always share a session, so they reduce to one row regardless of event volume.
    """
    tumbling_window = F.window(
        time_col, f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return (
        events.groupBy(key, tumbling_window)
        .agg(
            F.min(time_col).alias(f"first_{time_col}"),
            F.max(time_col).alias(f"last_{time_col}"),
            *[F.sum(value).alias(name) for name, value in measures.items()],
        )
        .drop("window")
    )


def merge_sessions(
    sessions: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap`` apart."""
    start_col = f"first_{time_col}"
    end_col = f"last_{time_col}"
    totals = sum_columns(*sessions.drop(key, start_col, end_col).columns)
    key_window = Window.partitionBy(key).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_follows_silence", F.col(start_col) > max_previous_end + F.lit(gap)
        )
        .withColumn("_burst", F.count_if("_follows_silence").over(key_window))
        .groupBy(key, "_burst")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *totals)
        .drop("_burst")
    )
