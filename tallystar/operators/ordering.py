"""Running totals, ranks and previous/next values over ordered data that is too large for one task.

A window without ``partitionBy`` sends every row to one task, and a window by key does the same with the rows of a
hot key. These operators split the data into range partitions of about equal size and run the window within each.
Cross-partition state comes from a summary with one row per partition. That summary is bounded by the number of
shuffle partitions, so it is safe to window in one task and to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialize

_PARTITION_ID = "_slice"


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Spark resamples range boundaries on each evaluation, so materialize the partitions before using them.
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            _PARTITION_ID, F.spark_partition_id()
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _partition_offset(column: str) -> Column:
    return F.coalesce(
        F.sum(column).over(_preceding_frame(Window.orderBy(_PARTITION_ID))), F.lit(0)
    )


def add_running_totals(
    rows: DataFrame, order: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each non-null expression in ``totals``.

    ``order`` must be unique per row. The running total of ``lit(1)`` is a row number. Each grand total is also
    added as ``final_<name>``.
    """
    partitioned = _range_partition(rows, order)
    global_window = Window.orderBy(_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_window = _cumulative_frame(Window.partitionBy(_PARTITION_ID).orderBy(*order))
    summary_cols, output_cols = [], []
    for name, value in totals.items():
        offset_col = f"_before_{name}"
        final_col = f"final_{name}"
        summary_cols += [
            _partition_offset(name).alias(offset_col),
            F.sum(name).over(global_window).alias(final_col),
        ]
        output_cols += [
            (F.col(offset_col) + F.sum(value).over(local_window)).alias(name),
            final_col,
        ]
    partition_totals = partitioned.groupBy(_PARTITION_ID).agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    return partitioned.join(
        F.broadcast(partition_totals.select(_PARTITION_ID, *summary_cols)),
        _PARTITION_ID,
    ).select(*rows.columns, *output_cols)


def add_ranks(rows: DataFrame, measure: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Add ``rank``, ``dense_rank`` and ``row_number`` by ``measure``, descending with nulls last.

    ``tie_breakers`` orders equal values for the row number. It also lets a large tie span several partitions.
    """
    descending = F.desc_nulls_last(measure)
    partitioned = _range_partition(rows, [descending, *tie_breakers])
    rank_window = Window.partitionBy(_PARTITION_ID).orderBy(descending)
    row_number_window = Window.partitionBy(_PARTITION_ID).orderBy(
        descending, *tie_breakers
    )
    local_rank = F.rank().over(rank_window)
    return partitioned.join(
        F.broadcast(_compute_rank_offsets(partitioned, measure)), _PARTITION_ID
    ).select(
        *rows.columns,
        F.when(local_rank == 1, F.col("_first_rank"))
        .otherwise(F.col("_rows_before") + local_rank)
        .alias("rank"),
        (F.col("_values_before") + F.dense_rank().over(rank_window)).alias(
            "dense_rank"
        ),
        (F.col("_rows_before") + F.row_number().over(row_number_window)).alias(
            "row_number"
        ),
    )


def _compute_rank_offsets(partitioned: DataFrame, measure: str) -> DataFrame:
    """Return, per partition, the number of preceding rows and distinct values, and the rank of its first value."""
    value_count = F.struct("value", "count")
    summary = (
        partitioned.groupBy(_PARTITION_ID, F.col(measure).alias("value"))
        .count()
        .groupBy(_PARTITION_ID)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("values"),
            F.max(value_count).alias("first"),
            F.min(value_count).alias("last"),
        )
    )
    global_window = Window.orderBy(_PARTITION_ID)
    previous = F.lag("last").over(global_window)
    summary = summary.withColumns(
        {
            "_rows_before": _partition_offset("rows"),
            "continues_tie": previous.isNotNull()
            & previous["value"].eqNullSafe(F.col("first.value")),
        }
    )
    continues_tie = F.col("continues_tie")
    rows_before = F.col("_rows_before")
    # A partition that only continues a tie inherits its rank from the earlier partition where the tie began.
    last_rank = F.when(
        (F.col("values") > 1) | ~continues_tie,
        rows_before + F.col("rows") - F.col("last.count") + 1,
    )
    inherited_rank = F.last(last_rank, ignorenulls=True).over(
        _preceding_frame(global_window)
    )
    double_counted = F.count_if(continues_tie).over(_cumulative_frame(global_window))
    return summary.select(
        _PARTITION_ID,
        rows_before,
        (_partition_offset("values") - double_counted).alias("_values_before"),
        F.when(continues_tie, inherited_rank)
        .otherwise(rows_before + 1)
        .alias("_first_rank"),
    )


def previous_value(
    rows: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the nearest preceding non-null ``value`` for the same non-null ``key``."""
    return _add_nearest_value(rows, key, order, value, name, looking_back=True)


def next_value(
    rows: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the nearest following non-null ``value`` for the same non-null ``key``."""
    return _add_nearest_value(rows, key, order, value, name, looking_back=False)


def _add_nearest_value(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    looking_back: bool,
) -> DataFrame:
    direction, boundary_agg = (F.asc, F.max_by) if looking_back else (F.desc, F.min_by)
    partitioned = _range_partition(rows, [key, *order])
    sort_key = F.when(F.col(value).isNotNull(), F.struct(key, *order))
    boundary = boundary_agg(
        F.struct(F.col(key).alias("key"), F.col(value).alias("value")), sort_key
    )
    fill_value = F.last("edge", ignorenulls=True).over(
        _preceding_frame(Window.orderBy(direction(_PARTITION_ID)))
    )
    partition_fills = (
        partitioned.groupBy(_PARTITION_ID)
        .agg(boundary.alias("edge"))
        .select(_PARTITION_ID, fill_value.alias("_carried"))
    )

    local_window = _preceding_frame(
        Window.partitionBy(_PARTITION_ID, key).orderBy(
            *[direction(column) for column in order]
        )
    )
    nearest = F.coalesce(
        F.last(value, ignorenulls=True).over(local_window),
        F.when(F.col("_carried.key") == F.col(key), F.col("_carried.value")),
    )
    return partitioned.join(F.broadcast(partition_fills), _PARTITION_ID).select(
        *rows.columns, nearest.alias(name)
    )
