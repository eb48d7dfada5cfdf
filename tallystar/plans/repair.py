"""Build a repaired copy of the star schema in which revenue reconciles across all reports.

Report totals differ because duplicate dimension keys cause join fan-out, orphan rows have no attributes, and undated
rows belong to no period. The copy has none of these issues and is a standalone warehouse that any job can run on.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.joins import lookup_join
from tallystar.operators.stacking import union_by_name
from tallystar.schema import CUSTOMERS, PRODUCTS, SALES, Table
from tallystar.session import run_concurrently, temporary_settings
from tallystar.sources import files
from tallystar.sources.exports import OUTCOME, REJECTED, VALID
from tallystar.sources.scratch import materialize, materialize_all, release
from tallystar.sources.set_aside import (
    REASON,
    check_accounted,
    first_rejection_reason,
    quarantine_schema,
)
from tallystar.sources.warehouse import (
    TableLocations,
    Warehouse,
    WarehouseSource,
    open_warehouse,
)

# One open writer per outcome lets Spark write valid and quarantined rows in a single pass without sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class _Dimension(NamedTuple):
    entity: str
    table: Table
    key: str
    date: str


_DIMENSIONS = (
    _Dimension("customer", CUSTOMERS, "customer_key", "create_date"),
    _Dimension("product", PRODUCTS, "product_key", "start_date"),
)


class TargetIsSource(ValueError):
    """The repaired copy would overwrite its source warehouse."""


def repair_star(
    spark: SparkSession,
    source: WarehouseSource,
    output: files.PathLike | None = None,
    namespace: str = "repaired",
) -> DataFrame:
    """Copy the star schema without duplicate keys, orphans or undated rows, and return one audit row per key.

    The target warehouse is written to ``output`` under ``namespace``. See ``write_repaired`` for the repair rules.
    Each audit row has the key's source row count (0 for a placeholder), the date of the retained row, and its
    order line count and total sales in the target.
    """
    warehouse = open_warehouse(spark, source)
    target = (
        Warehouse.temporary(spark)
        if output is None
        else Warehouse(spark, output, namespace)
    )
    write_repaired(warehouse, target)
    return union_by_name(
        _build_key_audit(warehouse, target, dimension) for dimension in _DIMENSIONS
    )


def write_repaired(source: Warehouse, target: Warehouse) -> None:
    """Overwrite the three tables of ``target`` with the repaired tables of ``source``.

    - Order lines with a null order date, customer key or product key are quarantined. Duplicate lines are kept.
    - Dimension rows with a null key are quarantined.
    - Dimensions are deduplicated by key, keeping the latest ``create_date`` or ``start_date``. Null dates rank
      last, and the remaining columns break ties so that the result is deterministic.
    - Keys found in sales but missing from a dimension get a placeholder row with null attributes.

    Use ``set_aside_rows`` to read the quarantined rows. The target is updated only after all three tables are staged
    and their row counts reconcile with the source, so an interrupted run leaves it unchanged.
    """
    if (
        target.location == source.location
        or target.namespace.name == source.namespace.name
    ):
        raise TargetIsSource(
            "The repaired copy needs a folder and a namespace of its own."
        )
    spark, sales = source.spark, source.sales
    null_checks = {
        f"no_{name}": F.col(name).isNull()
        for name in ("order_date", "customer_key", "product_key")
    }
    with temporary_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        sales_locations = _stage_table(
            target,
            SALES,
            sales.withColumn(REASON, first_rejection_reason(null_checks)),
            sales.count(),
        )
        valid_sales = files.read_parquet(spark, SALES.schema, [sales_locations.rows])

        def stage(dimension: _Dimension) -> tuple[Table, TableLocations]:
            return dimension.table, _stage_dimension(
                target, dimension, source.table(dimension.table), valid_sales
            )

        dimension_locations = dict(run_concurrently(spark, stage, _DIMENSIONS))
    target.switch_to({**dimension_locations, SALES: sales_locations})


def set_aside_rows(target: Warehouse, table: Table) -> DataFrame:
    """Return the rows of ``table`` that the repair quarantined in ``target``, each with a ``reason``."""
    return _set_aside(target.spark, table, target.contents()[table])


def _stage_dimension(
    target: Warehouse, dimension: _Dimension, rows: DataFrame, lines: DataFrame
) -> TableLocations:
    """Deduplicate a dimension, add placeholders for missing keys and stage the result.

    An aggregation selects the row to keep and a salted join flags the rest, so a hot key never lands in a single task.
    """
    _, table, key, date_column = dimension
    all_keys = union_by_name(
        [lines.select(key), rows.select(key, F.lit(True).alias("listing"))]
    )
    orphan_keys = (
        all_keys.groupBy(key)
        .agg(F.count("listing").alias("rows"))
        .filter(F.col("rows") == 0)
        .select(key)
    )
    # Row IDs distinguish exact duplicates. Materialize them because a retried task could assign different IDs.
    rows_with_id, placeholders = materialize_all(
        rows.withColumn("row", F.monotonically_increasing_id()), orphan_keys
    )
    duplicate_keys = materialize(
        rows_with_id.groupBy(key)
        .agg(
            F.max(F.struct(date_column, F.struct(*table.columns), "row"))["row"].alias(
                "chosen"
            ),
            F.count(key).alias("rows"),
        )
        .filter(F.col("rows") > 1)
    )
    reason = first_rejection_reason(
        {
            f"no_{key}": F.col(key).isNull(),
            "repeated_key": F.col("row") != F.col("chosen"),
        }
    )
    flagged_rows = lookup_join(rows_with_id, duplicate_keys, key).select(
        *table.columns, reason.alias(REASON)
    )
    locations = _stage_table(
        target,
        table,
        union_by_name([flagged_rows, placeholders]),
        rows.count(),
        placeholders.count(),
    )
    release(rows_with_id, placeholders, duplicate_keys)
    return locations


def _stage_table(
    target: Warehouse,
    table: Table,
    flagged_rows: DataFrame,
    source_count: int,
    placeholder_count: int = 0,
) -> TableLocations:
    """Write valid and rejected rows to staging folders and reconcile the written row counts with the source."""
    spark = target.spark
    outcome = F.when(F.col(REASON).isNull(), VALID).otherwise(REJECTED)
    version = target.storage(table).replace(
        flagged_rows.withColumn(OUTCOME, outcome), "repair", partition_by=[OUTCOME]
    )
    locations = TableLocations.by_outcome(spark, version.folder)
    valid_count = (
        files.read_parquet(spark, table.schema, [locations.rows]).count()
        - placeholder_count
    )
    check_accounted(
        table, source_count, valid_count, _set_aside(spark, table, locations).count()
    )
    return locations


def _set_aside(
    spark: SparkSession, table: Table, contents: TableLocations
) -> DataFrame:
    return files.read_parquet(
        spark, quarantine_schema(table), [contents.rejects] if contents.rejects else []
    )


def _build_key_audit(
    source: Warehouse, target: Warehouse, dimension: _Dimension
) -> DataFrame:
    entity, table, key, date_column = dimension
    source_counts = (
        source.table(table).groupBy(key).agg(F.count("*").alias("listed_rows"))
    )
    sales_totals = target.sales.groupBy(key).agg(
        F.count("*").alias("order_lines"), F.sum("sales_amount").alias("total_sales")
    )
    key_stats = (
        target.table(table)
        .join(source_counts, key, "left")
        .join(sales_totals, key, "left")
        .fillna(0, ["listed_rows", "order_lines"])
    )
    return key_stats.select(
        F.lit(entity).alias("entity"),
        F.col(key).alias("entity_key"),
        "listed_rows",
        F.col(date_column).alias("kept_date"),
        "order_lines",
        "total_sales",
    )
