"""Warehouse catalog metadata alongside statistics computed from the table data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallystar.operators.stacking import union_by_name
from tallystar.schema import STAR_TABLES, Table
from tallystar.sources.warehouse import Warehouse, WarehouseSource, open_warehouse

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List the tables and views in the warehouse namespace. Tables include a row count; views are not evaluated."""
    spark = warehouse.spark
    catalog = spark.catalog.currentCatalog()

    def describe_table(name: str, is_view: bool) -> DataFrame:
        count_sql = (
            "CAST(NULL AS BIGINT) AS row_count"
            if is_view
            else "count(*) AS row_count FROM IDENTIFIER(:table)"
        )
        return spark.sql(
            f"SELECT {count_sql}", {"table": warehouse.namespace.qualified(name)}
        ).select(
            F.lit(catalog).alias("table_catalog"),
            F.lit(warehouse.namespace.name).alias("table_schema"),
            F.lit(name.lower()).alias("table_name"),
            F.lit("VIEW" if is_view else "BASE TABLE").alias("table_type"),
            "row_count",
        )

    views = warehouse.namespace.view_names()
    return union_by_name(
        [
            describe_table(name, name in views)
            for name in warehouse.namespace.object_names()
        ]
    )


def column_profile(
    spark: SparkSession, source: WarehouseSource, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Return each column's declared type, nullability and length, with its observed null count and maximum length.

    A ``max_length`` above ``character_maximum_length`` indicates rows that bypassed the loader. Each table is
    scanned once.
    """
    warehouse = open_warehouse(spark, source)
    return union_by_name([_profile_columns(warehouse, table) for table in tables])


def _profile_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.table(table)
    declared_types = warehouse.namespace.declared_types(table)
    profiles = []
    for position, field in enumerate(df.schema, start=1):
        varchar_match = _VARCHAR_PATTERN.fullmatch(declared_types[field.name])
        max_length = (
            F.max(F.char_length(field.name))
            if isinstance(field.dataType, StringType)
            else F.lit(None)
        )
        profiles.append(
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("ordinal_position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit("YES" if field.nullable else "NO").alias("is_nullable"),
                F.lit(int(varchar_match[1]) if varchar_match else None)
                .cast("int")
                .alias("character_maximum_length"),
                (F.count("*") - F.count(field.name)).alias("null_count"),
                max_length.cast("int").alias("max_length"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
