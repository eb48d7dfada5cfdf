"""Publish the customer and product reports as catalog views that analysts can query with SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analyses.exploration.structure import list_tables
from tallystar.analyses.reports import entities
from tallystar.analyses.reports.shares import category_share
from tallystar.functions.arithmetic import sum_columns
from tallystar.functions.segments import DEFAULT_SEGMENT_RULES, SegmentRules
from tallystar.functions.text import normalize_text
from tallystar.operators.stacking import union_by_name
from tallystar.plans.loading import ExportFolders, rebuild_warehouse
from tallystar.sources import files
from tallystar.sources.results import Results
from tallystar.sources.warehouse import Warehouse, WarehouseSource, open_warehouse

CUSTOMER_VIEW = "report_customers"
PRODUCT_VIEW = "report_products"
CATEGORY_SHARE_NAME = "category_share"


def create_report_views(
    warehouse: Warehouse,
    as_of: date | None = None,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
    ignore_case: bool = False,
) -> None:
    """Create or replace ``report_customers`` and ``report_products`` in the warehouse's namespace.

    The views are not materialized, so they reflect subsequent loads. Without ``as_of``, age and recency are computed
    at query time. Salting is based on the hot keys at creation time, which affects performance only.
    """
    customer_salting = entities.customer_salting(warehouse)
    product_salting = entities.product_salting(warehouse)
    warehouse.define_views(
        {
            CUSTOMER_VIEW: entities.customer_report_sql(
                customer_salting, as_of, rules, ignore_case
            ),
            PRODUCT_VIEW: entities.product_report_sql(
                product_salting, as_of, rules, ignore_case
            ),
        }
    )


def report_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, orders, sales, quantity and latest order date per segment of each published view."""
    measures = ["total_orders", "total_sales", "total_quantity"]

    def read_report(view_name: str, segment_column: str, date_column: str) -> DataFrame:
        return warehouse.namespace.read(view_name).select(
            F.lit(view_name).alias("report_name"),
            F.col(segment_column).alias("segment"),
            *measures,
            F.col(date_column).alias("last_order_date"),
        )

    return (
        read_report(CUSTOMER_VIEW, "customer_segment", "last_order_date")
        .unionByName(read_report(PRODUCT_VIEW, "product_segment", "last_sale_date"))
        .groupBy("report_name", "segment")
        .agg(
            F.count("*").alias("report_rows"),
            *sum_columns(*measures),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def publish_reports(
    spark: SparkSession,
    source: WarehouseSource,
    output: files.PathLike | None = None,
    as_of: date | None = None,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
    ignore_case: bool = False,
) -> DataFrame:
    """Write ``category_share`` to ``output``, replace both report views and return their ``report_totals``.

    With ``ignore_case``, all strings, including order numbers, compare as under a case-insensitive collation: case
    and trailing spaces are ignored, while leading spaces and accents are significant. Each name is displayed using
    one of its original spellings.
    """
    warehouse = open_warehouse(spark, source)
    Results(spark, output).write(
        {CATEGORY_SHARE_NAME: category_share(spark, warehouse, ignore_case)}
    )
    create_report_views(warehouse, as_of, rules, ignore_case)
    return report_totals(warehouse)


def reports_ignoring_case(
    spark: SparkSession,
    source: WarehouseSource,
    output: files.PathLike | None = None,
    as_of: date | None = None,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Run ``publish_reports`` case-insensitively and return every row with its display and normalized names."""
    warehouse = open_warehouse(spark, source)
    results = Results(spark, output)
    publish_reports(spark, warehouse, results.folder, as_of, rules, ignore_case=True)

    def read_report(view_name: str, entity: str) -> DataFrame:
        column_mapping = {
            f"{entity}_key": "entity_key",
            f"{entity}_name": "shown_name",
            f"{entity}_segment": "segment",
        }
        return (
            warehouse.namespace.read(view_name)
            .withColumnsRenamed(column_mapping)
            .withColumn("report_name", F.lit(view_name))
        )

    shares = (
        results.read(CATEGORY_SHARE_NAME)
        .withColumnRenamed("category", "shown_name")
        .withColumn("report_name", F.lit(CATEGORY_SHARE_NAME))
    )
    published = union_by_name(
        [
            read_report(CUSTOMER_VIEW, "customer"),
            read_report(PRODUCT_VIEW, "product"),
            shares,
        ]
    )
    name_columns = [normalize_text("shown_name").alias("folded_name"), "shown_name"]
    return published.select(
        "report_name",
        "entity_key",
        *name_columns,
        "segment",
        "total_orders",
        "total_sales",
    )


def exports_to_reports(
    warehouse: Warehouse,
    exports: ExportFolders,
    as_of: date | None = None,
    strict: bool = False,
    drop_managed: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from export files, publish the reports and return their ``report_totals``.

    The views are created only after all three tables are loaded. An interrupted run can be resumed by rerunning it:
    exports that are already staged are reused.
    """
    rebuild_warehouse(
        warehouse, exports, strict, resume=True, drop_managed=drop_managed
    )
    create_report_views(warehouse, as_of)
    return report_totals(warehouse)


def table_profile(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """List the warehouse's tables, with row counts, and its views.

    An existing warehouse is not modified. A folder of Parquet tables is first registered with the two report views.
    """
    warehouse = open_warehouse(spark, source)
    if warehouse is not source:
        create_report_views(warehouse)
    return list_tables(warehouse)
