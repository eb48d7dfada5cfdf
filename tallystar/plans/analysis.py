"""Scheduled analysis jobs. Each writes its results to an output folder and returns a short summary.

Read a result with ``Results(spark, output).read(name)``. Without an output folder, results are written to scratch
space. The warehouse is never modified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.analyses.exploration import contents, structure
from tallystar.analyses.measures import breakdowns, headline, rankings
from tallystar.analyses.reports import drilldown, segments
from tallystar.analyses.trends import comparisons, cumulative, series
from tallystar.functions.arithmetic import sum_columns
from tallystar.operators.stacking import combine_single_rows, union_by_name
from tallystar.schema import CUSTOMERS
from tallystar.sources import files
from tallystar.sources.results import Results
from tallystar.sources.scratch import materialize_all, release
from tallystar.sources.star import Source, Star, open_star
from tallystar.sources.warehouse import WarehouseSource, open_warehouse

Analysis = Callable[[SparkSession, Source], DataFrame]

# The breakdowns and rankings of the measures job, grouped by the fact grain they require.
_FULL_TABLE_ANALYSES = (
    rankings.fewest_order_customers,
    breakdowns.customers_by_country,
    breakdowns.customers_by_gender,
    breakdowns.products_by_category,
    breakdowns.average_cost_by_category,
)
_PRODUCT_AGGREGATE_ANALYSES = (
    breakdowns.revenue_by_category,
    rankings.top_products,
    rankings.ranked_products,
    rankings.bottom_products,
)
_CUSTOMER_AGGREGATE_ANALYSES = (
    breakdowns.revenue_by_customer,
    breakdowns.items_by_country,
    rankings.top_customers,
)


def _run_analyses(
    spark: SparkSession, source: Source, analyses: Iterable[Analysis]
) -> dict[str, DataFrame]:
    return {analysis.__name__: analysis(spark, source) for analysis in analyses}


def explore_warehouse(
    spark: SparkSession,
    source: WarehouseSource,
    output: files.PathLike | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write a profile of the warehouse's structure, dimension values and ranges, and return a one-row summary.

    Ages are calculated on ``as_of``, which defaults to today.
    """
    warehouse = open_warehouse(spark, source)
    results = Results(spark, output)
    content_analyses = [
        contents.distinct_countries,
        contents.product_hierarchy,
        contents.order_date_range,
    ]
    results.write(
        {
            "table_profile": structure.list_tables(warehouse),
            "customer_columns": structure.column_profile(spark, warehouse, [CUSTOMERS]),
            "customer_age_range": contents.customer_age_range(spark, warehouse, as_of),
            **_run_analyses(spark, warehouse, content_analyses),
        }
    )
    return combine_single_rows(
        results.read("distinct_countries").agg(F.count("*").alias("countries")),
        results.read("product_hierarchy").agg(F.count("*").alias("product_paths")),
        results.read("order_date_range"),
        results.read("customer_age_range"),
    )


def measures_analysis(
    spark: SparkSession, source: Source, output: files.PathLike | None = None
) -> DataFrame:
    """Write the KPI table, breakdowns, rankings and monthly trends, and return the headline measures.

    Twelve of the results only aggregate the facts overall or by product, customer or month. They are computed from
    four materialized aggregates, so they need four scans of the fact table instead of twelve.
    """
    star = open_star(spark, source)
    overall, by_product, by_customer, by_month = aggregates = materialize_all(
        headline.compute_sales_metrics(star.sales),
        star.sales.groupBy("product_key").agg(*sum_columns("sales_amount")),
        star.sales.groupBy("customer_key").agg(
            *sum_columns("sales_amount", "quantity")
        ),
        series.monthly_totals(star.sales),
    )
    results = Results(spark, output)
    results.write(
        {
            **_run_analyses(spark, star, _FULL_TABLE_ANALYSES),
            **_run_analyses(
                spark,
                Star(by_product, star.customers, star.products),
                _PRODUCT_AGGREGATE_ANALYSES,
            ),
            **_run_analyses(
                spark,
                Star(by_customer, star.customers, star.products),
                _CUSTOMER_AGGREGATE_ANALYSES,
            ),
            "headline_measures": headline.headline_measures(spark, star, overall),
            "kpi_summary": headline.kpi_summary(spark, star, overall),
            "sales_by_year_month": series.format_by_year_and_month(by_month),
            "sales_by_month": by_month.orderBy("order_date"),
            "sales_by_month_label": series.format_by_month_label(by_month),
        }
    )
    release(*aggregates)
    return results.read("headline_measures")


def performance_analysis(
    spark: SparkSession, source: Source, output: files.PathLike | None = None
) -> DataFrame:
    """Write cumulative sales, yearly product performance and both segmentations, and return control totals.

    The control totals are computed from the written output: the row count and the sum of the main measure
    for each result and label.
    """
    control_specs = {
        cumulative.cumulative_sales: (
            F.date_format("order_date", "yyyy"),
            "total_sales",
        ),
        comparisons.product_year_over_year: (F.col("py_change"), "current_sales"),
        segments.product_cost_segments: (F.col("cost_range"), "total_products"),
        segments.customer_segments: (F.col("customer_segment"), "total_customers"),
    }
    results = Results(spark, output)
    results.write(_run_analyses(spark, source, control_specs))
    stored_results = [
        results.read(analysis.__name__).select(
            F.lit(analysis.__name__).alias("result_name"),
            label.alias("label"),
            F.col(measure).alias("measure"),
        )
        for analysis, (label, measure) in control_specs.items()
    ]
    return (
        union_by_name(stored_results)
        .groupBy("result_name", "label")
        .agg(F.count("*").alias("result_rows"), F.sum("measure").alias("control_total"))
    )


def sales_cube(
    spark: SparkSession, source: Source, output: files.PathLike | None = None
) -> DataFrame:
    """Write the dashboard cube over year, country and category as ``sales_cube``, and return it."""
    return Results(spark, output).store(
        "sales_cube", drilldown.cube_of_sales(spark, source)
    )
