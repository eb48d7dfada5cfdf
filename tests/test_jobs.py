"""Tests for the scheduled analysis and reporting jobs."""

from __future__ import annotations

import pytest

from tallystar import CatalogStar, Results, Warehouse, analyses
from tallystar.period_close import CLOSING_DATE
from tallystar.plans import analysis, publishing
from tallystar.schema import SALES
from tests.specs import load_sql_specs
from tests.support import assert_matches_sql, make_df, collect_rows, make_sale

SPECS = load_sql_specs()


@pytest.fixture
def warehouse(spark, odd_folder):
    temp_warehouse = Warehouse.temporary(spark)
    temp_warehouse.adopt(odd_folder)
    return temp_warehouse


def test_exploration_writes_metadata_distinct_values_and_ranges(
    spark, odd_folder, warehouse, tmp_path
):
    original_contents = warehouse.contents()
    analysis.explore_warehouse(spark, warehouse, tmp_path, CLOSING_DATE)
    results = Results(spark, tmp_path)
    for name in (
        "distinct_countries",
        "product_hierarchy",
        "order_date_range",
        "customer_age_range",
    ):
        assert_matches_sql(results.read(name), odd_folder, SPECS[name])
    assert results.read("table_profile").count() == 3
    assert results.read("customer_columns").count() == 10
    assert warehouse.contents() == original_contents


def test_views_reflect_reloaded_data(spark, warehouse):
    publishing.publish_reports(spark, warehouse).collect()
    warehouse.replace_rows(
        SALES, make_df(spark, SALES, [make_sale(product=777, amount=42)])
    )
    assert collect_rows(
        warehouse.namespace.read("report_products"), "product_key", "total_sales"
    ) == [(None, 42)]


def test_views_reflect_reloaded_data_in_existing_reader_session(spark, warehouse):
    publishing.publish_reports(spark, warehouse)
    reader_session = spark.newSession()

    def query_sales_totals():
        views = [
            warehouse.namespace.qualified(view)
            for view in ("report_customers", "report_products")
        ]
        return [
            reader_session.sql(f"SELECT sum(total_sales) FROM {view}").first()[0]
            for view in views
        ]

    assert 42 not in query_sales_totals()
    warehouse.replace_rows(
        SALES, make_df(spark, SALES, [make_sale(product=777, customer=777, amount=42)])
    )
    assert query_sales_totals() == [42, 42]


def test_case_insensitive_reports_group_variants_and_reflect_reloaded_data(
    spark, tables, tmp_path
):
    names = [
        ("Éva", "Lee"),
        ("éVA", "LEE "),
        ("Éva Lee", None),
        (" Éva", "Lee"),
        ("Eva", "Lee"),
    ]
    customers = [
        {"customer_key": 1, "first_name": first, "last_name": last}
        for first, last in names
    ]
    warehouse = Warehouse.temporary(spark)
    warehouse.adopt(
        tables(
            customers=customers,
            sales=[make_sale(order=order) for order in ("A", "a ", " A")],
        )
    )
    publishing.reports_ignoring_case(spark, warehouse, tmp_path)

    def read_customer_report():
        report_df = warehouse.namespace.read("report_customers")
        return sorted(
            collect_rows(report_df, "customer_name", "total_orders", "total_sales")
        )

    assert read_customer_report() == [
        (" Éva Lee", 2, 3),
        ("Eva Lee", 2, 3),
        ("Éva Lee", 2, 9),
    ]
    warehouse.replace_rows(
        SALES,
        make_df(
            spark,
            SALES,
            [make_sale(order="B", amount=5), make_sale(order="b", amount=5)],
        ),
    )
    assert read_customer_report()[-1] == ("Éva Lee", 1, 30)


def test_table_profile_lists_catalog_tables_and_views(spark, warehouse):
    spark.range(1).createOrReplaceTempView("another_jobs_view")
    spark.sql(
        f"CREATE VIEW {warehouse.namespace.qualified('Extra')} AS SELECT 1 AS one"
    )
    table_types = dict(
        collect_rows(
            publishing.table_profile(spark, warehouse), "table_name", "table_type"
        )
    )
    base_tables = dict.fromkeys(
        ["dim_customers", "dim_products", "fact_sales"], "BASE TABLE"
    )
    assert table_types == base_tables | {"extra": "VIEW"}


def test_reads_star_schema_from_catalog_namespace(spark, odd_folder, warehouse):
    star = CatalogStar(spark, f"spark_catalog.{warehouse.namespace.name}")
    assert_matches_sql(
        analyses.kpi_summary(spark, star), odd_folder, SPECS["kpi_summary"]
    )
