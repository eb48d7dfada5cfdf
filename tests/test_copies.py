"""Tests for warehouse repair, denormalization, export and reload. All test data is synthetic."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tallystar import Results, Star, Warehouse, analyses, open_star
from tallystar.plans import repair
from tallystar.plans.exporting import export_warehouse
from tallystar.plans.loading import (
    ExportFolders,
    ExportRefused,
    rebuild_warehouse,
    reload_warehouse,
)
from tallystar.plans.mart import build_sales_mart
from tallystar.plans.publishing import create_report_views
from tallystar.plans.validation import validate_export_files
from tallystar.schema import CUSTOMERS, SALES, STAR_TABLES
from tallystar.sources.catalog import CatalogNamespace
from tallystar.sources.outbox import Outbox, UnusableOutbox
from tallystar.sources.set_aside import RowCountMismatchError, check_accounted
from tallystar.sources.warehouse import open_warehouse
from tests.support import (
    assert_same_rows,
    parse_date,
    get_executed_plan,
    collect_rows,
    make_sale,
)


@pytest.fixture
def copy(spark, tmp_path):
    return Warehouse(spark, tmp_path / "the `shop's` copy", f"copy_{uuid.uuid4().hex}")


def lose_a_row(table, given, kept, set_aside):
    check_accounted(table, given, kept - 1, set_aside)


class TestRepair:
    def test_reconciles_report_totals_and_is_idempotent(self, spark, odd_folder, copy):
        source = open_warehouse(spark, odd_folder)
        second_copy = Warehouse.temporary(spark)
        repair.write_repaired(source, copy)
        reports = (
            analyses.total_sales,
            analyses.customer_report,
            analyses.product_report,
            analyses.category_share,
        )
        assert (
            len(
                {
                    report(spark, copy).agg(F.sum("total_sales")).first()
                    for report in reports
                }
            )
            == 1
        )

        repair.write_repaired(copy, second_copy)
        for table in STAR_TABLES:
            assert_same_rows(
                collect_rows(second_copy.table(table)), collect_rows(copy.table(table))
            )
            written_df = copy.table(table).union(
                repair.set_aside_rows(copy, table).drop("reason")
            )
            assert source.table(table).exceptAll(written_df).isEmpty()

    def test_keeps_latest_record_and_quarantines_rejects_with_reason(
        self, spark, tables, copy, as_on_a_cluster
    ):
        records = [
            (1, "FR", "2020-01-01"),
            (1, "DE", "2021-01-01"),
            (1, "DE", "2021-01-01"),
            (1, "UK", None),
        ]
        customers = [
            {
                "customer_key": key,
                "country": country,
                "create_date": parse_date(created),
            }
            for key, country, created in records
        ]
        sales = [
            make_sale(customer=7),
            make_sale(customer=8, on=None),
            make_sale(customer=9, product=None),
        ]
        repair.write_repaired(
            open_warehouse(spark, tables(customers=[*customers, {}], sales=sales)), copy
        )
        assert sorted(collect_rows(copy.customers, "customer_key", "country")) == [
            (1, "DE"),
            (7, None),
        ]
        expected = [
            ("FR", "repeated_key"),
            ("DE", "repeated_key"),
            ("UK", "repeated_key"),
            (None, "no_customer_key"),
        ]
        assert_same_rows(
            collect_rows(repair.set_aside_rows(copy, CUSTOMERS), "country", "reason"),
            expected,
        )
        expected = [(8, "no_order_date"), (9, "no_product_key")]
        assert_same_rows(
            collect_rows(repair.set_aside_rows(copy, SALES), "customer_key", "reason"),
            expected,
        )

    def test_failed_run_preserves_target_and_retry_overwrites_it(
        self, spark, tables, copy, monkeypatch
    ):
        old_source, new_source = (
            open_warehouse(spark, tables(sales=[make_sale(amount=amount)]))
            for amount in (1, 2)
        )
        repair.write_repaired(old_source, copy)
        with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
            patch.setattr(repair, "check_accounted", lose_a_row)
            repair.write_repaired(new_source, copy)
        assert collect_rows(copy.sales, "sales_amount") == [(1,)]
        repair.write_repaired(new_source, copy)
        assert collect_rows(copy.sales, "sales_amount") == [(2,)]

    def test_raises_when_target_is_source(self, spark, copy):
        with pytest.raises(repair.TargetIsSource):
            repair.repair_star(spark, copy, copy.location)


def test_mart_rebuild_overwrites_data_and_supports_partition_pruning(
    spark, tables, tmp_path
):
    build_sales_mart(spark, tables(sales=[make_sale(on="2020-05-05")]), tmp_path)
    build_sales_mart(
        spark, tables(sales=[make_sale(on="2024-02-29"), make_sale(on=None)]), tmp_path
    )
    mart_df = Results(spark, tmp_path).read("sales_mart")
    assert_same_rows(
        collect_rows(mart_df, "order_month", "has_product"),
        [(parse_date("2024-02-01"), False), (None, False)],
    )
    assert "PartitionFilters: [isnotnull(order_month" in get_executed_plan(
        mart_df.filter("order_month = DATE '2024-02-01'")
    )


class TestExport:
    def test_round_trips_valid_rows_and_quarantines_invalid_rows(
        self, spark, tables, copy, tmp_path
    ):
        valid_names = [' "A" \\ ', "\0;\t", "\U0001f332" * 50, "", None]
        invalid_names = ["a,b", "a\rb", "a\n", "x" * 51]
        customers = [{"last_name": name} for name in valid_names + invalid_names]
        star = open_star(
            spark,
            tables(
                customers=customers,
                sales=[make_sale(on="0001-01-01"), make_sale(quantity=256), {}],
            ),
        )
        invalid_date_df = star.sales.filter("quantity = 1").withColumn(
            "due_date", F.expr("make_date(10000, 1, 1)")
        )
        exports = ExportFolders.below(tmp_path / "exports")
        export_warehouse(
            spark,
            Star(
                star.sales.union(invalid_date_df),
                star.customers.repartition(3),
                star.products,
            ),
            exports,
        )

        rebuild_warehouse(copy, exports, strict=True)
        assert_same_rows(
            collect_rows(copy.customers, "last_name"),
            [(name or None,) for name in valid_names],
        )
        assert_same_rows(
            collect_rows(copy.sales),
            collect_rows(star.sales.filter("quantity IS DISTINCT FROM 256")),
        )
        quarantined_df = Outbox(spark, exports.customers, CUSTOMERS).set_aside_rows()
        reasons = ["last_name_has_separator"] * 3 + ["last_name_too_long"]
        assert_same_rows(
            collect_rows(quarantined_df, "last_name", "reason"),
            zip(invalid_names, reasons),
        )
        quarantined_df = Outbox(spark, exports.sales, SALES).set_aside_rows()
        assert sorted(collect_rows(quarantined_df, "reason")) == [
            ("due_date_out_of_range",),
            ("quantity_out_of_range",),
        ]
        for name, table, _ in exports:
            headers = {
                part_file.read_text().split("\n")[0]
                for part_file in (tmp_path / "exports" / name).rglob("*.txt")
            }
            assert headers == {",".join(table.columns)}

    def test_loads_only_latest_successful_export(
        self, spark, tables, copy, tmp_path, monkeypatch
    ):
        exports = ExportFolders.below(tmp_path / "exports")
        for amount in (1, 2):
            export_warehouse(spark, tables(sales=[make_sale(amount=amount)]), exports)
        monkeypatch.setattr("tallystar.sources.outbox.check_accounted", lose_a_row)
        with pytest.raises(RowCountMismatchError):
            export_warehouse(spark, tables(sales=[make_sale(amount=3)]), exports)
        rebuild_warehouse(copy, exports, strict=True)
        assert collect_rows(copy.sales, "sales_amount") == [(2,)]
        assert collect_rows(
            validate_export_files(spark, exports).agg(F.sum("data_lines"))
        ) == [(1,)]

    def test_raises_without_writing_when_target_has_unrelated_files(
        self, spark, empty_folder, tmp_path
    ):
        (tmp_path / "sales").mkdir()
        (tmp_path / "sales/theirs.csv").write_text("header\n")
        with pytest.raises(UnusableOutbox, match="theirs.csv"):
            export_warehouse(spark, empty_folder, tmp_path)
        assert [path.name for path in tmp_path.rglob("*")] == ["sales", "theirs.csv"]


class TestReload:
    @pytest.fixture
    def in_use(self, tables, copy):
        copy.adopt(tables(sales=[make_sale(amount=1)]))
        create_report_views(copy)
        return copy

    @pytest.fixture
    def exports(self, tmp_path):
        for name, lines in {
            "customers": "",
            "products": "",
            "sales": "A,1,1,2024-05-05,,,42,1,42\nbroken\n",
        }.items():
            (tmp_path / name).mkdir()
            (tmp_path / name / "part.csv").write_text(f"header\n{lines}")
        return ExportFolders.below(tmp_path)

    def reported(self, session, warehouse):
        views = [
            warehouse.namespace.qualified(name)
            for name in ("report_customers", "report_products")
        ]
        return [
            session.table(view).agg(F.sum("total_sales")).first()[0] for view in views
        ]

    def test_is_atomic_across_tables(self, spark, in_use, exports):
        reader_session = spark.newSession()
        original_contents = in_use.contents()
        original_types = in_use.namespace.declared_types(SALES)
        with pytest.raises(ExportRefused):
            reload_warehouse(in_use, exports, strict=True)
        assert in_use.contents() == original_contents and self.reported(
            reader_session, in_use
        ) == [1, 1]
        for _ in range(2):
            reload_warehouse(in_use, exports)
            assert self.reported(reader_session, in_use) == [42, 42]
        assert in_use.namespace.declared_types(SALES) == original_types
        assert collect_rows(in_use.rejected_lines(SALES), "file_name", "reason") == [
            ("part.csv", "bad_field_count")
        ]

    def test_open_recovers_reload_interrupted_before_view_update(
        self, spark, in_use, exports, monkeypatch
    ):
        def raise_interrupted(*_):
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(CatalogNamespace, "define_view", raise_interrupted)
            reload_warehouse(in_use, exports)
        assert self.reported(spark, in_use) == [1, 1]
        assert self.reported(
            spark, Warehouse.open(spark, in_use.location, in_use.namespace.name)
        ) == [42, 42]
