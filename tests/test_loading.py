"""Tests for loading export files into warehouse tables. All input lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import random
import re
import uuid
from datetime import date

import pytest

from tallystar import Results, Warehouse
from tallystar.plans.loading import (
    ExportFolders,
    ExportRefused,
    load_summary,
    load_table,
    rebuild_warehouse,
)
from tallystar.plans.publishing import exports_to_reports
from tallystar.plans.validation import preview_load, validate_export_files
from tallystar.schema import CUSTOMERS, PRODUCTS, SALES
from tallystar.session import temporary_settings
from tallystar.sources.catalog import NamespaceInUse
from tallystar.sources.exports import read_export
from tallystar.sources.star import read_table
from tallystar.streaming.exports import SalesFileLoader
from tests.support import assert_same_rows, get_executed_plan, collect_rows

VALID_FIELDS = {
    "order_number": "A1",
    "product_key": "1",
    "customer_key": "1",
    "order_date": "2024-02-29",
    "shipping_date": "",
    "due_date": "",
    "sales_amount": "10",
    "quantity": "1",
    "price": "10",
}


def make_line(**overrides):
    return ",".join((VALID_FIELDS | overrides).values())


def write_export(folder, lines, name="part.csv", end="\n"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(
        "".join(text + end for text in ["header", *lines]).encode()
    )
    return folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, tmp_path / "the shop's warehouse", f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def exports(tmp_path):
    write_export(
        tmp_path / "exports/customers",
        ["1,11,K1,Ada,Lee,DE,,,1980-01-01,", "2,12,K2,Bo,Jr, Ng,DE,,,,"],
    )
    write_export(tmp_path / "exports/products", ["1,21,P1,Tent,,Camping,,,70,,"])
    sales = [
        make_line(),
        make_line(order_number="A2", customer_key="2"),
        "",
        make_line(quantity="256"),
    ]
    write_export(tmp_path / "exports/sales", sales)
    return ExportFolders.below(tmp_path / "exports")


EXPECTED_REJECTION_REASONS = {
    ",,,,,,,,": None,
    make_line(order_number=' "A" '): None,
    make_line(order_number="\U0001f332" * 50): None,
    make_line(order_number="A\rB"): None,
    make_line(
        product_key="-9223372036854775808", sales_amount="2147483647", quantity="255"
    ): None,
    make_line(price="000000000000000000000007", quantity="-0"): None,
    make_line(
        order_date="0001-01-01", shipping_date="1582-10-10", due_date="9999-12-31"
    ): None,
    "": "bad_field_count",
    " ": "bad_field_count",
    make_line() + ",": "bad_field_count",
    make_line().replace(",", ";"): "bad_field_count",
    make_line(order_number='"A,B"'): "bad_field_count",
    ",".join(VALID_FIELDS): "bad_integer",
    **{
        make_line(price=text): "bad_integer"
        for text in ["+7", " 7", "7 ", "7.0", "1e3", "-", "٧", "7 ", "7L"]
    },
    make_line(sales_amount="2147483648"): "bad_integer",
    make_line(product_key="9223372036854775808"): "bad_integer",
    make_line(quantity="256"): "bad_integer",
    make_line(quantity="-1"): "bad_integer",
    make_line(order_number="x" * 51, order_date="never", price="free"): "bad_integer",
    **{
        make_line(due_date=text): "bad_date"
        for text in [
            "2023-02-29",
            "2024-1-5",
            "2024-13-01",
            "0000-01-01",
            "2024-01-01 ",
            "2024-01-01T00",
            "2024",
        ]
    },
    make_line(order_number="x" * 51, order_date="never"): "bad_date",
    make_line(order_number="x" * 50 + " "): "too_long",
}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_each_line_is_loaded_or_rejected_with_first_validation_error(
    warehouse, tmp_path, end
):
    loaded_df = load_table(
        warehouse,
        SALES,
        write_export(tmp_path / "in", EXPECTED_REJECTION_REASONS, end=end),
    )
    rejected = dict(collect_rows(warehouse.rejected_lines(SALES), "line", "reason"))
    assert rejected == {
        text: reason for text, reason in EXPECTED_REJECTION_REASONS.items() if reason
    }
    assert loaded_df.count() == len(EXPECTED_REJECTION_REASONS) - len(rejected)


def parsed_by_hand(text):
    """Parse a sales line in plain Python as a reference result. Return None if the line is invalid."""
    value_bits = {"bigint": 63, "int": 31}

    def parse_field(field, text):
        type_name = field.type.simpleString()
        if type_name == "string" and len(text) <= 50:
            return text
        if type_name == "date" and date.fromisoformat(text).isoformat() == text:
            return date.fromisoformat(text)
        if "int" in type_name and text.isascii() and text.removeprefix("-").isdigit():
            low, high = field.bounds or (
                -(2 ** value_bits[type_name]),
                2 ** value_bits[type_name] - 1,
            )
            if low <= int(text) <= high:
                return int(text)
        raise ValueError(text)

    try:
        fields = zip(SALES.fields, text.split(","), strict=True)
        return tuple(
            parse_field(field, raw_value) if raw_value else None
            for field, raw_value in fields
        )
    except ValueError:
        return None


def test_fuzzed_lines_match_reference_parser(warehouse, tmp_path):
    rng = random.Random(4)
    boundary_line = make_line(
        order_number="x" * 50,
        product_key="922337203685477580",
        sales_amount="214748364",
        quantity="25",
    )
    insertions = ["", *"0123789,-+. \t\x00\x85\u2028\ufeff٣x"]

    def mutate(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(insertions)
            + text[position + rng.randrange(2) :]
        )

    lines = [
        mutate(mutate(rng.choice([make_line(), boundary_line]))) for _ in range(3_000)
    ]
    expected = list(filter(None, map(parsed_by_hand, lines)))
    assert 200 < len(expected) < 2_800
    assert_same_rows(
        collect_rows(
            load_table(warehouse, SALES, write_export(tmp_path / "in", lines))
        ),
        expected,
    )


def test_text_is_preserved_and_only_empty_fields_are_null(warehouse, tmp_path):
    export = write_export(
        tmp_path / "in", [make_line(order_number=' "A" ', price="-07"), ",,,,,,,,"]
    )
    loaded_df = load_table(warehouse, SALES, export)
    assert_same_rows(
        collect_rows(loaded_df),
        [(' "A" ', 1, 1, date(2024, 2, 29), None, None, 10, 1, -7), (None,) * 9],
    )


def test_rejected_line_includes_file_and_column(warehouse, tmp_path):
    load_table(
        warehouse,
        SALES,
        write_export(
            tmp_path / "in", [make_line(quantity="many")], name="märz 100%+.csv"
        ),
    )
    expected = ("märz 100%+.csv", "bad_integer", "quantity", make_line(quantity="many"))
    assert collect_rows(warehouse.rejected_lines(SALES)) == [expected]


@pytest.mark.parametrize("split_bytes", [300, 1_000_000])
@pytest.mark.parametrize("streamed", [False, True])
def test_skips_only_first_line_of_each_file(
    spark, tmp_path, monkeypatch, split_bytes, streamed
):
    """The first line is skipped regardless of its content, file splits or settings that pack files into one task."""
    input_dir = tmp_path / "inbox"
    (input_dir / "older").mkdir(parents=True)
    (input_dir / "no_header.csv").write_text(f"{make_line()}\n" * 100)
    (input_dir / "blank_header.csv").write_text(f"\n{make_line()}")
    (input_dir / "marked.csv").write_text(f"\ufeffHEADER\n{make_line()}\n")
    (input_dir / "only_header.csv").write_text(make_line())
    (input_dir / "older/packed.csv.gz").write_bytes(
        gzip.compress(f"{make_line()}\n".encode() * 3)
    )
    monkeypatch.setattr("tallystar.sources.lines.MAX_SPLIT_BYTES", split_bytes)
    single_partition_settings = {
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionNum": "1",
    }
    with temporary_settings(spark, single_partition_settings):
        if streamed:
            job = SalesFileLoader(spark, tmp_path / "job")
            lines_df = job.catch_up(job.watch(input_dir)).unionByName(
                job.rejected_lines(), allowMissingColumns=True
            )
        else:
            lines_df = read_export(spark, input_dir, SALES).where("outcome != 'header'")
        counts = collect_rows(lines_df.groupBy("file_name").count())
    assert dict(counts) == {
        "no_header.csv": 99,
        "blank_header.csv": 1,
        "marked.csv": 1,
        "packed.csv.gz": 2,
    }


def test_filtered_read_splits_lines_once_without_python_udfs_or_shuffle(spark, exports):
    plan = get_executed_plan(
        read_export(spark, exports.sales, SALES).where("outcome = 'valid'")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count(" split(") == 1


def test_export_and_load_round_trip(spark, warehouse, sample_tables, tmp_path):
    original = collect_rows(read_table(spark, sample_tables, SALES))
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in original
    ]
    assert_same_rows(
        collect_rows(
            load_table(warehouse, SALES, write_export(tmp_path / "in", lines))
        ),
        original,
    )


def test_refresh_overwrites_rows_and_preserves_schema(
    spark, warehouse, odd_folder, tmp_path
):
    warehouse.replace_rows(SALES, read_table(spark, odd_folder, SALES))
    export = write_export(tmp_path / "in", [make_line(), make_line()])
    for _ in ("refresh", "repeat"):
        assert load_table(warehouse, SALES, export).count() == 2
    assert warehouse.namespace.declared_types(SALES)["order_number"] == "varchar(50)"
    assert (
        load_table(warehouse, SALES, write_export(tmp_path / "none", [])).count() == 0
    )


def test_refresh_preserves_external_table_files(spark, warehouse, odd_folder, tmp_path):
    warehouse.adopt(odd_folder)
    original_count = warehouse.sales.count()
    load_table(warehouse, SALES, write_export(tmp_path / "in", [make_line()]))
    assert read_table(spark, odd_folder, SALES).count() == original_count


def test_strict_load_rejects_invalid_files_without_modifying_table(
    warehouse, exports, tmp_path
):
    load_table(
        warehouse, SALES, write_export(tmp_path / "clean", [make_line()]), strict=True
    )
    with pytest.raises(ExportRefused, match="part.csv: 1 x bad_field_count"):
        load_table(warehouse, SALES, exports.sales, strict=True)
    with pytest.raises(ExportRefused):
        rebuild_warehouse(warehouse, exports, strict=True)
    assert warehouse.sales.count() == 1


def test_skipped_hidden_files_are_reported(spark, warehouse, exports, tmp_path, caplog):
    folder = tmp_path / "exports/products"
    (folder / "_SUCCESS").touch()
    assert load_table(warehouse, PRODUCTS, folder, strict=True).count() == 1
    write_export(folder / "late", ["2,22,P2,Lamp,,,,,5,,"], name="_b.csv")
    with pytest.raises(ExportRefused, match="late/_b.csv"):
        load_table(warehouse, PRODUCTS, folder, strict=True)
    load_table(warehouse, PRODUCTS, folder)
    assert "late/_b.csv" in caplog.text
    validation_df = validate_export_files(spark, exports).where("source = 'products'")
    assert dict(collect_rows(validation_df, "file_name", "accepted")) == {
        "part.csv": True,
        "late/_b.csv": False,
    }


def test_strict_load_rejects_empty_folder_but_accepts_header_only_file(
    warehouse, tmp_path
):
    load_table(warehouse, SALES, write_export(tmp_path / "clean", [make_line()]))
    (tmp_path / "nothing").mkdir()
    with pytest.raises(ExportRefused, match="no export files"):
        load_table(warehouse, SALES, tmp_path / "nothing", strict=True)
    assert warehouse.sales.count() == 1
    assert (
        load_table(
            warehouse, SALES, write_export(tmp_path / "header", []), strict=True
        ).count()
        == 0
    )


def test_current_table_version_is_not_listed_as_superseded(
    warehouse, exports, tmp_path
):
    valid_export = write_export(tmp_path / "clean", [make_line()])
    for _ in ("first load", "second load"):
        load_table(warehouse, SALES, valid_export)
    with pytest.raises(ExportRefused):
        load_table(warehouse, SALES, exports.sales, strict=True)
    assert warehouse.superseded() == [
        f"{warehouse.location}/fact_sales/000001-full-load"
    ]


def test_preview_counts_duplicates_without_modifying_table(warehouse, tmp_path):
    null_line = ",,,,,,,,"
    load_table(
        warehouse,
        SALES,
        write_export(
            tmp_path / "old",
            [make_line(), make_line(), make_line(), make_line(price="1"), null_line],
        ),
    )
    export = write_export(
        tmp_path / "new", [make_line(), make_line(price="2"), null_line, null_line, ""]
    )
    assert collect_rows(preview_load(warehouse, SALES, export)) == [
        ("fact_sales", 2, 2, 3, 1)
    ]
    assert len(warehouse.storage(SALES).versions()) == 1


def test_validation_reports_results_per_file(spark, exports, tmp_path):
    write_export(tmp_path / "exports/sales", [], name="empty.csv")
    assert_same_rows(
        collect_rows(validate_export_files(spark, exports, tmp_path / "out")),
        [
            ("customers", "part.csv", 2, 1, 0, 0, 0, 1, False),
            ("products", "part.csv", 1, 0, 0, 0, 0, 1, True),
            ("sales", "part.csv", 4, 1, 1, 0, 0, 2, False),
            ("sales", "empty.csv", 0, 0, 0, 0, 0, 0, True),
        ],
    )
    assert Results(spark, tmp_path / "out").read("rejected_lines").count() == 3


def test_rebuild_recreates_namespace(spark, warehouse, exports):
    rebuild_warehouse(warehouse, exports)
    spark.sql(
        f"CREATE VIEW {warehouse.namespace.qualified('leftover')} AS SELECT 1 AS one"
    )
    rebuild_warehouse(warehouse, exports)
    assert warehouse.namespace.object_names() == [
        "dim_customers",
        "dim_products",
        "fact_sales",
    ]
    summary = collect_rows(load_summary(warehouse))
    assert len(summary) == 30
    assert {
        ("fact_sales", "customer_key", 2, 2, 0, 2),
        ("fact_sales", "due_date", 2, 2, 2, 0),
    } < set(summary)


def test_rebuild_does_not_delete_unrelated_table_files(spark, warehouse, exports):
    rebuild_warehouse(warehouse, exports)
    spark.range(3).write.saveAsTable(warehouse.namespace.qualified("budget"))
    with pytest.raises(NamespaceInUse, match="budget"):
        rebuild_warehouse(warehouse, exports)
    assert warehouse.namespace.read("budget").count() == 3
    assert warehouse.sales.count() == 2
    assert len(warehouse.storage(SALES).versions()) == 1


def test_rebuild_can_drop_managed_tables_and_preserve_their_files(
    spark, warehouse, exports
):
    rebuild_warehouse(warehouse, exports)
    spark.range(3).write.saveAsTable(warehouse.namespace.qualified("budget"))
    rebuild_warehouse(warehouse, exports, drop_managed=True)
    assert warehouse.namespace.object_names() == [
        "dim_customers",
        "dim_products",
        "fact_sales",
    ]
    assert spark.read.parquet(f"{warehouse.location}/_dropped/*/budget").count() == 3


def test_rebuild_does_not_delete_non_empty_namespace_directory(
    spark, warehouse, exports, tmp_path
):
    namespace_dir = write_export(tmp_path / "my files 100%", [make_line()])
    spark.sql(f"CREATE NAMESPACE {warehouse.namespace.name} LOCATION '{namespace_dir}'")
    with pytest.raises(NamespaceInUse, match="part.csv"):
        rebuild_warehouse(warehouse, exports, drop_managed=True)
    assert (namespace_dir / "part.csv").exists()
    assert warehouse.storage(SALES).versions() == []


def test_failed_run_publishes_nothing_and_can_resume(
    spark, warehouse, exports, tmp_path
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        exports_to_reports(
            warehouse,
            ExportFolders(exports.customers, exports.products, tmp_path / "missing"),
        )
    assert not spark.catalog.databaseExists(warehouse.namespace.name)
    assert warehouse.contents() == {}

    totals_df = exports_to_reports(warehouse, exports, date(2025, 1, 1))
    assert_same_rows(
        collect_rows(totals_df.drop("last_order_date")),
        [
            ("report_customers", "New", 2, 2, 20, 2),
            ("report_products", "Low-Performer", 1, 2, 20, 2),
        ],
    )
    assert len(warehouse.storage(CUSTOMERS).versions()) == 1


def test_resumed_run_detects_new_files(warehouse, exports, tmp_path):
    exports_to_reports(warehouse, exports)
    write_export(tmp_path / "exports/sales", [make_line()], name="more.csv")
    exports_to_reports(warehouse, exports)
    assert warehouse.sales.count() == 3
    assert len(warehouse.storage(PRODUCTS).versions()) == 1


def test_open_restores_tables_and_ignores_truncated_manifest(
    spark, warehouse, exports, tmp_path
):
    rebuild_warehouse(warehouse, exports)
    warehouse.namespace.drop()
    (tmp_path / "the shop's warehouse/_contents/000000009.json").write_text(
        '{"half written'
    )
    assert (
        Warehouse.open(
            spark, warehouse.location, warehouse.namespace.name
        ).sales.count()
        == 2
    )


def test_rejects_sql_injection_in_namespace(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, tmp_path, "gold` CASCADE --")
