"""End-to-end CLI tests, from export files to reports."""

from __future__ import annotations

import csv
import uuid
from pathlib import Path

import pytest

from tallystar import Results
from tallystar.cli import RUNNABLE, main
from tallystar.schema import SALES_FEED
from tests.support import make_message, collect_rows, make_sale, write_parquet

# Synthetic exports; the last sales line is intentionally malformed.
EXPORTS = {
    "customers": "header\n1,11,K1,Ada,Lee,DE,,,1980-01-01,\n",
    "products": "header\n1,21,P1,Tent,,Camping,,,70,,\n2,22,P2,Lamp,,Camping,,,5,,\n",
    "sales": "header\nA,1,1,2024-05-05,,,100,1,100\nA,2,1,2024-05-05,,,9,1,9\nbroken\n",
}


@pytest.fixture
def namespace():
    return f"cli_{uuid.uuid4().hex}"


@pytest.fixture
def tallystar(spark, capsys, namespace):
    """Run a CLI command and return its exit code and combined stdout and stderr."""

    def run(*args):
        exit_code = main([*map(str, args), "--namespace", namespace])
        return exit_code, "".join(capsys.readouterr())

    return run


@pytest.fixture
def exports(tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / "exports" / name).mkdir(parents=True)
        (tmp_path / "exports" / name / "part.csv").write_text(text)
    return tmp_path / "exports"


def test_loads_exports_and_runs_analyses(spark, tallystar, exports, tmp_path):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    output_args = ("--output", tmp_path / "out")
    assert "false" in tallystar("validate", "--exports", exports)[1]
    assert (
        "report_products"
        in tallystar("rebuild", "--exports", exports, *warehouse_args)[1]
    )
    assert (
        tallystar(
            "run", "top_products", "--set", "n", 1, *warehouse_args, *output_args
        )[0]
        == 0
    )
    assert (
        tallystar(
            "run",
            "explore_warehouse",
            "--as-of",
            "2030-01-01",
            *warehouse_args,
            *output_args,
        )[0]
        == 0
    )
    results = Results(spark, tmp_path / "out")
    assert collect_rows(results.read("top_products")) == [("Tent", 100)]
    assert collect_rows(results.read("customer_age_range"), "oldest_age") == [(50,)]


def test_merge_and_stream_commands_ingest_feed(tallystar, tables, tmp_path):
    source_args = ("--tables", tables(sales=[make_sale(amount=1_000)]))
    batch_path = write_parquet(
        tmp_path / "inbox/1.parquet", SALES_FEED, [make_message(1, amount=234)]
    )
    merge_command = ("merge", "product_report", "--delivery", batch_path)
    stream_command = ("stream", "customer_segments", "--inbox", batch_path.parent)
    for command in (merge_command, stream_command):
        assert (
            "1234"
            in tallystar(*command, "--output", tmp_path / command[0], *source_args)[1]
        )


def test_published_views_are_queryable_by_later_commands(
    spark, tallystar, namespace, exports, tmp_path
):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    tallystar("rebuild", "--exports", exports, *warehouse_args)
    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    assert (
        "Ada Lee"
        in tallystar(
            "sql", f"SELECT * FROM {namespace}.report_customers", *warehouse_args
        )[1]
    )
    load_command = (
        "load",
        "fact_sales",
        "--export",
        exports / "sales",
        *warehouse_args,
    )
    assert "unchanged_rows" in tallystar(*load_command, "--dry-run")[1]
    assert tallystar("superseded", *warehouse_args) == (0, "")
    tallystar(*load_command)
    assert "fact_sales/000001-full" in tallystar("superseded", *warehouse_args)[1]


def test_repairs_exports_and_reloads_warehouse(
    tallystar, namespace, exports, tables, tmp_path
):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    source_args = ("--tables", tables(sales=[make_sale(amount=4_321)]))
    tallystar("rebuild", "--exports", exports, *warehouse_args)
    target_args = (
        "--output",
        tmp_path / "copy",
        "--set",
        "namespace",
        f"{namespace}_copy",
    )
    assert (
        "listed_rows"
        in tallystar("run", "repair_star", *warehouse_args, *target_args)[1]
    )
    assert (
        "A,1,1,2024-01-01,,,4321"
        in tallystar(
            "run", "export_warehouse", *source_args, "--output", tmp_path / "out"
        )[1]
    )
    assert (
        "4321"
        in tallystar(
            "reload", "--exports", tmp_path / "out", "--strict", *warehouse_args
        )[1]
    )
    assert (
        "4321"
        in tallystar(
            "sql", f"SELECT * FROM {namespace}.report_products", *warehouse_args
        )[1]
    )


def test_case_insensitive_reports_preserve_original_spelling(
    spark, tallystar, tables, tmp_path
):
    products = [
        {"product_key": 1, "category": "Tents"},
        {"product_key": 2, "category": "tents "},
    ]
    source_args = (
        "--tables",
        tables(products=products, sales=[make_sale(product=1), make_sale(product=2)]),
    )
    assert (
        tallystar(
            "run",
            "publish_reports",
            "--ignore-case",
            "--output",
            tmp_path,
            *source_args,
        )[0]
        == 0
    )
    assert collect_rows(
        Results(spark, tmp_path).read("category_share"), "category", "total_sales"
    ) == [("Tents", 2)]


def test_applies_ignore_case_and_rules_options(tallystar, tables):
    products = [
        {"product_key": 1, "category": "Tents", "cost": 7},
        {"product_key": 2, "category": "TENTS "},
    ]
    source_args = ("--tables", tables(products=products))
    assert (
        "|tents   |2 "
        in tallystar("run", "products_by_category", "--ignore-case", *source_args)[1]
    )
    assert (
        "5-10"
        in tallystar(
            "run",
            "product_cost_segments",
            "--rules",
            '{"cost_edges": [5, 10]}',
            *source_args,
        )[1]
    )


def test_date_range_bounds_are_inclusive(tallystar, tables):
    order_dates = ["2023-12-31", "2024-01-01", "2024-06-30", "2024-07-01", None]
    source_dir = tables(
        sales=[
            make_sale(on=order_date, amount=10**i)
            for i, order_date in enumerate(order_dates)
        ]
    )
    date_range_args = ("--since", "2024-01-01", "--until", "2024-06-30")
    assert (
        "|110 "
        in tallystar("run", "total_sales", *date_range_args, "--tables", source_dir)[1]
    )


def test_writes_result_as_csv(tallystar, tables, tmp_path):
    source_args = (
        "--tables",
        tables(customers=[{"customer_key": 1, "country": ' Isle "A", B '}]),
    )
    assert tallystar(
        "run", "customers_by_country", "--csv", tmp_path / "out", *source_args
    ) == (0, "")
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["country", "total_customers"],
        [' Isle "A", B ', "1"],
    ]


def test_lists_every_job_with_description(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert (
        "top_products [n=5]\n    The n product names with the highest revenue."
        in output
    )
    assert len(output.splitlines()) == 2 * len(RUNNABLE)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [name for name in RUNNABLE if f"[{name}]" not in job_docs] == []


def test_invalid_input_exits_with_error_message(
    tallystar, exports, empty_folder, tmp_path
):
    strict_load_command = (
        "load",
        "fact_sales",
        "--export",
        exports / "sales",
        "--warehouse",
        tmp_path / "new",
        "--strict",
    )
    error_cases = {
        strict_load_command: "part.csv: 1 x bad_field_count",
        ("run", "total_sales"): "needs --warehouse or --tables",
        (
            "run",
            "total_sales",
            "--warehouse",
            tmp_path / "nowhere",
        ): "Nothing has been loaded",
        (
            "run",
            "total_sales",
            "--tables",
            empty_folder,
            "--set",
            "n",
            3,
        ): "has no option n",
        (
            "run",
            "total_sales",
            "--tables",
            empty_folder,
            "--as-of",
            "2025-01-01",
        ): "has no option as_of",
        (
            "run",
            "top_products",
            "--tables",
            empty_folder,
            "--set",
            "n",
            "few",
        ): "takes a value like 5",
        (
            "run",
            "column_profile",
            "--tables",
            empty_folder,
            "--ignore-case",
        ): "cannot ignore case",
        ("run", "customer_history", "--warehouse", tmp_path): "needs --tables",
        ("run", "measures_analysis", "--tables", empty_folder): "needs --output",
        (
            "run",
            "total_sales",
            "--tables",
            empty_folder,
            "--year",
            2024,
        ): "has no option year",
    }
    for args, expected_message in error_cases.items():
        exit_code, output = tallystar(*args)
        assert exit_code == 1
        assert expected_message in output
