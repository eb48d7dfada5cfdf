"""Command-line interface with one subcommand per job type. Run ``python -m tallystar --help`` for the list."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallystar import analyses, models
from tallystar.functions.segments import SegmentRules
from tallystar.incremental import history
from tallystar.incremental.customers import CurrentCustomers
from tallystar.incremental.products import RunningProductReport
from tallystar.incremental.sales import GrowingSales
from tallystar.plans import (
    analysis,
    exporting,
    loading,
    mart,
    publishing,
    repair,
    validation,
)
from tallystar.schema import CUSTOMER_FEED, SALES_FEED, STAR_TABLES
from tallystar.session import build_session
from tallystar.sources import files, scratch
from tallystar.sources.catalog import NamespaceInUse
from tallystar.sources.outbox import UnusableOutbox
from tallystar.sources.results import Results
from tallystar.sources.star import Source, ignoring_case, ordered_between
from tallystar.sources.warehouse import DEFAULT_NAMESPACE, Warehouse, open_warehouse
from tallystar.streaming.customers import CustomerSegments
from tallystar.streaming.exports import SalesFileLoader
from tallystar.streaming.orders import OrderTotals
from tallystar.streaming.trends import CategoryRevenue, MonthlySales, TopProducts

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Most ``run`` jobs accept any star schema source. These need a warehouse in the catalog, or a folder with the feeds.
CATALOG_JOBS = (
    analyses.column_profile,
    analysis.explore_warehouse,
    publishing.publish_reports,
    publishing.reports_ignoring_case,
    publishing.table_profile,
    repair.repair_star,
)
FEED_JOBS = (history.customer_history, history.revenue_by_country_at_sale)

_EXPORTED_JOBS = [
    getattr(package, name) for package in (analyses, models) for name in package.__all__
]
_SCHEDULED_JOBS = (
    analysis.measures_analysis,
    analysis.performance_analysis,
    analysis.sales_cube,
    exporting.export_warehouse,
    mart.build_sales_mart,
)
RUNNABLE = {
    job.__name__: job
    for job in (*_EXPORTED_JOBS, *_SCHEDULED_JOBS, *CATALOG_JOBS, *FEED_JOBS)
}

TABLES = {table.name: table for table in STAR_TABLES}
MERGES = {
    "sales": GrowingSales,
    "customers": CurrentCustomers,
    "product_report": RunningProductReport,
}
STREAMS = {
    "sales_files": SalesFileLoader,
    "monthly_sales": MonthlySales,
    "category_revenue": CategoryRevenue,
    "top_products": TopProducts,
    "customer_segments": CustomerSegments,
    "order_totals": OrderTotals,
}

# Use spreadsheet-compatible quote escaping and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class UsageError(Exception):
    """Raised when the arguments parse successfully but are invalid in combination."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the first rows of its result. Returns the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(describe_jobs())
        return 0
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("tallystar").setLevel(logging.INFO)
    spark = build_session(f"tallystar {args.command}")
    try:
        result = args.run(spark, args)
        if result is not None and args.csv:
            result.write.csv(args.csv, **CSV_OPTIONS)
        elif result is not None:
            result.show(args.rows, truncate=False)
    except (
        UsageError,
        loading.ExportRefused,
        NamespaceInUse,
        UnusableOutbox,
        repair.TargetIsSource,
    ) as error:
        print(f"tallystar: {error}", file=sys.stderr)
        return 1
    finally:
        scratch.release_all(spark)
    return 0


def describe_jobs() -> str:
    """Return the name, options and one-line summary of each job available to ``run``."""
    lines = []
    for name, job in sorted(RUNNABLE.items()):
        options = "".join(
            f" [{option}={default}]"
            for option, default in _get_configurable_options(job).items()
        )
        lines += [
            name + options,
            f"    {inspect.getdoc(job).splitlines()[0].replace('``', '')}",
        ]
    return "\n".join(lines)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallystar", description="Load, analyse and report a sales warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the jobs that 'run' offers.")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, tables=None)
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many result rows to print"
        )
        subparser.add_argument(
            "--csv",
            help="write all result rows as CSV files to this new folder instead",
        )
        subparser.add_argument("--verbose", action="store_true", help="log each step")
        subparser.add_argument(
            "--namespace",
            default=DEFAULT_NAMESPACE,
            help="the warehouse's catalog namespace",
        )
        return subparser

    validate = add_command("validate", _validate)
    load = add_command("load", _load)
    rebuild = add_command("rebuild", _rebuild)
    run = add_command("run", _run)
    merge = add_command("merge", _merge)
    stream = add_command("stream", _stream)
    reload = add_command("reload", _reload)
    sql = add_command("sql", _sql)
    superseded = add_command("superseded", _superseded)

    load.add_argument("table", choices=TABLES)
    load.add_argument(
        "--export", required=True, help="the folder with the table's export files"
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="only count the rows that would be added and removed",
    )
    rebuild.add_argument(
        "--drop-managed",
        action="store_true",
        help="also drop managed tables, but keep their files",
    )
    run.add_argument(
        "name", choices=RUNNABLE, metavar="name", help="see 'tallystar list'"
    )
    run.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("OPTION", "VALUE"),
        help="such as: n 10",
    )
    run.add_argument(
        "--rules",
        type=SegmentRules.from_json,
        help='segment thresholds, such as: {"vip_spending": 80}',
    )
    run.add_argument(
        "--ignore-case",
        action="store_true",
        help="merge text that differs in case or trailing spaces",
    )
    run.add_argument(
        "--year",
        type=int,
        help="the year that a model predicts; by default that of the latest sale",
    )
    run.add_argument(
        "--since", type=date.fromisoformat, help="use only the sales from this day on"
    )
    run.add_argument(
        "--until", type=date.fromisoformat, help="use only the sales up to this day"
    )
    merge.add_argument("name", choices=MERGES)
    merge.add_argument(
        "--delivery",
        required=True,
        help="a Parquet file or folder with rows of the feed",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which feed or export files arrive"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    sql.add_argument("query", help="such as: SELECT * FROM gold.report_customers")

    for subparser in (validate, rebuild, reload):
        subparser.add_argument(
            "--exports",
            required=True,
            help="the folder with customers/, products/ and sales/",
        )
    for subparser in (load, rebuild, reload, sql, superseded):
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
    for subparser in (load, rebuild, reload):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad line, an unreadable file or no file",
        )
    for subparser in (run, merge, stream):
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--warehouse", help="read the warehouse in this folder"
        )
        source_group.add_argument(
            "--tables", help="read <table>.parquet in this folder instead"
        )
    for subparser in (validate, run, merge, stream):
        subparser.add_argument(
            "--output",
            required=subparser in (merge, stream),
            help="the folder to store results in",
        )
    for subparser in (rebuild, run):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="the day to measure age and recency on",
        )
    return parser


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate export files without loading them."""
    return validation.validate_export_files(
        spark, loading.ExportFolders.below(args.exports), args.output
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite one table with an export."""
    warehouse = Warehouse.open(spark, args.warehouse, args.namespace)
    table = TABLES[args.table]
    if not args.dry_run:
        return loading.load_table(warehouse, table, args.export, args.strict)
    if table not in warehouse.contents():
        raise UsageError(
            f"Nothing has been loaded into {table.name} that the export could be compared with."
        )
    return validation.preview_load(warehouse, table, args.export)


def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset the namespace, load all three exports and publish the reports."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    exports = loading.ExportFolders.below(args.exports)
    return publishing.exports_to_reports(
        warehouse, exports, args.as_of, args.strict, args.drop_managed
    )


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite all three tables while keeping the published reports available."""
    warehouse = _open_warehouse(spark, args)
    loading.reload_warehouse(
        warehouse, loading.ExportFolders.below(args.exports), args.strict
    )
    return loading.sales_control_totals(warehouse.sales)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis, a model or a scheduled job by name."""
    job = RUNNABLE[args.name]
    options = _parse_job_options(job, args)
    source = _resolve_source(spark, job, args)
    if "output" in inspect.signature(job).parameters:
        if args.output is None:
            raise UsageError(f"{args.name} stores its results, so it needs --output.")
        return job(spark, source, output=args.output, **options)
    result = job(spark, source, **options)
    return (
        result
        if args.output is None
        else Results(spark, args.output).store(args.name, result)
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a feed batch into an incremental table initialized from the warehouse."""
    warehouse = _open_warehouse(spark, args)
    snapshot, feed = (
        (warehouse.customers, CUSTOMER_FEED)
        if args.name == "customers"
        else (warehouse.sales, SALES_FEED)
    )
    table = MERGES[args.name](spark, args.output)
    table.start_from(snapshot)
    table.add(files.read_parquet(spark, feed.schema, [args.delivery]))
    return table.read()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates a table from incoming files."""
    job_class = STREAMS[args.name]
    dimensions = (
        [_open_warehouse(spark, args).products]
        if job_class in (CategoryRevenue, TopProducts)
        else []
    )
    job = job_class(spark, args.output, *dimensions)
    if isinstance(job, CustomerSegments):
        job.start_from(_open_warehouse(spark, args).sales)
    job.start(job.watch(args.inbox), args.every).awaitTermination()
    return job.read()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the warehouse's tables and report views in Spark SQL."""
    _open_warehouse(spark, args)
    return spark.sql(args.query)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of earlier loads, which a retention policy may expire. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).superseded():
        print(folder)


def _resolve_source(spark: SparkSession, job: Callable, args: Namespace) -> Source:
    # Jobs with their own ``ignore_case`` parameter get the original text. All others get normalized tables.
    should_normalize = (
        args.ignore_case and "ignore_case" not in inspect.signature(job).parameters
    )
    if job in CATALOG_JOBS + FEED_JOBS and (
        should_normalize or args.since or args.until
    ):
        unsupported_action = "ignore case" if should_normalize else "take a period"
        raise UsageError(
            f"{args.name} reads the tables as they are. It cannot {unsupported_action}."
        )
    if job in FEED_JOBS:
        if not args.tables:
            raise UsageError(f"{args.name} reads the feeds, so it needs --tables.")
        return args.tables
    star = _open_warehouse(spark, args)
    if args.since or args.until:
        star = ordered_between(star, args.since, args.until)
    return ignoring_case(star) if should_normalize else star


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.tables:
        return open_warehouse(spark, args.tables)
    if not args.warehouse:
        raise UsageError(f"{args.name} needs --warehouse or --tables.")
    if not Warehouse(spark, args.warehouse).contents():
        raise UsageError(f"Nothing has been loaded into {args.warehouse}.")
    return Warehouse.open(spark, args.warehouse, args.namespace)


def _get_configurable_options(job: Callable) -> dict[str, int | float | str]:
    """Return the job options that ``--set`` can override, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in (int, float, str)
    }


def _parse_job_options(job: Callable, args: Namespace) -> dict[str, Any]:
    options = {
        name: getattr(args, name)
        for name in ("as_of", "rules", "year")
        if getattr(args, name) is not None
    }
    if args.ignore_case and "ignore_case" in inspect.signature(job).parameters:
        options["ignore_case"] = True
    defaults = _get_configurable_options(job)
    unknown_options = [
        name for name in options if name not in inspect.signature(job).parameters
    ]
    unknown_options += [name for name, _ in args.set if name not in defaults]
    if unknown_options:
        raise UsageError(f"{args.name} has no option {unknown_options[0]}.")
    for name, raw_value in args.set:
        try:
            options[name] = type(defaults[name])(raw_value)
        except ValueError:
            raise UsageError(
                f"The option {name} takes a value like {defaults[name]}, not {raw_value}."
            ) from None
    return options
