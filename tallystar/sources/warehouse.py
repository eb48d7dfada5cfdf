"""The warehouse: three tables registered in one catalog namespace and stored under one directory.

::

    <location>/fact_sales/000002-full-load/   one immutable directory per load
    <location>/_contents/000000005.json       manifest of current table locations and view definitions

A load writes a new directory before updating the table location. The switch is atomic: readers see either the old
or the new rows, and an interrupted load leaves the table unchanged. The manifest lets a session without
a persistent metastore restore the catalog.

A session may cache a table's file listing, but it resolves views on every query. Views therefore reference the
directories directly and are redefined whenever a table location changes. This keeps reports current in every
session and prevents them from mixing old and new versions of tables that were loaded together.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallystar.schema import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES, Table
from tallystar.sources import files, scratch
from tallystar.sources.catalog import CatalogNamespace
from tallystar.sources.exports import OUTCOME, REJECTED, REJECTED_LINE_SCHEMA, VALID
from tallystar.sources.star import table_path
from tallystar.sources.stored import VersionedTable

DEFAULT_NAMESPACE = "gold"


@dataclass(frozen=True)
class TableLocations:
    """Paths to a table's data and to the lines rejected during its load."""

    rows: str
    rejects: str | None = None

    @classmethod
    def by_outcome(cls, spark: SparkSession, folder: str) -> TableLocations:
        """Return the valid and rejected partition paths of a directory partitioned by ``OUTCOME``."""
        valid_path, rejected_path = (
            files.join(folder, f"{OUTCOME}={outcome}") for outcome in (VALID, REJECTED)
        )
        files.make_folder(spark, valid_path)
        return cls(
            valid_path, rejected_path if files.exists(spark, rejected_path) else None
        )


@dataclass(frozen=True)
class _CatalogState:
    """The table locations and view definitions to register in the catalog."""

    tables: dict[Table, TableLocations]
    views: dict[str, str]

    @classmethod
    def from_json(cls, text: str) -> _CatalogState:
        manifest = json.loads(text)
        tables = {table.name: table for table in STAR_TABLES}
        return cls(
            {
                tables[name]: TableLocations(**paths)
                for name, paths in manifest["tables"].items()
            },
            manifest["views"],
        )

    def to_json(self) -> str:
        tables = {table.name: asdict(paths) for table, paths in self.tables.items()}
        return json.dumps({"tables": tables, "views": self.views}, indent=2)


class Warehouse:
    """A handle to the warehouse at ``location``. Every analysis accepts it as its source."""

    def __init__(
        self,
        spark: SparkSession,
        location: files.PathLike,
        namespace: str = DEFAULT_NAMESPACE,
    ) -> None:
        self.spark = spark
        self.location = files.qualified(spark, location)
        self.namespace = CatalogNamespace(spark, namespace)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: files.PathLike,
        namespace: str = DEFAULT_NAMESPACE,
    ) -> Warehouse:
        """Open the warehouse and register the tables and views from its latest manifest, if any."""
        warehouse = cls(spark, location, namespace)
        manifest = warehouse._read_record()
        warehouse._register_tables(manifest.tables)
        warehouse._register_views(manifest)
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch space with a unique namespace."""
        return cls(
            spark,
            scratch.new_scratch_path(spark, "warehouse"),
            f"{DEFAULT_NAMESPACE}_{uuid.uuid4().hex[:12]}",
        )

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    def table(self, table: Table) -> DataFrame:
        """Return a snapshot of ``table`` that is unaffected by later loads."""
        self.namespace.refresh(table.name)
        return self.namespace.read(table.name)

    def rejected_lines(self, table: Table) -> DataFrame:
        """Return the lines rejected by the current load of ``table``, with their file name and rejection reason."""
        rejected_path = self.contents()[table].rejects
        return files.read_parquet(
            self.spark, REJECTED_LINE_SCHEMA, [rejected_path] if rejected_path else []
        )

    def storage(self, table: Table) -> VersionedTable:
        """Return the versioned storage for ``table``. Writes are not visible until ``switch_to`` is called."""
        return VersionedTable(self.spark, files.join(self.location, table.name))

    def contents(self) -> dict[Table, TableLocations]:
        """Return the current locations of each loaded table."""
        return self._read_record().tables

    def superseded(self) -> list[str]:
        """List old load directories that no table references, for a retention policy to expire."""
        active_paths = [f"{paths.rows}/" for paths in self.contents().values()]
        candidates = [
            folder
            for table in STAR_TABLES
            for folder in self.storage(table).superseded()
        ]
        # A rejected or incomplete load leaves a newer directory behind while the table still references an older one.
        return [
            folder
            for folder in candidates
            if not any(path.startswith(f"{folder}/") for path in active_paths)
        ]

    def switch_to(self, updates: Mapping[Table, TableLocations]) -> None:
        """Commit completed loads in a single manifest, register or repoint their tables, and update the views."""
        previous = self._read_record()
        manifest = _CatalogState({**previous.tables, **updates}, previous.views)
        self._write_record(manifest)
        self._register_tables(updates)
        self._register_views(manifest)

    def reset_to(
        self,
        table_locations: Mapping[Table, TableLocations],
        drop_managed: bool = False,
    ) -> None:
        """Drop the namespace and recreate it with only the given tables.

        Managed tables are dropped only with ``drop_managed``, and their files are then kept under ``_dropped``.
        """
        self.namespace.drop(
            files.join(self.location, "_dropped", uuid.uuid4().hex)
            if drop_managed
            else None
        )
        self._write_record(_CatalogState(dict(table_locations), {}))
        self._register_tables(table_locations)

    def define_views(self, queries: Mapping[str, str]) -> None:
        """Create or replace views. Queries reference tables as ``{sales}``, ``{customers}`` and ``{products}``."""
        manifest = self._read_record()
        self._register_views(_CatalogState(manifest.tables, dict(queries)))
        self._write_record(
            _CatalogState(manifest.tables, {**manifest.views, **queries})
        )

    def replace_rows(self, table: Table, df: DataFrame) -> None:
        """Replace the contents of ``table`` with ``df``."""
        version = self.storage(table).replace(df.to(table.schema))
        self.switch_to({table: TableLocations(version.folder)})

    def adopt(self, folder: files.PathLike) -> None:
        """Register the three Parquet tables in ``folder`` in place. Their files are never copied or modified."""
        root = files.qualified(self.spark, folder)
        self.switch_to(
            {table: TableLocations(table_path(root, table)) for table in STAR_TABLES}
        )

    @property
    def _records(self) -> str:
        return files.join(self.location, "_contents")

    def _record_names(self) -> list[str]:
        return [
            name
            for name in files.names_in(self.spark, self._records)
            if re.fullmatch(r"\d+\.json", name)
        ]

    def _read_record(self) -> _CatalogState:
        for name in reversed(self._record_names()):
            # Fall back to the previous manifest if an interrupted job left this one partially written.
            with suppress(json.JSONDecodeError):
                return _CatalogState.from_json(
                    files.read_text(self.spark, files.join(self._records, name))
                )
        return _CatalogState({}, {})

    def _write_record(self, manifest: _CatalogState) -> None:
        version = (
            max(
                (int(name.removesuffix(".json")) for name in self._record_names()),
                default=0,
            )
            + 1
        )
        files.write_text(
            self.spark,
            files.join(self._records, f"{version:09d}.json"),
            manifest.to_json(),
        )

    def _register_tables(self, table_locations: Mapping[Table, TableLocations]) -> None:
        self.namespace.create(files.join(self.location, "_namespace"))
        for table, paths in table_locations.items():
            self.namespace.point_table(table, paths.rows)

    def _register_views(self, manifest: _CatalogState) -> None:
        if not manifest.views:
            return
        customers, products, sales = (
            self._rows_sql(table, manifest.tables.get(table)) for table in STAR_TABLES
        )
        for name, query in manifest.views.items():
            self.namespace.define_view(
                name, query.format(sales=sales, customers=customers, products=products)
            )

    def _rows_sql(self, table: Table, paths: TableLocations | None) -> str:
        """Build the SQL relation that views use to read ``table`` with its declared column types."""
        if paths is None:
            return self.namespace.qualified(table.name)
        has_files = any(
            not name.startswith(("_", "."))
            for name in files.names_in(self.spark, paths.rows)
        )
        columns = ", ".join(
            f"CAST({field.name if has_files else 'NULL'} AS {field.type.simpleString()}) AS {field.name}"
            for field in table.fields
        )
        escaped_path = paths.rows.replace("`", "``")
        return (
            f"(SELECT {columns} FROM parquet.`{escaped_path}`)"
            if has_files
            else f"(SELECT {columns} LIMIT 0)"
        )


# Input to jobs that need the catalog: a warehouse, or a directory of Parquet tables to register.
WarehouseSource = Warehouse | files.PathLike


def open_warehouse(spark: SparkSession, source: WarehouseSource) -> Warehouse:
    """Return ``source`` if it is a warehouse, otherwise a temporary warehouse over the Parquet tables at that path."""
    if isinstance(source, Warehouse):
        return source
    warehouse = Warehouse.temporary(spark)
    warehouse.adopt(source)
    return warehouse
