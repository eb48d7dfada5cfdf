"""Manage a Spark catalog namespace using only external tables and views, so that DDL never deletes data."""

from __future__ import annotations

import json
import logging
import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.text import quote_sql_literal
from tallystar.schema import Table
from tallystar.sources import files

log = logging.getLogger(__name__)


class NamespaceInUse(ValueError):
    """The namespace contains data the warehouse does not own. Move or drop it first, or use another namespace."""


class CatalogNamespace:
    """A namespace of tables and views in the session's catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A namespace may hold letters, digits and '_' only, not {name!r}."
            )
        self.spark = spark
        self.name = name.lower()
        self._identifier = f"`{self.name}`"

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified SQL identifier of a table or view."""
        return f"{self._identifier}.`{name}`"

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self._identifier)

    def refresh(self, name: str) -> None:
        """Invalidate a table's cached metadata, since another session may have changed its location."""
        self.spark.catalog.refreshTable(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def object_names(self) -> list[str]:
        """Return the names of the tables and views in the namespace."""
        return self._listed("TABLES")

    def view_names(self) -> list[str]:
        return self._listed("VIEWS")

    def declared_types(self, table: Table) -> dict[str, str]:
        """Return each column's catalog data type, including varchar lengths."""
        columns = self.spark.sql(f"DESCRIBE {self.qualified(table.name)}").collect()
        return {column.col_name: column.data_type for column in columns}

    def create(self, location: str) -> None:
        """Create the namespace if missing. ``location`` must be a dedicated folder, as it is deleted on drop."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._identifier} LOCATION {quote_sql_literal(location)}"
        )

    def check_droppable(self, with_managed: bool = False) -> None:
        """Raise ``NamespaceInUse`` if the namespace has unrelated files or, unless allowed, managed tables."""
        if not self.exists():
            return
        location = files.qualified(
            self.spark,
            unquote(self.spark.catalog.getDatabase(self._identifier).locationUri),
        )
        managed = self._managed_folders()
        at_risk = {
            name
            for name in files.names_in(self.spark, location)
            if files.join(location, name) not in managed.values()
        }
        at_risk.update(() if with_managed else managed)
        if at_risk:
            raise NamespaceInUse(
                f"Dropping {self.name} would take away the files of {', '.join(sorted(at_risk))}."
            )

    def drop(self, backup_folder: str | None = None) -> None:
        """Drop the namespace and all its tables and views without deleting any data files.

        Dropping a managed table would delete its files, so managed tables raise ``NamespaceInUse`` unless
        ``backup_folder`` is given. Their files are then moved to that folder, which must be on the same file system.
        """
        self.check_droppable(with_managed=backup_folder is not None)
        if not self.exists():
            return
        for name, folder in self._managed_folders().items():
            if files.exists(self.spark, folder):
                files.move(self.spark, folder, files.join(backup_folder, name))
                log.warning(
                    "The table %s is dropped. Its files are kept in %s.",
                    name,
                    backup_folder,
                )
        self.spark.sql(f"DROP NAMESPACE {self._identifier} CASCADE")

    def point_table(self, table: Table, folder: str) -> None:
        """Set the location of the external Parquet table to ``folder``, creating the table if needed."""
        name = self.qualified(table.name)
        if not self.spark.catalog.tableExists(name):
            self._declare(table, folder)
            return
        metadata = self._describe(table.name)
        if metadata["type"] != "EXTERNAL":
            raise NamespaceInUse(f"{name} was not declared by this warehouse.")
        if files.qualified(self.spark, metadata["location"]) != folder:
            self._move(table, folder)
        self.refresh(table.name)

    def define_view(self, name: str, query: str) -> None:
        """Create or update a view. An existing view is altered in place so that it stays available to readers."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            self.spark.sql(f"CREATE VIEW {self.qualified(name)} AS {query}")
        elif self._describe(name).get("view_text") != query.strip():
            self.spark.sql(f"ALTER VIEW {self.qualified(name)} AS {query}")

    def _declare(self, table: Table, folder: str) -> None:
        columns = ", ".join(field.declaration for field in table.fields)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table.name)} ({columns}) USING parquet LOCATION {quote_sql_literal(folder)}"
        )

    def _move(self, table: Table, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table.name)} SET LOCATION {quote_sql_literal(folder)}"
        )
        catalog_columns = [
            " ".join(column) for column in self.declared_types(table).items()
        ]
        if catalog_columns != [field.declaration for field in table.fields]:
            # Spark's in-memory catalog loses varchar lengths when a table's location changes.
            self.spark.sql(f"DROP TABLE {self.qualified(table.name)}")
            self._declare(table, folder)

    def _managed_folders(self) -> dict[str, str]:
        metadata_by_name = {name: self._describe(name) for name in self.object_names()}
        managed = {
            name: metadata["location"]
            for name, metadata in metadata_by_name.items()
            if metadata["type"] == "MANAGED"
        }
        return {
            name: files.qualified(self.spark, location)
            for name, location in managed.items()
        }

    def _listed(self, object_type: str) -> list[str]:
        listing = self.spark.sql(f"SHOW {object_type} IN {self._identifier}").collect()
        return sorted(name for _, name, is_temporary in listing if not is_temporary)

    def _describe(self, name: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON").first()[
                0
            ]
        )
