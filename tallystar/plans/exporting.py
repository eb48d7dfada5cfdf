"""Export the warehouse to files that can be loaded into another warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.stacking import union_by_name
from tallystar.plans.loading import ExportFolders
from tallystar.session import run_concurrently
from tallystar.sources import files, scratch
from tallystar.sources.outbox import Outbox, UnusableOutbox
from tallystar.sources.star import Source, open_star


def export_warehouse(
    spark: SparkSession,
    source: Source,
    output: ExportFolders | files.PathLike | None = None,
) -> DataFrame:
    """Export the three tables in the format the loaders accept, and return the lines that were written.

    ``output`` specifies a folder for each table, or the parent of ``customers``, ``products`` and ``sales``.
    Loading these folders restores the exported rows with no rejects, though empty strings become null. Each export
    replaces the previous one; see ``Outbox``.

    The format has no quoting. A row is excluded from the export if a string has a comma, a line break or more than
    50 characters, if its quantity is outside 0 to 255, or if a date is outside the years 1 to 9999.
    """
    star = open_star(spark, source)
    if not isinstance(output, ExportFolders):
        output = ExportFolders.below(
            output or scratch.new_scratch_path(spark, "exports")
        )
    outboxes = {name: Outbox(spark, folder, table) for name, table, folder in output}
    if len(
        {files.qualified(spark, outbox.folder) for outbox in outboxes.values()}
    ) < len(outboxes):
        raise UnusableOutbox("Each table needs an export folder of its own.")
    table_dfs = {
        "customers": star.customers,
        "products": star.products,
        "sales": star.sales,
    }
    run_concurrently(
        spark, lambda name: outboxes[name].export(table_dfs[name]), outboxes
    )
    return union_by_name(
        outbox.read().select(F.lit(name).alias("source"), "line")
        for name, outbox in outboxes.items()
    )
