"""Shared helpers for table copy jobs: each row is either copied, or quarantined intact with a rejection reason."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.schema import Table

log = logging.getLogger(__name__)

REASON = "reason"


class RowCountMismatchError(RuntimeError):
    """Output and input row counts differ, possibly because the input changed mid-job. The copy is not committed."""


def first_rejection_reason(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that a row matches, or null if it matches none."""
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in conditions.items()]
    )


def quarantine_schema(table: Table) -> StructType:
    return table.schema.add(REASON, "string")


def check_accounted(
    table: Table, input_count: int, valid_count: int, quarantined_count: int
) -> None:
    """Raise ``RowCountMismatchError`` unless the valid and quarantined row counts sum to the input count."""
    message = f"Of {input_count} rows of {table.name}, {valid_count} were kept and {quarantined_count} set aside."
    if valid_count + quarantined_count != input_count:
        raise RowCountMismatchError(message)
    log.info("%s", message)
