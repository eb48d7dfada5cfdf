"""Date helpers. Differences count calendar boundaries crossed: January 31 to February 1 is one month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_sql(as_of: date | None) -> str:
    """Return SQL for the age and recency reference date: ``as_of``, or the current date at query time."""
    return "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"


def year_diff_sql(start: str, end: str) -> str:
    """Return SQL that counts year boundaries between two dates. When used as an age, it ignores the birthday."""
    return f"(year({end}) - year({start}))"


def month_diff_sql(start: str, end: str) -> str:
    """Return SQL that counts month boundaries between two dates."""
    return f"(12 * {year_diff_sql(start, end)} + month({end}) - month({start}))"


def year_diff(start: str, end: str) -> Column:
    """Count year boundaries between two dates, each given as a column name or SQL expression."""
    return F.expr(year_diff_sql(start, end))


def month_diff(start: str, end: str) -> Column:
    """Count month boundaries between two dates, each given as a column name or SQL expression."""
    return F.expr(month_diff_sql(start, end))


def month_start(column: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` column to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")
