"""String helpers. Comparisons are exact unless text is normalized first: case, spaces and Unicode form all matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_sql(text: str) -> str:
    """Return SQL that lowercases ``text`` and trims trailing spaces, to compare like a case-insensitive database."""
    # The UNICODE collation makes lowercasing language-neutral and independent of the machine's locale.
    return f"collate(lower(collate(rtrim({text}), 'UNICODE')), 'UTF8_BINARY')"


def normalize_text(column: str) -> Column:
    """Lowercase ``column`` and trim trailing spaces."""
    return F.expr(folded_sql(column))


def comparison_keys_sql(*exprs: str, ignore_case: bool) -> str:
    """Return ``exprs`` as comma-separated SQL keys for grouping or counting, normalized if ``ignore_case`` is set."""
    return ", ".join(map(folded_sql, exprs) if ignore_case else exprs)


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL literal, for statements that do not support parameters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
