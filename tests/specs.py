"""Reference SQL queries that specify the expected output of the jobs.

Each job with an exact result has a ``<name>.sql`` file next to its source. It computes the same result in plain
DuckDB SQL, written for clarity rather than scale. It is the quickest way to understand a job, and the tests
validate the Spark output against it. Date-dependent queries use the closing date from ``period_close``.
"""

from __future__ import annotations

from pathlib import Path

import tallystar


def load_sql_specs() -> dict[str, str]:
    """Return all reference queries, keyed by file name without the extension."""
    paths = sorted(Path(tallystar.__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
