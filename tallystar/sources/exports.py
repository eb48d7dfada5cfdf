"""Read and validate the shop system's export files.

An export is UTF-8 text with one row per line. The first line of each file is a header and is always skipped.
Fields are comma-separated, in the table's column order. There is no quoting or trimming; an empty field is
null.

Spark's CSV reader is too permissive for a load that must account for every line: it silently drops blank
lines and accepts values such as ``+7`` or ``2024-1-5``. The files are therefore read as text and parsed with
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallystar.schema import MAX_TEXT_LENGTH, Field, Table
from tallystar.sources import files
from tallystar.sources.lines import mark_headers, read_lines

# The validation outcome column and its possible values.
OUTCOME = "outcome"
HEADER = "header"
VALID = "valid"
REJECTED = "rejected"

# Rejection reasons in priority order. A line with several errors gets the first that applies.
REJECTION_REASONS = ("bad_field_count", "bad_integer", "bad_date", "too_long")

REJECTED_LINE_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("file_name", "reason", "bad_column", "line")
    ]
)

# The regex that a raw field must match, keyed by the rejection reason for a mismatch.
_FIELD_PATTERNS = {
    "bad_integer": "-?[0-9]+",
    "bad_date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "too_long": f"[^,]{{1,{MAX_TEXT_LENGTH}}}",
}


def read_export(spark: SparkSession, folder: files.PathLike, table: Table) -> DataFrame:
    """Read all files under ``folder`` recursively and apply ``validate_lines``."""
    return validate_lines(read_lines(spark, folder), table)


def validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the output of ``read_lines``, or a micro-batch of ``stream_lines``, and assign each line an ``outcome``.

    Valid lines have their parsed values in the table's columns. Rejected lines keep their raw text in ``line``,
    with a ``reason`` and, unless the field count is wrong, the ``bad_column``.
    """
    line_pattern = ",".join(
        f"(?:{_FIELD_PATTERNS[_rejection_reason(field)]})?" for field in table.fields
    )
    raw_columns = [
        f"nullif(get(fields, {index}), '') AS {_raw_column_name(field)}"
        for index, field in enumerate(table.fields)
    ]
    parsed = (
        lines.selectExpr(
            "*",
            "split(line, ',') AS fields",
            f"{_matches_pattern_sql('line', line_pattern)} AS is_well_formed",
        )
        .selectExpr("*", "size(fields) AS field_count", *raw_columns)
        .selectExpr(
            "*",
            *[f"{_parse_field_sql(field)} AS {field.name}" for field in table.fields],
        )
        .selectExpr("*", f"{_first_error_sql(table)} AS fault")
    )
    # The nondeterministic row IDs in mark_headers block predicate pushdown. Otherwise Spark would inline the
    # parsing into a filter on the outcome and split each line dozens of times.
    validated = mark_headers(parsed).withColumn(
        "fault", F.when(~F.col("is_header"), F.col("fault"))
    )
    is_rejected = F.col("fault").isNotNull()
    return validated.select(
        "file_name",
        F.when(F.col("is_header"), HEADER)
        .when(is_rejected, REJECTED)
        .otherwise(VALID)
        .alias(OUTCOME),
        *table.columns,
        "fault.reason",
        "fault.bad_column",
        F.when(is_rejected, F.col("line")).alias("line"),
    )


def validated_schema(table: Table) -> StructType:
    """Return the schema for reading the output of ``validate_lines`` back from files."""
    return StructType(
        [*table.schema, *REJECTED_LINE_SCHEMA, StructField(OUTCOME, StringType())]
    )


def _rejection_reason(field: Field) -> str:
    if isinstance(field.type, StringType):
        return "too_long"
    return "bad_date" if isinstance(field.type, DateType) else "bad_integer"


def _raw_column_name(field: Field) -> str:
    return f"{field.name}_text"


def _matches_pattern_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{pattern}\z'"


def _parse_field_sql(field: Field) -> str:
    """Build a SQL expression that casts a raw field to its column type, or yields null if it is invalid."""
    cast_sql = f"try_cast({_raw_column_name(field)} AS {field.type.simpleString()})"
    # Nearly all lines match the full-line regex, which short-circuits the per-field match.
    is_valid = f"(is_well_formed OR {_matches_pattern_sql(_raw_column_name(field), _FIELD_PATTERNS[_rejection_reason(field)])})"
    if field.bounds is not None:
        is_valid += f" AND {cast_sql} BETWEEN {field.bounds[0]} AND {field.bounds[1]}"
    return f"CASE WHEN {is_valid} THEN {cast_sql} END"


def _first_error_sql(table: Table) -> str:
    checks = [(f"field_count <> {len(table.fields)}", "bad_field_count", "NULL")]
    for field in sorted(
        table.fields,
        key=lambda field: REJECTION_REASONS.index(_rejection_reason(field)),
    ):
        checks.append(
            (
                f"{field.name} IS NULL AND {_raw_column_name(field)} IS NOT NULL",
                _rejection_reason(field),
                f"'{field.name}'",
            )
        )
    branches = [
        f"WHEN {condition} THEN named_struct('reason', '{reason}', 'bad_column', {column})"
        for condition, reason, column in checks
    ]
    return f"CASE {' '.join(branches)} END"
