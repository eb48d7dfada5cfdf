"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.texts import TextBlock, block_slices, combine_chunks
from tallystar.session import temporary_settings
from tallystar.sources.scratch import materialize

_INPUT_PREFIX = "given_"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and let Spark clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, compression="zstd")


def prefix_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Rename the input columns to ``given_<name>`` to avoid name collisions, and append ``working_columns``.

    Unlike struct fields, prefixed columns are still pruned before a shuffle if they are unused downstream.
    """
    input_columns = [
        _quoted_column(name).alias(_INPUT_PREFIX + name) for name in rows.columns
    ]
    return rows.select(
        *input_columns,
        *[column.alias(name) for name, column in working_columns.items()],
    )


def restore_input_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input column names and append ``result_columns``, replacing input columns of the same name."""
    input_columns = [
        name.removeprefix(_INPUT_PREFIX)
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    return rows.select(
        *[
            _quoted_column(_INPUT_PREFIX + name).alias(name)
            for name in input_columns
            if name.lower() not in result_columns
        ],
        *result_columns,
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def blockwise_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on one size-bounded block at a time. Its first argument is the text."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        arrays = [combine_chunks(column) for column in columns]
        return pa.concat_arrays(
            [
                func(*[array[block_slice] for array in arrays])
                for block_slice in block_slices(arrays[0])
            ]
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into a filter and evaluate it twice.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(TextBlock(texts[block_slice]).words().counts)
                for block_slice in block_slices(texts)
            ]
        )

    return F.arrow_udf(count_words, "long")(text)


def text_bytes(rows: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bounded_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return a deterministic uniform sample: the ``size`` rows with the lowest hash of ``keys``."""
    return rows.orderBy(F.xxhash64(*keys), *keys).limit(size)
