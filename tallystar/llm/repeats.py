"""Find the document spans covered by windows with duplicate fingerprints."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    distinct_and_duplicate_masks,
    merge_spans,
    counts_to_segment_ids,
)
from tallystar.llm.exchange import (
    BlockContext,
    BlockRequest,
    scatter_gather,
    bucket_count,
)
from tallystar.llm.frames import prefix_input_columns, text_bytes
from tallystar.llm.texts import TextBlock

# Spans are half-open intervals: [start, end).
SPANS_TYPE = "array<struct<start: long, end: long>>"
DOCUMENT_SPANS_SCHEMA = f"doc_order long, text_hash long, spans {SPANS_TYPE}"
DOCUMENT_KEY = ["doc_order", "text_hash"]

FINGERPRINTS_PER_BUCKET = 1 << 20


class FingerprintRuns(NamedTuple):
    """Runs of consecutive windows that share a fingerprint, covering all windows of each text in order.

    ``widths`` holds the number of windows per run, and ``counts`` the number of runs per text.
    ``routes`` holds the routing keys that determine the bucket; identical windows have the same routing key.
    """

    fingerprints: np.ndarray
    routes: np.ndarray
    widths: np.ndarray
    counts: np.ndarray


def find_repeated_spans(
    docs: DataFrame,
    fingerprint_fn: Callable[[TextBlock], FingerprintRuns],
    window: int,
    bytes_per_fingerprint: float,
) -> DataFrame:
    """Return one row per distinct document with repeated windows: its key and the maximal ``spans`` they cover.

    Fingerprints are deduplicated per block before the shuffle, so even a passage found in every document adds only
    one record per block to a bucket. ``bytes_per_fingerprint`` is an estimate used to choose the number of buckets.
    """

    def build_request(block: pa.RecordBatch) -> BlockRequest:
        runs = fingerprint_fn(TextBlock(block["text"]))
        distinct_mask, duplicate_mask = distinct_and_duplicate_masks(runs.fingerprints)
        context = {name: block[name].to_numpy() for name in DOCUMENT_KEY}
        widths = runs.widths.astype(np.min_scalar_type(runs.widths.max(initial=0)))
        context |= {
            "sent": distinct_mask,
            "repeated": duplicate_mask,
            "widths": widths,
            "counts": runs.counts,
        }
        return BlockRequest(
            runs.fingerprints[distinct_mask], runs.routes[distinct_mask], context
        )

    def build_spans(context: BlockContext, in_other_blocks: np.ndarray) -> pa.Table:
        repeated = context["repeated"]
        repeated[context["sent"]] |= in_other_blocks
        offsets = counts_to_offsets(context["widths"])
        rows = counts_to_segment_ids(context["counts"])[repeated]
        bases = offsets[counts_to_offsets(context["counts"])][rows]
        return spans_table(
            context,
            rows,
            offsets[:-1][repeated] - bases,
            offsets[1:][repeated] - bases + window - 1,
        )

    spans = scatter_gather(
        docs.select(*[column.alias(name) for name, column in _key().items()], "text"),
        build_request,
        lambda fingerprints: distinct_and_duplicate_masks(fingerprints)[1],
        build_spans,
        record_type=np.dtype(np.uint64),
        answer_type=np.dtype(bool),
        result_schema=DOCUMENT_SPANS_SCHEMA,
        buckets=bucket_count(
            docs.sparkSession,
            text_bytes(docs) / bytes_per_fingerprint,
            FINGERPRINTS_PER_BUCKET,
        ),
    )
    return spans.dropDuplicates(DOCUMENT_KEY)


def spans_table(
    keys: BlockContext, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Return the key and merged spans of each document that has spans. ``owners`` holds each span's row index."""
    owners, starts, ends = merge_spans(owners, starts, ends)
    offsets = np.flatnonzero(run_start_mask(owners))
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        pa.array(np.append(offsets, len(owners)), pa.int32()), spans
    )
    return pa.table(
        {
            **{name: keys[name][owners[offsets]] for name in DOCUMENT_KEY},
            "spans": span_lists,
        }
    )


def with_spans(docs: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Prefix the input columns and join ``spans``. The join key includes the id to avoid skew from duplicate texts.

    A shuffle hash join builds on the spans and streams the texts. This avoids sorting the texts, which would spill
    another copy of a large corpus, and avoids collecting the spans for a broadcast.
    """
    joined_df = prefix_input_columns(docs, **_key()).join(
        spans.hint("shuffle_hash"), DOCUMENT_KEY, how
    )
    return joined_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a column of span lists."""
    flat = spans.flatten()
    return (
        counts_to_segment_ids(spans.value_lengths().to_numpy()),
        flat.field("start").to_numpy(),
        flat.field("end").to_numpy(),
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_byte_ranges(
    texts: TextBlock, owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the bytes of each text after removing the given disjoint ranges of ``texts.data``."""
    deltas = np.zeros(len(texts.data) + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    mask[texts.bounds[1:] - 1] = False
    lengths = texts.lengths - np.bincount(owners, ends - starts, len(texts)).astype(
        np.int64
    )
    offsets = pa.array(counts_to_offsets(lengths), pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(texts),
        [None, offsets.buffers()[1], pa.py_buffer(texts.data[mask])],
    )


def _key() -> dict[str, Column]:
    """Return the document key columns, with a text hash because ids may be duplicated or null. Null ids sort last."""
    return {
        "doc_order": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "text_hash": F.xxhash64("text"),
    }
