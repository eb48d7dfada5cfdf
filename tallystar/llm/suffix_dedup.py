"""Deduplicate long substrings across documents with a sharded suffix array, keeping the first occurrence.

A window's *minimizer* is the minimum hash of its byte n-grams. Identical windows have the same minimizer, as do
most adjacent windows. This enables two optimizations, neither of which can miss a match:

1. A window whose minimizer occurs only once has no duplicate, so its suffix is excluded from the sort.
2. The remaining suffixes are sharded by minimizer. Suffixes that share a full window land in the same suffix
   array, and adjacent suffixes are shuffled together as one short substring (a *piece*).

Each shard's longest-previous-factor array then identifies the duplicate suffixes by exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    sliding_uint64,
    mix64,
    concat_ranges,
)
from tallystar.llm.exchange import (
    BlockContext,
    BlockRequest,
    scatter_gather,
    bucket_count,
)
from tallystar.llm.frames import (
    blockwise_udf,
    stored,
    text_bytes,
    restore_input_columns,
)
from tallystar.llm.repeats import (
    DOCUMENT_KEY,
    DOCUMENT_SPANS_SCHEMA,
    FingerprintRuns,
    total_span_length,
    flatten_spans,
    find_repeated_spans,
    spans_table,
    with_spans,
    remove_byte_ranges,
)
from tallystar.llm.suffix_array import longest_previous_factors, sort_suffixes
from tallystar.llm.texts import TextBlock, iter_blocks
from tallystar.sources.scratch import release

SUFFIXES_PER_SHARD = 1 << 20

# Maximum suffixes per piece, so that the result bitmask (one bit per suffix) fits in a uint32.
_PIECE_SUFFIXES = 32
_PIECE_BLOCK_BYTES = 1 << 20
# Number of minimizer hash slots per shard used to measure skew.
_SLOTS_PER_SHARD = 16
# Windows per batch when computing minimizers, sized to keep the arrays in the CPU cache.
_CACHED_WINDOWS = 1 << 15


def remove_later_copies(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8, and matches never cross document boundaries. Returns every input row, with:

    - ``n_bytes`` and ``n_removed``;
    - ``removed_spans``: the maximal removed spans, as zero-based byte offsets;
    - ``kept_bytes``: the remaining bytes. A span can end mid-character; use ``make_valid_utf8`` to get valid text.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the same id, such
    as duplicate rows, are not deduplicated against each other. Null ids sort last. Other columns pass through.
    """
    if min_bytes < 1:
        raise ValueError("A match has at least one byte.")
    regions = _find_candidate_regions(docs, min_bytes)
    spans = _find_duplicate_spans(regions, min_bytes).select(
        *DOCUMENT_KEY, F.explode("spans").alias("span")
    )
    spans = stored(
        spans.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("span")).alias("spans")
        )
    )
    release(regions)
    output_columns = {
        "n_bytes": F.coalesce(F.octet_length("given_text"), F.lit(0)).cast("long"),
        "n_removed": total_span_length("spans"),
        "removed_spans": F.col("spans"),
        "kept_bytes": blockwise_udf(_remove_byte_spans, "binary")(
            "given_text", "spans"
        ),
    }
    return restore_input_columns(
        with_spans(docs, spans).withColumns(output_columns), *output_columns
    )


def _find_candidate_regions(docs: DataFrame, window: int) -> DataFrame:
    """Return the document key, ``offset`` and bytes (as ``text``) of each region with repeated minimizers."""
    # Long enough that chance matches are rare, and short enough that many windows share a minimizer.
    ngram_size = max(3 * window // 5, min(window, 8))

    def compute_fingerprints(texts: TextBlock) -> FingerprintRuns:
        starts, widths, minimizers = _minimizer_runs(texts, window, ngram_size)
        return FingerprintRuns(
            minimizers, mix64(minimizers), widths, texts.counts_of(starts)
        )

    def extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            texts = block["text"].cast(pa.binary()).to_pylist()
            row_ids, starts, ends = flatten_spans(block["spans"])
            parts = pa.array(
                [
                    texts[row][start:end]
                    for row, start, end in zip(row_ids, starts, ends)
                ],
                pa.binary(),
            )
            keys = {name: block[name].take(row_ids) for name in DOCUMENT_KEY}
            yield pa.record_batch({**keys, "offset": starts, "text": parts})

    spans = stored(
        find_repeated_spans(
            docs,
            compute_fingerprints,
            window,
            bytes_per_fingerprint=(window - ngram_size + 2) / 2,
        )
    )
    candidates = with_spans(docs, spans, "inner").select(
        *DOCUMENT_KEY, "spans", F.col("given_text").alias("text")
    )
    regions = stored(
        candidates.mapInArrow(
            extract_regions, "doc_order long, text_hash long, offset long, text binary"
        )
    )
    release(spans)
    return regions


def _find_duplicate_spans(regions: DataFrame, window: int) -> DataFrame:
    """For each region, return the document spans that also occur in an earlier document."""
    shards = bucket_count(regions.sparkSession, text_bytes(regions), SUFFIXES_PER_SHARD)
    skewed_slots = _crowded_slots(regions, window, shards)

    def build_request(block: pa.RecordBatch) -> BlockRequest:
        texts = TextBlock(block["text"])
        starts, widths, routing_keys = _split_into_pieces(
            texts, window, shards, skewed_slots
        )
        row_ids = np.searchsorted(texts.bounds, starts, side="right") - 1
        context = {name: block[name].to_numpy() for name in DOCUMENT_KEY}
        records = _piece_records(
            texts, starts, widths, context["doc_order"][row_ids], window
        )
        representatives, inverse = _deduplicate_pieces(records)
        offsets = starts - texts.starts[row_ids] + block["offset"].to_numpy()[row_ids]
        context |= {"owners": row_ids, "offsets": offsets, "stand_ins": inverse}
        return BlockRequest(
            records[representatives], routing_keys[representatives], context
        )

    def build_spans(context: BlockContext, bitmasks: np.ndarray) -> pa.Table:
        bits = np.unpackbits(bitmasks[context["stand_ins"]].view(np.uint8)).view(bool)
        piece_ids, suffix_offsets = np.divmod(np.flatnonzero(bits), _PIECE_SUFFIXES)
        starts = context["offsets"][piece_ids] + suffix_offsets
        return spans_table(
            context, context["owners"][piece_ids], starts, starts + window
        )

    return scatter_gather(
        regions,
        build_request,
        lambda records: _mark_duplicate_suffixes(records, window),
        build_spans,
        record_type=_piece_dtype(window),
        answer_type=np.dtype(np.uint32),
        result_schema=DOCUMENT_SPANS_SCHEMA,
        buckets=shards,
        block_bytes=_PIECE_BLOCK_BYTES,
    )


def _mark_duplicate_suffixes(records: np.ndarray, window: int) -> np.ndarray:
    """Return a bitmask per piece in a shard, flagging suffixes whose longest previous factor is at least ``window``."""
    representatives, inverse = _deduplicate_pieces(records)
    pieces = records[representatives]
    piece_bytes = pieces["bytes"].shape[1]
    # Randomize the order of tied suffixes to keep the chains of smaller positions short.
    permutation = np.random.default_rng(0).permutation(len(pieces))
    starts = concat_ranges(permutation * piece_bytes, pieces["suffixes"][permutation])
    suffixes, lcp = sort_suffixes(pieces["bytes"].ravel(), starts, window)
    piece_ids, suffix_offsets = np.divmod(suffixes, piece_bytes)
    is_duplicate = (
        longest_previous_factors(pieces["doc_order"][piece_ids], lcp, at_least=window)
        >= window
    )
    bits = np.zeros((len(pieces), _PIECE_SUFFIXES), bool)
    bits[piece_ids[is_duplicate], suffix_offsets[is_duplicate]] = True
    return np.packbits(bits).view(np.uint32)[inverse]


def _crowded_slots(regions: DataFrame, window: int, shards: int) -> np.ndarray:
    """Return the skewed minimizer slots, whose load exceeds half an average shard (fewer than ``2 * shards``)."""

    def compute_slot_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slots = loads = np.empty(0, np.int64)
        for block in iter_blocks(batches, _PIECE_BLOCK_BYTES):
            texts = TextBlock(block["text"])
            starts, widths, routing_keys = _split_into_pieces(
                texts, window, shards, crowded=np.empty(0, np.int64)
            )
            _, unique_indices = np.unique(
                texts.hashes(starts, widths + window - 1), return_index=True
            )
            slots, inverse = np.unique(
                np.append(
                    slots, _routes_to_slots(routing_keys[unique_indices], shards)
                ),
                return_inverse=True,
            )
            loads = np.bincount(
                inverse, np.append(loads, widths[unique_indices])
            ).astype(np.int64)
        yield pa.record_batch({"slot": slots, "load": loads})

    loads = regions.select("text").mapInArrow(
        compute_slot_loads, "slot long, load long"
    )
    loads = stored(loads.groupBy("slot").agg(F.sum("load").alias("load")))
    skewed_slots = loads.filter(
        F.col("load") * 2 * shards > loads.agg(F.sum("load")).scalar()
    ).collect()
    release(loads)
    return np.array([row.slot for row in skewed_slots], np.int64)


def _routes_to_slots(routing_keys: np.ndarray, shards: int) -> np.ndarray:
    return (routing_keys % np.uint64(shards * _SLOTS_PER_SHARD)).astype(np.int64)


def _split_into_pieces(
    texts: TextBlock, window: int, shards: int, crowded: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, suffix count and routing key of each piece.

    A frequent phrase in varying contexts gives many distinct pieces the same minimizer, which causes skew. In these
    ``crowded`` slots, each suffix becomes its own piece and is routed by the hash of its full window.
    """
    ngram_size = max(window - _PIECE_SUFFIXES + 1, min(window, 8))
    starts, widths, minimizers = _minimizer_runs(texts, window, ngram_size)
    routing_keys = mix64(minimizers)
    max_widths = np.where(
        np.isin(_routes_to_slots(routing_keys, shards), crowded), 1, _PIECE_SUFFIXES
    )
    piece_counts = -(-widths // max_widths)
    starts, ends, routing_keys, max_widths = (
        np.repeat(values, piece_counts)
        for values in (starts, starts + widths, routing_keys, max_widths)
    )
    starts += concat_ranges(0, piece_counts) * max_widths
    skewed_indices = np.flatnonzero(max_widths == 1)
    routing_keys[skewed_indices] = texts.hashes(
        starts[skewed_indices], np.full(len(skewed_indices), window)
    )
    return starts, np.minimum(ends - starts, max_widths), routing_keys


def _piece_dtype(window: int) -> np.dtype:
    return np.dtype(
        [
            ("doc_order", "<i8"),
            ("suffixes", "u1"),
            ("bytes", "u1", (window + _PIECE_SUFFIXES - 1,)),
        ]
    )


def _piece_records(
    texts: TextBlock,
    starts: np.ndarray,
    widths: np.ndarray,
    docs: np.ndarray,
    window: int,
) -> np.ndarray:
    records = np.empty(len(starts), _piece_dtype(window))
    piece_bytes = records["bytes"].shape[1]
    content = sliding_window_view(np.pad(texts.data, (0, piece_bytes)), piece_bytes)[
        starts
    ]
    in_piece = np.arange(piece_bytes) < np.arange(window - 1, piece_bytes + 1)[:, None]
    records["doc_order"], records["suffixes"], records["bytes"] = (
        docs,
        widths,
        content * in_piece[widths],
    )
    return records


def _deduplicate_pieces(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most two representatives of identical pieces: one for the first document and one for all later ones.

    Returns the indices of the representatives, and an inverse index mapping each record to its representative.
    """
    content = np.column_stack([records["suffixes"], records["bytes"]])
    as_binary = pa.Array.from_buffers(
        pa.binary(content.shape[1]), len(content), [None, pa.py_buffer(content.ravel())]
    )
    content_ids = as_binary.dictionary_encode().indices.to_numpy().astype(np.int64)
    doc_order = np.ascontiguousarray(records["doc_order"])
    min_doc_order = np.full(len(records), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_order, content_ids, doc_order)
    _, representatives, inverse = np.unique(
        2 * content_ids + (doc_order > min_doc_order[content_ids]),
        return_index=True,
        return_inverse=True,
    )
    return representatives, inverse


def _minimizer_runs(
    texts: TextBlock, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, width and minimizer of each run of consecutive windows in a text that share a minimizer."""
    windows_end = texts.starts + np.maximum(texts.lengths - window + 1, 0)
    minimizers = np.zeros(len(texts.data), np.uint64)
    for start in range(0, len(texts.data) - window + 1, _CACHED_WINDOWS):
        batch_minimizers = _minimizers(
            texts.data[start : start + _CACHED_WINDOWS + window - 1], window, ngram_size
        )
        minimizers[start : start + len(batch_minimizers)] = batch_minimizers
    is_boundary = run_start_mask(minimizers)
    is_boundary[texts.starts] = is_boundary[windows_end] = True
    bounds = np.flatnonzero(is_boundary)
    valid_runs = np.flatnonzero(
        bounds < np.repeat(windows_end, texts.counts_of(bounds))
    )
    return (
        bounds[valid_runs],
        bounds[valid_runs + 1] - bounds[valid_runs],
        minimizers[bounds[valid_runs]],
    )


def _minimizers(data: np.ndarray, window: int, ngram_size: int) -> np.ndarray:
    """Return the minimum byte n-gram hash in each window of ``data``. Both loops double their coverage per pass."""
    covered_bytes = min(ngram_size, 8)
    hashes = (
        sliding_uint64(data)[: len(data) - covered_bytes + 1]
        << np.uint64(64 - 8 * covered_bytes)
    ) * GOLDEN_GAMMA
    while covered_bytes < ngram_size:
        step = min(covered_bytes, ngram_size - covered_bytes)
        hashes = (hashes[:-step] ^ hashes[:-step] >> 32) * GOLDEN_GAMMA + hashes[step:]
        covered_bytes += step
    while covered_bytes < window:
        step = min(covered_bytes - ngram_size + 1, window - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = TextBlock(column)
    row_ids, starts, ends = flatten_spans(spans)
    return remove_byte_ranges(
        texts, row_ids, texts.starts[row_ids] + starts, texts.starts[row_ids] + ends
    )
