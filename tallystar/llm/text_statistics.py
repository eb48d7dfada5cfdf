"""Language-independent, document-level text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallystar.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tallystar.llm.frames import blockwise_udf
from tallystar.llm.texts import TextBlock, window_hashes

# The ASCII characters counted by each byte-share statistic.
_BYTE_SHARES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "full_stop_share": ".",
    "comma_share": ",",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+<=>@[\\]^_`{|}~",
}

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "finished_line_share",
    *_BYTE_SHARES,
)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 15
_HASH_BITS = 40


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of the ``STATISTICS`` as doubles. All are 0 for a null or empty text."""
    return blockwise_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics(column: pa.Array) -> pa.Array:
    texts = TextBlock(column)
    words = texts.words()
    word_hashes = texts.hashes(words.starts, words.lengths)
    distinct_word_counts, top_word_counts = _distinct_and_top_counts(
        word_hashes, words.counts
    )
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigrams = window_hashes(
        word_hashes,
        concat_ranges(counts_to_offsets(words.counts)[:-1], trigram_counts),
        3,
    )
    line_ends = np.flatnonzero(
        (texts.data[1:] == ord("\n")) & (texts.data[:-1] != ord("\n"))
    )
    line_counts = texts.counts_of(line_ends)
    punctuated_line_counts = texts.counts_of(
        line_ends[np.isin(texts.data[line_ends], list(b'.!?"'))]
    )

    def ratio(
        numerator: np.ndarray, denominator: np.ndarray = words.counts
    ) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    stats = {
        "words": words.counts.astype(float),
        "word_length": ratio(segment_sums(words.lengths, words.counts)),
        "line_length": ratio(words.counts, line_counts),
        "short_word_share": ratio(
            segment_sums(words.lengths <= _SHORT_WORD_BYTES, words.counts)
        ),
        "long_word_share": ratio(
            segment_sums(words.lengths >= _LONG_WORD_BYTES, words.counts)
        ),
        "distinct_word_share": ratio(distinct_word_counts),
        "top_word_share": ratio(top_word_counts),
        "stutter_share": ratio(
            segment_sums(
                ~run_start_mask(word_hashes, counts_to_segment_ids(words.counts)),
                words.counts,
            )
        ),
        "repeated_trigram_share": ratio(
            trigram_counts - _distinct_and_top_counts(trigrams, trigram_counts)[0],
            trigram_counts,
        ),
        "finished_line_share": ratio(punctuated_line_counts, line_counts),
    }
    for name, chars in _BYTE_SHARES.items():
        is_match = texts.translated(
            bytes(chr(value) in chars for value in range(256))
        ).view(bool)
        stats[name] = ratio(texts.counts_of(np.flatnonzero(is_match)), texts.lengths)
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _distinct_and_top_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    row_ids = counts_to_segment_ids(counts)
    run_starts = np.flatnonzero(
        run_start_mask(
            np.sort(row_ids.astype(np.uint64) << _HASH_BITS | hashes >> 64 - _HASH_BITS)
        )
    )
    top_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(
        top_counts, row_ids[run_starts], np.diff(run_starts, append=len(hashes))
    )
    return np.bincount(row_ids[run_starts], minlength=len(counts)), top_counts
