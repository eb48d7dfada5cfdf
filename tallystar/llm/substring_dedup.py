"""Remove every passage that occurs more than once, by counting the Rabin-Karp hashes of word windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import counts_to_offsets, mix64, concat_ranges
from tallystar.llm.frames import blockwise_udf, stored, restore_input_columns
from tallystar.llm.repeats import (
    FingerprintRuns,
    total_span_length,
    flatten_spans,
    find_repeated_spans,
    with_spans,
    remove_byte_ranges,
)
from tallystar.llm.texts import TextBlock, window_hashes

_ROUTING_BASE = 0xD6E8FEB86659FD93
_BYTES_PER_WORD = 6


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. Words are split on ASCII whitespace and
    compared without normalization. Every input row is returned, with:

    - ``n_words`` and ``n_removed``;
    - ``removed_spans``: the maximal removed intervals, as zero-based word offsets;
    - ``kept_text``: the text without those spans and their trailing whitespace, otherwise unchanged.

    A null text stays null and has no words; a text shorter than a window is unchanged. Duplicate rows count as
    repeats. Ids do not affect the result, so they may be null or duplicated. Other columns pass through.

    One 64-bit hash assigns a window to a bucket and a second is counted within it. Buckets hold about a million
    windows, so the collision probability per window is about 1e-13 regardless of corpus size.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")

    def fingerprint_windows(texts: TextBlock) -> FingerprintRuns:
        words = texts.words()
        tokens = texts.hashes(words.starts, words.lengths)
        counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
        routes = mix64(window_hashes(tokens, starts, window, _ROUTING_BASE))
        return FingerprintRuns(
            window_hashes(tokens, starts, window),
            routes,
            np.ones(len(starts), np.uint8),
            counts,
        )

    spans = stored(
        find_repeated_spans(docs, fingerprint_windows, window, _BYTES_PER_WORD)
    )
    remove_spans_udf = blockwise_udf(_remove_word_spans, "n_words long, text string")
    output_columns = {
        "n_words": F.col("cut.n_words"),
        "n_removed": total_span_length("spans"),
        "removed_spans": F.col("spans"),
        "kept_text": F.when(F.col("given_text").isNotNull(), F.col("cut.text")),
    }
    deduped_df = with_spans(docs, spans).withColumn(
        "cut", remove_spans_udf("given_text", "spans")
    )
    return restore_input_columns(
        deduped_df.withColumns(output_columns), *output_columns
    )


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = TextBlock(column)
    words = texts.words()
    rows, starts, ends = flatten_spans(spans)
    word_offsets = counts_to_offsets(words.counts)[rows]
    word_starts = np.append(words.starts, len(texts.data))
    byte_ends = np.minimum(
        word_starts[word_offsets + ends], (texts.starts + texts.lengths)[rows]
    )
    kept_bytes = remove_byte_ranges(
        texts, rows, word_starts[word_offsets + starts], byte_ends
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), kept_bytes.view(pa.string())], ["n_words", "text"]
    )
