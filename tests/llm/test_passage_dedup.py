"""Tests for substring and suffix-array deduplication against brute-force references."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import repeats, suffix_dedup
from tallystar.llm.substring_dedup import remove_repeated_passages
from tallystar.llm.suffix_array import longest_previous_factors, sort_suffixes
from tallystar.llm.suffix_dedup import remove_later_copies
from tallystar.llm.texts import TextBlock, block_slices
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_corpus,
    make_text,
)
from tests.support import get_executed_plan


def find_flagged_spans(flags):
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def remove_repeated_word_spans(rows, window):
    tokenized_docs = [(text or "").encode().split() for _, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for words in tokenized_docs:
        mask = bytearray(len(words))
        for i in range(len(words) - window + 1):
            if ngram_counts[tuple(words[i : i + window])] > 1:
                mask[i : i + window] = b"\x01" * window
        yield len(words), sum(mask), find_flagged_spans(mask), [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]


def remove_later_duplicate_bytes(rows, window):
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, text in sorted(encoded_docs):
        for i in range(len(text) - window + 1):
            first_doc_by_ngram.setdefault(text[i : i + window], doc_id)
    for doc_id, text in encoded_docs:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if first_doc_by_ngram[text[i : i + window]] < doc_id:
                mask[i : i + window] = b"\x01" * window
        yield len(text), sum(mask), find_flagged_spans(mask), bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


@pytest.fixture
def many_buckets(monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(repeats, "FINGERPRINTS_PER_BUCKET", 500)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SHARD", 400)


@pytest.mark.parametrize("window", [1, 7, 35])
def test_substring_dedup_removes_all_occurrences_of_repeated_ngrams(
    spark, many_buckets, window
):
    docs_df = make_documents_df(spark, make_edge_case_corpus())
    output_columns = ["n_words", "n_removed", "removed_spans", "kept_text"]
    deduped_df = remove_repeated_passages(docs_df, window)
    actual = [
        (*stats, (text or "").encode().split())
        for *stats, text in collect_in_input_order(deduped_df, *output_columns)
    ]
    assert actual == list(remove_repeated_word_spans(make_edge_case_corpus(), window))
    assert_preserves_columns(deduped_df, docs_df, output_columns)


def test_substring_dedup_uses_shuffled_hash_join_without_sort_or_broadcast(spark):
    plan = get_executed_plan(
        remove_repeated_passages(
            make_documents_df(spark, [(1, "a b c"), (2, "a b")]), 2
        )
    )
    assert "ShuffledHashJoin" in plan
    assert not re.search("Sort|Broadcast", plan)


def test_substring_dedup_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, [(1, " one\ttwo a b\nthree\n"), (2, "a  b"), (3, None)]
    )
    assert collect_in_input_order(
        remove_repeated_passages(docs_df, 2), "kept_text"
    ) == [(" one\ttwo three\n",), ("",), (None,)]


@pytest.mark.parametrize("min_bytes", [12, 50])
def test_suffix_dedup_keeps_first_occurrence_and_removes_later_duplicates(
    spark, many_buckets, min_bytes
):
    docs_df = make_documents_df(spark, make_edge_case_corpus())
    output_columns = ["n_bytes", "n_removed", "removed_spans", "kept_bytes"]
    deduped_df = remove_later_copies(docs_df, min_bytes)
    assert collect_in_input_order(deduped_df, *output_columns) == list(
        remove_later_duplicate_bytes(make_edge_case_corpus(), min_bytes)
    )
    assert_preserves_columns(deduped_df, docs_df, output_columns)


def test_suffix_dedup_respects_document_boundaries_but_not_utf8_boundaries(spark):
    rows = [(1, "ab"), (2, "cd"), (3, "ab\ncd abcd"), (4, "xyé"), (5, "xyè")]
    actual = [
        text
        for (text,) in collect_in_input_order(
            remove_later_copies(make_documents_df(spark, rows, 1), 3), "kept_bytes"
        )
    ]
    assert actual == [b"ab", b"cd", b"ab\ncd abcd", "xyé".encode(), "è".encode()[1:]]


def test_suffix_dedup_handles_skew_from_a_frequent_phrase_in_distinct_contexts(
    spark, many_buckets, monkeypatch
):
    rows = [
        (i, f"{make_text(6, i)} {make_text(7, 999)} {make_text(6, -i - 500)}")
        for i in range(300)
    ]
    find_skewed_slots = suffix_dedup._crowded_slots
    skewed_slots = []

    def record_skewed_slots(*args):
        skewed_slots.append(find_skewed_slots(*args))
        return skewed_slots[0]

    monkeypatch.setattr(suffix_dedup, "_crowded_slots", record_skewed_slots)
    deduped_df = remove_later_copies(make_documents_df(spark, rows))
    assert len(skewed_slots[0])
    assert collect_in_input_order(deduped_df, "n_removed") == [
        (n_removed,) for _, n_removed, _, _ in remove_later_duplicate_bytes(rows, 50)
    ]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_later_copies])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_empty_or_null_input(spark, operator, rows):
    assert collect_in_input_order(
        operator(make_documents_df(spark, rows)), "n_removed"
    ) == [(0,)] * len(rows)


@settings(deadline=None, database=None)
@given(
    st.text("ab\x00é", min_size=1, max_size=60), st.integers(1, 20), st.integers(1, 5)
)
def test_suffix_array_and_longest_previous_factors_match_brute_force(
    text, depth, document_length
):
    data = text.encode() + b"\xff" * depth
    starts = np.arange(len(data) - depth + 1)
    suffixes, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    positions = suffixes // document_length
    pairwise_lcp = np.array(
        [
            [len(os.path.commonprefix([left, right])) for right in prefixes]
            for left in prefixes
        ]
    )
    expected = list((pairwise_lcp * (positions < positions[:, None])).max(axis=1))
    assert list(longest_previous_factors(positions, lcp)) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab \t\n\x00\x1cé", max_size=40), min_size=1, max_size=8
    )
)
def test_word_splitting_and_hashing_are_consistent_with_bytes_split(texts):
    block = TextBlock(pa.array(["skipped", *texts], pa.string())[1:])
    word_spans = block.words()
    expected = [(text or "").encode().split() for text in texts]
    assert list(word_spans.counts) == [len(words) for words in expected]
    pairs = set(
        zip(
            sum(expected, []),
            block.hashes(word_spans.starts, word_spans.lengths),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_block_slices_cover_each_row_once_without_splitting_long_texts():
    assert block_slices(pa.array(["aa", None, "b" * 50, "c", "d"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]
