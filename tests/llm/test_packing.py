"""Exact round-trip tests for tokenization and harmonic sequence packing."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm.packing import HarmonicClasses, assemble_sequences, pack_documents
from tallystar.llm.queries import tokenizer_file
from tallystar.llm.tokens import Encoder
from tests.llm.corpus import make_documents_df, make_edge_case_corpus, make_text

FRAGMENTS = [
    *" \n\t\r.,!#' \u0085 　\x1cé漢7",
    "  ",
    "the",
    "It",
    "'s",
    "'ll",
    "<|endoftext|>",
    "\U0001f332",
]


@cache
def both_encoders(name):
    path = Path(tokenizer_file()).with_name(name)
    return Tokenizer.from_file(str(path)), Encoder(path.read_text(encoding="utf-8"))


def reference_token_ids(text, name="byte_bpe_50k.json"):
    return both_encoders(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    token_ids, token_counts = both_encoders(name)[1].encode(
        pa.array(texts, pa.string())
    )
    expected = [reference_token_ids(text, name) for text in texts]
    assert (token_ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize(
    "classes", [HarmonicClasses(), HarmonicClasses(10, (1, 2, 3), max_padding=10)]
)
def test_packs_every_token_exactly_once_without_gaps(spark, classes):
    segments_df = pack_documents(
        make_documents_df(spark, make_edge_case_corpus()),
        tokenizer_file(),
        classes,
        carry=["number", "row", "start"],
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(segments_df).collect()
    }
    unpacked = defaultdict(list)
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.start):
        assert segment.start == len(unpacked[segment.number])
        token_ids = np.frombuffer(sequences[segment.sequence_id].ids, "<u4")
        unpacked[segment.number] += token_ids[
            segment.offset : segment.offset + segment.length
        ].tolist()
    assert unpacked == {
        i: [*reference_token_ids(text), 0]
        for i, (_, text) in enumerate(make_edge_case_corpus())
    }
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * classes.capacity
        for row in sequences.values()
    )


def test_sequences_have_one_size_class_fixed_segment_count_and_low_padding(spark):
    rows = [(i, make_text(i, i)) for i in range(500)]
    sequences = assemble_sequences(
        pack_documents(make_documents_df(spark, rows, 8), tokenizer_file())
    ).collect()
    segment_counts = HarmonicClasses().per_sequence
    underfilled_classes = []
    for sequence in sequences:
        (count,) = {
            max(count for count in segment_counts if count * length <= 1024)
            for length in sequence.lengths
        }
        underfilled_classes += [count] * (len(sequence.lengths) != count)
    assert len(underfilled_classes) == len(set(underfilled_classes))
    assert sum(sum(sequence.lengths) for sequence in sequences) > 0.97 * 1024 * len(
        sequences
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(make_documents_df(spark, []), tokenizer_file()).collect() == []
    )
