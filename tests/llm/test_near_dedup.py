"""Tests for DartMinHash signatures and for near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallystar.llm import components, near_dedup
from tallystar.llm.darts import WeightedSets, dart_minhash
from tallystar.llm.near_dedup import near_duplicate_classes
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    replace_words,
    collect_in_input_order,
    make_edge_case_corpus,
    make_text,
)
from tests.support import make_df, collect_rows


def shingles(text):
    words = (text or "").encode().split()
    if not words:
        return Counter([text or ""])
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(rows):
    counts = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    sizes = [counter.total() for counter in counts]
    for a, b in combinations(range(len(rows)), 2):
        intersection = sum(
            min(counts[a][shingle], counts[b][shingle])
            for shingle in counts[a].keys() & counts[b].keys()
        )
        if 5 * intersection >= 4 * (sizes[a] + sizes[b] - intersection):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return clusters


def assert_clusters_match(result_df, rows):
    actual = collect_in_input_order(result_df, "class_id", "class_size", "kept")
    assert len(actual) == len(rows)
    for i, members in enumerate(brute_force_clusters(rows)):
        min_doc_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        assert actual[i][:2] == (min_doc_id, len(members))
        assert [rows[member][0] for member in members if actual[member][2]] == [
            min_doc_id
        ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 1], [1, 1, 1, 9]),
        ([0.2, 3.5, 40.0], [0.7, 3.0, 25.0]),
        ([1] * 900, [1, 2] * 450),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    elements = np.random.default_rng(1).integers(2**64, size=len(one), dtype=np.uint64)
    sets = WeightedSets(
        np.tile(elements, 2), np.array(one + other), np.array([len(one), 0, len(one)])
    )
    first_signature, empty_signature, second_signature = dart_minhash(sets, 4_000)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (first_signature == second_signature).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert np.isfinite(first_signature).all() and np.isinf(empty_signature).all()


def test_clusters_match_brute_force_on_edge_cases_chains_and_threshold_pairs(spark):
    chain = [make_text(100, 20)]
    for step in range(4):
        chain.append(replace_words(chain[-1], 2, step))
    words = make_text(14, 21).split()
    extra_texts = [
        *chain,
        *(" ".join(words[:count]) for count in (14, 12, 10)),
        "a b",
        "a\nb ",
        "b a",
        "la " * 100,
    ]
    rows = make_edge_case_corpus() + list(enumerate(extra_texts, 500))
    docs_df = make_documents_df(spark, rows)
    result_df = near_duplicate_classes(docs_df)
    assert_clusters_match(result_df, rows)
    assert_preserves_columns(result_df, docs_df, ["class_id", "class_size", "kept"])


def test_slicing_a_candidate_group_preserves_clusters(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(near_dedup, "TEXTS_PER_SLICE", 8)
    variants = [
        replace_words(make_text(120, 30), 3 * (variant > 0), variant)
        for variant in range(12)
    ]
    texts = [
        replace_words(variants[variant], 1, 100 + i)
        for i, variant in enumerate([0] * 30 + list(range(12)) * 3)
    ]
    rows = list(enumerate(texts))
    assert 3 < len({min(members) for members in brute_force_clusters(rows)}) < 30
    assert_clusters_match(near_duplicate_classes(make_documents_df(spark, rows)), rows)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("edges_per_task", [5, 1_000])
def test_connected_components_match_for_single_and_multiple_tasks(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    edges_df = make_df(
        spark, "a long, b long", [(node, node + 2) for node in range(20)] + [(50, 50)]
    ).repartition(3)
    labels = dict(collect_rows(components.components(edges_df)))
    groups = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert groups == {
        frozenset(range(0, 22, 2)),
        frozenset(range(1, 22, 2)),
        frozenset([50]),
    }
