"""Tests for mixing sources according to weight schedules."""

from __future__ import annotations

from collections import Counter

import pytest

from tallystar.llm.curriculum import mix_sources, plan_curriculum, build_ramp_schedules
from tallystar.session import temporary_settings
from tests.llm.corpus import (
    assert_preserves_columns,
    make_edge_case_corpus,
    make_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def make_ten_word_documents(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, make_text(10, doc_id), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    """With a 1,000-word budget, source a is capped immediately and b only after receiving its share of a's excess."""
    docs = make_ten_word_documents(spark, a=1, b=12, c=77, unscheduled=10)
    schedules = make_df(
        spark,
        SCHEDULE_SCHEMA,
        [("a", [3.0]), ("b", [4.0, None]), ("c", [-1.0, 2.0, 0.0]), ("absent", [9.0])],
    )
    planned = plan_curriculum(docs, schedules).collect()
    targets = {row.source: row.target for row in planned}
    assert targets == pytest.approx({"a": 30, "b": 360, "c": 610, "unscheduled": 0})
    sampled_words = {
        source: sum(row.taken for row in planned if row.source == source)
        for source in targets
    }
    assert sampled_words == pytest.approx(targets)
    assert {row.taken for row in planned if row.source == "c"} == {0, 10}


def test_positions_follow_inverse_cdf_of_schedule(spark, as_on_a_cluster):
    docs = make_ten_word_documents(spark, flat=20, rising=10, late=30)
    schedules = make_df(
        spark,
        SCHEDULE_SCHEMA,
        [("flat", [1.0]), ("rising", [0.0, 2.0]), ("late", [0.0, 0.0, 4.0])],
    )
    stream = collect_rows(mix_sources(docs, schedules), "position", "source", "doc_id")
    assert [row[0] for row in stream] == sorted(row[0] for row in stream)
    quantiles = [(index + 0.5) / 20 for index in range(20)]
    inverse_cdfs = {
        "flat": lambda q: q,
        "rising": lambda q: q**0.5,
        "late": lambda q: (1 + q**0.5) / 2,
    }
    for name, inverse_cdf in inverse_cdfs.items():
        assert [
            position for position, source, _ in stream if source == name
        ] == pytest.approx(list(map(inverse_cdf, quantiles)))
    rising_doc_ids = [doc_id for _, source, doc_id in stream if source == "rising"]
    assert rising_doc_ids[:10] == rising_doc_ids[10:]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "", source) for source in (None, "\U0001f332", "～", "b", "B", "", "b")],
    )
    means = {
        source: sum(weights) / 2
        for source, weights in collect_rows(build_ramp_schedules(docs, [1, 2, 3]))
    }
    assert means == {"": 1, "B": 2, "b": 3, "～": 1, "\U0001f332": 2, None: 3}


def test_edge_case_plan_is_independent_of_partitioning(spark, as_on_a_cluster):
    rows = [
        (*row, ["hot", None, "hot", "cold"][(row[0] or 0) % 4])
        for row in make_edge_case_corpus()
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    schedules = make_df(
        spark, SCHEDULE_SCHEMA, [("hot", [1.0]), (None, [1.0, 5.0]), ("cold", [2.0])]
    )
    result = plan_curriculum(docs, schedules)
    assert_preserves_columns(
        result, docs, ["size", "source_size", "target", "taken", "positions"]
    )
    planned = result.collect()
    assert Counter((row.doc_id, row.text, row.source) for row in planned) == Counter(
        rows
    )
    assert all(
        row.size == len((row.text or "").encode().split()) and row.taken <= 3 * row.size
        for row in planned
    )
    assert all(not row.positions for row in planned if not row.size)
    for source in ("hot", None, "cold"):
        source_rows = [row for row in planned if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        repartitioned_plan = plan_curriculum(docs.repartition(5), schedules).collect()
    assert sorted(map(repr, repartitioned_plan)) == sorted(map(repr, planned))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_stream(spark, rows):
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    assert mix_sources(docs, build_ramp_schedules(docs, [1, 2, 3])).collect() == []
