"""Tests for the corpus pipeline and production queries, using the sample corpus and synthetic rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallystar.llm import queries
from tallystar.llm.frames import stored
from tests.llm.corpus import (
    replace_words,
    make_edge_case_corpus,
    make_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def write_corpus(spark, data_dir, rows, labels=()):
    records = [
        (doc_id, text, None, f"source {len(text) % 2}" if text else None, None)
        for doc_id, text in rows
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        records,
    )
    with_conflicting_columns(docs_df).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_the_previous_stage_output(spark, tmp_path):
    labelled_rows = [
        (1_000 + i, make_text(30, 200 + i) + " idiot" * (i % 3 == 0)) for i in range(90)
    ]
    original = make_text(99, 401)
    injected_rows = [
        (1, f"{make_text(40, 400)} idiot"),
        (2, original),
        (3, replace_words(original, 1, 1)),
        (4, "jo@example.org"),
    ]
    labels = [
        (doc_id, 1, int(text.endswith("idiot"))) for doc_id, text in labelled_rows
    ]
    rows = labelled_rows + injected_rows + make_edge_case_corpus()
    data_dir = write_corpus(spark, tmp_path, rows, labels)
    docs_df = queries.read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, data_dir))
        stage_outputs[name] = docs_df.collect()
        assert name == "packing" or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS

    non_toxic_rows = [
        (doc_id, text) for doc_id, text in rows if "idiot" not in (text or "")
    ]
    assert Counter(row[:2] for row in stage_outputs["toxicity"]) == Counter(
        non_toxic_rows
    )
    deduped_by_id = {row.doc_id: row for row in stage_outputs["near_dedup"]}
    assert {2, 4, 12} <= set(deduped_by_id) and not {3, 14} & set(deduped_by_id)
    (masked_row,) = set(stage_outputs["pii"]) - set(stage_outputs["near_dedup"])
    assert (masked_row.doc_id, masked_row.n_chars) == (4, 14)
    assert re.fullmatch(r"\w\w@(?!example)\w{7}\.org", masked_row.text)
    sample_counts = Counter(stage_outputs["mixing"])
    assert (
        set(sample_counts) <= set(stage_outputs["pii"])
        and 1 < max(sample_counts.values()) <= 3
    )
    first_segment_counts = Counter(
        segment.doc_id for segment in stage_outputs["packing"] if segment.start == 0
    )
    assert first_segment_counts == Counter(
        row.doc_id for row in stage_outputs["mixing"]
    )
    assert all(segment.mix_part is not None for segment in stage_outputs["packing"])


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_query_checksums_match_operator_output(spark, tmp_path):
    passage = make_text(35, 1)
    data_dir = write_corpus(
        spark, tmp_path, [(1, f" a\n\tb {passage}"), (2, f"{passage} é"), (3, None)]
    )

    def compute_digests(*texts):
        return {
            doc_id: hashlib.sha256(text.encode()).hexdigest()
            for doc_id, text in enumerate(texts, 1)
        }

    assert dict(
        collect_rows(queries.substring_dedup(spark, data_dir), "doc_id", "kept_sha256")
    ) == compute_digests("a b", "é", "")
    suffix_digests = dict(
        collect_rows(
            queries.suffix_array_dedup(spark, data_dir), "doc_id", "kept_sha256"
        )
    )
    assert suffix_digests == compute_digests(f" a\n\tb {passage}", " é", "")
    segments_df = queries.harmonic_packing(spark, data_dir).filter("doc_id = 3")
    assert collect_rows(segments_df, "start", "length", "ids_crc32", "doc_tokens") == [
        (0, 1, zlib.crc32(bytes(4)), 1)
    ]


def test_quality_model_does_not_train_on_held_out_labels(
    spark, sample_tables, tmp_path
):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    ground_truth = dict(collect_rows(labels_df, "doc_id", "quality"))
    held_out_ids = [
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped_quality = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(sample_tables / "documents.parquet")
    scored_rows = queries.rule_ensemble_quality(spark, tmp_path).collect()
    eval_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in ground_truth
    ]
    assert {row.doc_id for row in eval_rows} == set(held_out_ids)
    assert sum(
        row.predicted == ground_truth[row.doc_id] for row in eval_rows
    ) >= 0.95 * len(eval_rows)
    assert sum(
        abs(row.score - ground_truth[row.doc_id]) for row in eval_rows
    ) <= 0.05 * len(eval_rows)


@pytest.fixture(scope="module")
def larger_sample(sample_tables):
    return sample_tables.with_name("sf0.1")


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, larger_sample, tmp_path
):
    labels_df = queries.read_table(spark, larger_sample, "labels")
    labels_df.filter("doc_id % 4 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(larger_sample / "documents.parquet")
    eval_df = queries.chained_toxicity(spark, tmp_path).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(eval_df, "toxic", "is_toxic"))
    assert confusion_matrix[1, True] >= 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix[0, False]
