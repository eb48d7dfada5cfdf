"""Tests for the quality and toxicity classifiers on held-out examples. The abusive and junk texts are synthetic."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallystar.llm import toxicity
from tallystar.llm.examples import sample_labelled_examples
from tallystar.llm.quality import Rule, RuleEnsemble, fit_rule_ensemble
from tallystar.llm.toxicity import fit_toxicity_chain, with_cued_categories
from tests.llm.corpus import (
    assert_preserves_columns,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_corpus,
    make_text,
    words,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, collect_rows

CATEGORIES = ["insult", "threat", "profanity", "toxic"]


def test_examples_are_bounded_distinct_and_labelled(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c"), (5, "d")]
    )
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(1, 0), (2, 1), (3, 0), (3, 0), (4, None), (None, 1)],
    )
    assert_same_rows(
        collect_rows(sample_labelled_examples(docs, labels)), [("a", 1), ("", 0)]
    )
    assert sample_labelled_examples(docs, labels, max_examples=1).count() == 1


class TestQuality:
    @staticmethod
    def labelled(seeds):
        junk_formatters = [
            " | ".join,
            lambda tokens: "!! ".join(tokens).upper(),
            lambda tokens: " ".join(tokens[:3] * 20),
        ]
        formatters = [" ".join] * 3 + junk_formatters
        return [
            (formatters[seed % 6](words(20 + seed % 50, seed)), int(seed % 6 < 3))
            for seed in seeds
        ]

    def test_sparse_ensemble_separates_junk_from_prose(self, spark):
        examples = make_df(spark, "text string, quality int", self.labelled(range(240)))
        ensemble = fit_rule_ensemble(examples, trees=8, lasso=0.01)
        texts, labels = zip(*self.labelled(range(1_000, 1_200)))
        scores = np.ravel(
            collect_in_input_order(
                ensemble.score(make_documents_df(spark, enumerate(texts))), "score"
            )
        )
        assert ((scores >= 0.5) == labels).mean() >= 0.97
        assert 0 < len(ensemble.weights) < 40
        assert len(str(ensemble).splitlines()) == len(ensemble.weights) + 1

    def test_compiled_rules_match_expected_scores_on_edge_cases(self, spark):
        short_lowercase_rule = Rule(
            (("upper_case_share", "<=", 1e-05), ("words", "<=", 50.0))
        )
        ensemble = RuleEnsemble(
            -1.0,
            {short_lowercase_rule: 2.0, Rule((("stutter_share", ">", 0.5),)): -3.0},
        )
        docs = make_documents_df(spark, make_edge_case_corpus())
        scored = ensemble.score(docs)
        texts = [text or "" for _, text in make_edge_case_corpus()]
        logits = [
            -1 + 2 * (len(text.encode().split()) <= 50) - 3 * (text == "la " * 300)
            for text in texts
        ]
        assert np.ravel(collect_in_input_order(scored, "score")) == pytest.approx(
            [1 / (1 + math.exp(-logit)) for logit in logits]
        )
        assert_preserves_columns(scored, docs, ["statistics", "score"])

    def test_statistics_match_expected_values(self, spark):
        scored = RuleEnsemble(0.0, {}).score(
            make_documents_df(spark, [(1, "no no no no.\n\nYES #1"), (2, None)])
        )
        (stats,), (null_text_stats,) = collect_in_input_order(scored, "statistics")
        assert (stats.words, stats.line_length, stats.finished_line_share) == (
            6,
            3,
            0.5,
        )
        assert (
            stats.top_word_share,
            stats.stutter_share,
            stats.distinct_word_share,
        ) == (3 / 6, 2 / 6, 4 / 6)
        assert (stats.upper_case_share, stats.symbol_share, stats.digit_share) == (
            3 / 20,
            1 / 20,
            1 / 20,
        )
        assert set(null_text_stats) == {0}

    @pytest.mark.parametrize(
        ("rows", "score"), [([], 0.5), ([("a", 1), ("b", 1)], 0.75)]
    )
    def test_score_is_constant_without_both_classes(self, spark, caplog, rows, score):
        ensemble = fit_rule_ensemble(make_df(spark, "text string, quality int", rows))
        assert ensemble.score(
            make_documents_df(spark, [(1, "text")])
        ).first().score == pytest.approx(score)
        assert ensemble.score(make_documents_df(spark, [])).collect() == []
        assert "score alike" in caplog.text


class TestToxicity:
    @staticmethod
    def labelled(seeds):
        suffixes = ["", "", "", "you idiot", "I will hurt you", "grumbler", "grumbling"]
        vocabulary = words(300, 0)
        texts = [
            " ".join(random.Random(seed).choices(vocabulary, k=10 + seed % 90))
            for seed in seeds
        ]
        return [
            (f"{text} {suffixes[seed % 7]}", int(seed % 7 > 2))
            for seed, text in zip(seeds, texts)
        ]

    @pytest.fixture(scope="class")
    @classmethod
    def examples(cls, spark):
        return with_cued_categories(
            make_df(spark, "text string, toxic int", cls.labelled(range(350)))
        )

    @pytest.fixture(scope="class")
    @classmethod
    def chain(cls, examples):
        return fit_toxicity_chain(examples, CATEGORIES)

    def test_predicts_categories_for_held_out_texts(self, spark, chain):
        seeds = range(1_001, 1_141)
        scored = chain.score(
            make_documents_df(spark, [(None, text) for text, _ in self.labelled(seeds)])
        )
        for seed, (is_toxic, probabilities) in zip(
            seeds, collect_in_input_order(scored, "is_toxic", "categories")
        ):
            assert [probability > 0.5 for probability in probabilities] == [
                seed % 7 == 3,
                seed % 7 == 4,
                False,
                seed % 7 > 2,
            ]
            assert is_toxic == (seed % 7 > 2)

    def test_detection_is_robust_to_case_punctuation_inflection_and_length(
        self, spark, chain
    ):
        texts = ["“YOU…IDIOT”", "such grumbles", make_text(20_000, 1) + " you idiot"]
        assert (
            collect_in_input_order(
                chain.score(make_documents_df(spark, enumerate(texts))), "is_toxic"
            )
            == [(True,)] * 3
        )

    def test_edge_cases_are_not_toxic_and_scoring_needs_no_shuffle(self, spark, chain):
        docs = make_documents_df(spark, make_edge_case_corpus())
        scored = chain.score(docs)
        assert collect_in_input_order(scored, "is_toxic") == [(False,)] * len(
            make_edge_case_corpus()
        )
        assert_preserves_columns(scored, docs, ["toxicity", "is_toxic", "categories"])
        plan = get_executed_plan(
            chain.score(make_df(spark, "text string", [("a",)])).filter("NOT is_toxic")
        )
        assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1

    def test_later_classifiers_train_on_out_of_fold_probabilities(
        self, examples, monkeypatch
    ):
        original_fit = toxicity.fit_logistic
        fit_calls = []

        def record_fit(features, labels):
            fit_calls.append((features, original_fit(features, labels)))
            return fit_calls[-1][1]

        monkeypatch.setattr(toxicity, "fit_logistic", record_fit)
        fit_toxicity_chain(examples, ["insult", "toxic"], folds=2)
        (
            (features, _),
            (_, even_holdout_model),
            (_, odd_holdout_model),
            (chained_features, final_model),
        ) = fit_calls
        assert chained_features.dense[0::2, -1] == pytest.approx(
            even_holdout_model.predict(features)[0::2]
        )
        assert chained_features.dense[1::2, -1] == pytest.approx(
            odd_holdout_model.predict(features)[1::2]
        )
        assert final_model.weights[-1] > 0

    def test_predicts_non_toxic_without_training_examples(self, spark, caplog):
        chain = fit_toxicity_chain(
            make_df(spark, "text string, insult int, toxic int", []),
            ["insult", "toxic"],
        )
        assert (
            collect_in_input_order(
                chain.score(make_documents_df(spark, [(1, "you idiot"), (2, None)])),
                "is_toxic",
            )
            == [(False,)] * 2
        )
        assert chain.score(make_documents_df(spark, [])).collect() == []
        assert "no toxic terms" in caplog.text
