"""Score toxicity with a chain of linear classifiers, one per category.

See Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification", 2011. Each classifier
uses a text's terms and the probabilities from the preceding classifiers as features. It is trained on *out-of-fold*
probabilities, so its weights reflect how those classifiers perform on unseen texts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import (
    counts_to_offsets,
    distinct_and_duplicate_masks,
    hash_with_index,
    counts_to_segment_ids,
    concat_ranges,
)
from tallystar.llm.frames import (
    blockwise_udf,
    prefix_input_columns,
    restore_input_columns,
)
from tallystar.llm.logistic import Features, LogisticModel, fit_logistic
from tallystar.llm.texts import TextBlock, iter_blocks, combine_chunks

log = logging.getLogger(__name__)

# English keywords used to categorize texts that are already annotated as toxic.
CATEGORY_CUES = {
    "profanity": ("asshole", "bastard", "bitch", "crap", "damn", "fuck", "shit"),
    "threat": ("beat", "die", "hurt", "kill", "murder", "shoot", "stab"),
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Word prefixes of these byte lengths also count as terms, so the classifiers generalize to unseen word forms.
_STEM_BYTES = (4, 5)
_IS_LETTER_OR_DIGIT = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)
# UTF-8 lead byte and sequence length for Latin-1 symbols, and for general punctuation and symbols.
_MULTIBYTE_PUNCTUATION = {0xC2: 2, 0xE2: 3}
_LOOKUP_BITS = 20
# Added to the word count to smooth the term frequencies of very short texts.
_PRIOR_WORDS = 20
# Word count cap when normalizing terms that are rare in clean texts, so that long texts do not dilute them.
_UNDILUTED_WORDS = 100

# A candidate term must occur in at least this many toxic examples, with at least this lift over clean examples.
_MIN_TOXIC_EXAMPLES = 3
_MIN_LIFT = 4
# Minimum ratio of toxic to clean examples for a term to count as unambiguous.
_UNAMBIGUOUS_ODDS = 50


class Vocabulary(NamedTuple):
    """The sorted hashes of the terms used as features by a classifier chain."""

    terms: np.ndarray
    is_unambiguous: np.ndarray


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain with one model per category, in prediction order."""

    vocabulary: Vocabulary
    links: Mapping[str, LogisticModel]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score the full text of each document, without a shuffle. Returns every input row, with:

        - ``toxicity``: the probability of the last category, and ``is_toxic``: whether it is at least ``threshold``;
        - ``categories``: a struct with the probability of every category.

        Null and empty texts are scored as texts with no toxic terms. Identical texts get identical scores. Other
        columns pass through and do not affect the score.
        """
        vocabulary, models = self.vocabulary, self.links

        def run_chain(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts, vocabulary)
            probabilities = []
            for model in models.values():
                probabilities.append(model.predict(features))
                features = features.with_dense(probabilities[-1])
            return pa.StructArray.from_arrays(probabilities, list(models))

        chain_udf = blockwise_udf(
            run_chain, ", ".join(f"`{name}` double" for name in models)
        )
        scored = prefix_input_columns(docs, categories=chain_udf("text"))
        toxicity = F.col("categories")[list(models)[-1]]
        scored = scored.withColumns(
            {"toxicity": toxicity, "is_toxic": toxicity >= threshold}
        )
        return restore_input_columns(scored, "toxicity", "is_toxic", "categories")


def with_cued_categories(
    examples: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_CUES
) -> DataFrame:
    """Derive category labels from the ``toxic`` label: a toxic example gets each category with a matching keyword."""

    def build_pattern(words: Sequence[str]) -> str:
        return r"(?iU)\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"

    is_toxic = F.col("toxic") == 1
    return examples.withColumns(
        {
            name: (is_toxic & F.col("text").rlike(build_pattern(words))).cast("int")
            for name, words in keywords.items()
        }
    )


def fit_toxicity_chain(
    examples: DataFrame,
    categories: Sequence[str],
    folds: int = 5,
    max_terms: int = 20_000,
) -> ToxicityChain:
    """Fit one classifier per label column in ``categories``, in order. The overall label should come last.

    ``examples`` is a bounded sample from ``sample_labelled_examples``. Spark counts its terms and selects at most
    ``max_terms``; only these terms are used to fit the classifiers. A category with no positive examples gets a
    probability near 0. A warning is logged if no category has positive examples.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs a category and at least two folds.")
    vocabulary = _build_vocabulary(
        examples.select("text", F.greatest(F.lit(0), *categories).alias("toxic")),
        max_terms,
    )
    if not len(vocabulary.terms):
        log.warning(
            "The examples show no toxic terms, so the chain can tell nothing from a text's words."
        )
    features, labels = _collect_features(examples, categories, vocabulary)
    fold_ids = np.arange(len(labels)) % folds
    models = {}
    for category, label in zip(categories, labels.T):
        models[category] = fit_logistic(features, label)
        oof_predictions = np.zeros(len(label))
        if category != categories[-1]:
            for held_out in (fold_ids == fold for fold in range(folds)):
                oof_predictions[held_out] = fit_logistic(
                    features.rows(~held_out), label[~held_out]
                ).predict(features)[held_out]
        features = features.with_dense(oof_predictions)
    return ToxicityChain(vocabulary, models)


def _build_vocabulary(examples: DataFrame, max_terms: int) -> Vocabulary:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            row_ids, hashes, _ = _hash_terms(block["text"])
            is_distinct, _ = distinct_and_duplicate_masks(
                hash_with_index(hashes, row_ids)
            )
            terms, inverse, doc_counts = np.unique(
                hashes[is_distinct], return_inverse=True, return_counts=True
            )
            toxic = np.bincount(
                inverse[block["toxic"].to_numpy()[row_ids[is_distinct]] > 0],
                minlength=len(terms),
            )
            yield pa.record_batch(
                {
                    "term": terms.view(np.int64),
                    "toxic": toxic,
                    "clean": doc_counts - toxic,
                }
            )

    total_toxic, total_clean = examples.agg(
        F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)
    ).first()
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = (
        examples.mapInArrow(
            count_document_frequencies, "term long, toxic long, clean long"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic >= _MIN_TOXIC_EXAMPLES)
            & (toxic * total_clean >= _MIN_LIFT * clean * total_toxic)
        )
        .orderBy(F.desc(toxic / (clean + 1)), "term")
        .take(max_terms)
    )
    hashes, toxic_counts, clean_counts = np.array(candidates, np.int64).reshape(-1, 3).T
    terms, order = np.unique(hashes.astype(np.uint64), return_index=True)
    return Vocabulary(terms, (toxic_counts >= _UNAMBIGUOUS_ODDS * clean_counts)[order])


def _collect_features(
    examples: DataFrame, categories: Sequence[str], vocabulary: Vocabulary
) -> tuple[Features, np.ndarray]:
    """Collect the features and labels of the examples to the driver, sorted by text hash."""

    def featurize(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts, vocabulary)
        entries = pa.StructArray.from_arrays(
            [features.terms, features.values], ["term", "value"]
        )
        offsets = pa.array(
            counts_to_offsets(np.bincount(features.owners, minlength=len(texts))),
            pa.int32(),
        )
        sparse_rows = pa.ListArray.from_arrays(offsets, entries)
        return pa.StructArray.from_arrays(
            [sparse_rows, features.dense[:, 0]], ["entries", "length"]
        )

    features_col = blockwise_udf(
        featurize, "entries array<struct<term: long, value: double>>, length double"
    )("text")
    columns = [
        features_col.alias("features"),
        F.array(*categories).alias("labels"),
        F.xxhash64("text").alias("order"),
    ]
    table = examples.select(columns).toArrow().sort_by("order")
    sparse_rows, lengths = combine_chunks(table["features"]).flatten()
    entries = [values.to_numpy() for values in sparse_rows.flatten().flatten()]
    row_ids = counts_to_segment_ids(sparse_rows.value_lengths().to_numpy())
    features = Features(
        row_ids, *entries, len(vocabulary.terms), lengths.to_numpy()[:, None]
    )
    return features, combine_chunks(table["labels"]).flatten().to_numpy().reshape(
        len(table), len(categories)
    )


def _extract_features(column: pa.Array, vocabulary: Vocabulary) -> Features:
    """Compute the log-scaled frequency per 100 words of each vocabulary term, and the log-scaled text length."""
    terms = vocabulary.terms
    row_ids, hashes, word_counts = _hash_terms(column)
    prefix_filter = np.zeros(1 << _LOOKUP_BITS, bool)
    prefix_filter[terms >> 64 - _LOOKUP_BITS] = True
    candidates = np.flatnonzero(
        prefix_filter[(hashes >> 64 - _LOOKUP_BITS).view(np.int64)]
    )
    matches = candidates[np.isin(hashes[candidates], terms)]
    pairs, counts = np.unique(
        row_ids[matches] * len(terms) + np.searchsorted(terms, hashes[matches]),
        return_counts=True,
    )
    rows, columns = np.divmod(pairs, len(terms))
    lengths = np.minimum(
        word_counts[rows],
        np.where(vocabulary.is_unambiguous[columns], _UNDILUTED_WORDS, np.inf),
    )
    values = np.log2(1 + 100 * counts / (lengths + _PRIOR_WORDS))
    return Features(
        rows, columns, values, len(terms), np.log1p(word_counts)[:, None] / 10
    )


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and stem, and the word count of each text."""
    texts = TextBlock(pc.utf8_lower(column))
    texts.data = texts.data.copy()
    for lead_byte, length in _MULTIBYTE_PUNCTUATION.items():
        symbol_starts = np.flatnonzero(texts.data[:-length] == lead_byte)
        texts.data[
            concat_ranges(symbol_starts, np.full(len(symbol_starts), length))
        ] = ord(" ")
    words = texts.words(_IS_LETTER_OR_DIGIT)
    row_ids = [counts_to_segment_ids(words.counts)]
    hashes = [texts.hashes(words.starts, words.lengths)]
    for stem_length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= stem_length)
        row_ids.append(row_ids[0][word_indices])
        hashes.append(
            ~texts.hashes(
                words.starts[word_indices], np.full(len(word_indices), stem_length)
            )
        )
    return np.concatenate(row_ids), np.concatenate(hashes), words.counts
