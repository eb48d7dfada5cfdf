"""Labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.frames import bounded_sample, stored

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the distinct texts and their labels for a deterministic sample of at most ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and one 0/1 column per label. Label rows containing a null are dropped. Conflicting labels
    for the same id or text resolve to 1. A null text is treated as empty.
    """
    label_columns = [name for name in labels.columns if name != "doc_id"]
    max_label_exprs = [
        F.max(F.col(name).cast("int")).alias(name) for name in label_columns
    ]
    sample = bounded_sample(
        labels.dropna().groupBy("doc_id").agg(*max_label_exprs), max_examples, "doc_id"
    )
    # The sample is bounded, so broadcast it to avoid shuffling texts outside the sample.
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return stored(examples.groupBy("text").agg(*max_label_exprs))
