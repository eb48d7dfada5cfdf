"""Queries that run each corpus operator with its production parameters on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.curriculum import plan_curriculum, build_ramp_schedules
from tallystar.llm.embedding_dedup import near_duplicate_vectors
from tallystar.llm.examples import sample_labelled_examples
from tallystar.llm.near_dedup import near_duplicate_classes
from tallystar.llm.neighbours import fit_hashing, nearest_neighbours
from tallystar.llm.packing import pack_documents
from tallystar.llm.quality import fit_rule_ensemble
from tallystar.llm.substring_dedup import remove_repeated_passages
from tallystar.llm.suffix_dedup import remove_later_copies
from tallystar.llm.surrogates import replace_personal_data
from tallystar.llm.texts import WHITESPACE_CHARS
from tallystar.llm.toxicity import (
    CATEGORY_CUES,
    ToxicityChain,
    fit_toxicity_chain,
    with_cued_categories,
)
from tallystar.sources import files
from tallystar.sources.scratch import release

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3

# Spark config holding the secret key for PII surrogates. Spark redacts configs with "secret" in their name from logs.
SURROGATE_SECRET = "spark.tallystar.surrogates.secret"


def read_table(spark: SparkSession, folder: files.PathLike, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a corpus folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def tokenizer_file(folder: files.PathLike | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return files.join(folder, "byte_bpe_50k.json")


def surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key from the ``SURROGATE_SECRET`` config, or None if it is unset or empty."""
    return spark.conf.get(SURROGATE_SECRET, "").encode() or None


def toxicity_chain(spark: SparkSession, folder: files.PathLike) -> ToxicityChain:
    """Fit a classifier chain for the cue-based categories and the overall label on the labelled documents."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    examples = sample_labelled_examples(read_table(spark, folder, "documents"), labels)
    chain = fit_toxicity_chain(
        with_cued_categories(examples), [*CATEGORY_CUES, "toxic"]
    )
    release(examples)
    return chain


def curriculum_mix(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Plan each document's sampled word count and curriculum positions as source weights ramp towards 1, 2 and 3."""
    docs = read_table(spark, folder, "documents")
    plan_df = plan_curriculum(
        docs, build_ramp_schedules(docs, SOURCE_WEIGHTS), volume=1.0, max_epochs=3
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def substring_dedup(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Remove repeated 35-word windows and return each document's removed spans and a hash of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), f"[{WHITESPACE_CHARS}]+", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def suffix_array_dedup(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return the removed spans and a hash of the remainder."""
    return remove_later_copies(
        read_table(spark, folder, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def harmonic_packing(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's placement and a checksum of its token ids."""
    return pack_documents(
        read_table(spark, folder, "documents"), tokenizer_file()
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def minhash_near_dedup(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    clusters_df = near_duplicate_classes(read_table(spark, folder, "documents"))
    return clusters_df.select("doc_id", "class_id", "class_size", "kept")


def multiprobe_neighbours(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours_df = nearest_neighbours(
        vectors,
        vectors.filter(F.col("vec_id") % 100 == 0),
        10,
        fit_hashing(vectors, 10),
    )
    return neighbours_df.select("query_id", "rank", "vec_id", "score")


def embedding_near_dedup(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Return each embedding's link count and connected component within its label, at cosine similarity 0.98."""
    components_df = near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )
    return components_df.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def rule_ensemble_quality(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Score each document's quality, holding out a fifth of the ids from training for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    examples = sample_labelled_examples(
        docs,
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", "quality"),
    )
    ensemble = fit_rule_ensemble(examples)
    release(examples)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return ensemble.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_surrogates(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Replace the PII in each document's text with surrogate values."""
    pseudonymized_df = replace_personal_data(
        read_table(spark, folder, "documents"), surrogate_key(spark)
    )
    return pseudonymized_df.select("doc_id", "text", "n_replaced", "replacements")


def chained_toxicity(spark: SparkSession, folder: files.PathLike) -> DataFrame:
    """Return each document's toxicity probability, overall and by category."""
    scored_df = toxicity_chain(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    return scored_df.select("doc_id", "toxicity", "is_toxic", "categories")
