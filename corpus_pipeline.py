"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its output is written as Parquet
to the cluster's checkpoint directory and read back by the next stage, so an executor failure only recomputes part of
one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.curriculum import mix_sources, build_ramp_schedules
from tallystar.llm.frames import stored
from tallystar.llm.near_dedup import near_duplicate_classes
from tallystar.llm.packing import pack_documents
from tallystar.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    surrogate_key,
    tokenizer_file,
    toxicity_chain,
)
from tallystar.llm.surrogates import replace_personal_data
from tallystar.session import build_session
from tallystar.sources.scratch import release, release_all

# Output columns of every stage except the last. Any other input columns are dropped.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by a toxicity chain fitted on the corpus labels."""
    return (
        toxicity_chain(spark, sf_dir)
        .score(docs)
        .filter("NOT is_toxic")
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row for the lowest document id in each cluster."""
    return near_duplicate_classes(docs).filter("kept").select(DOCUMENT_COLUMNS)


def replace_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified documents. No rows are dropped."""
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        replace_personal_data(docs, surrogate_key(spark))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into training order. Each document appears up to three times; those with no words are dropped."""
    return mix_sources(docs, build_ramp_schedules(docs, SOURCE_WEIGHTS)).select(
        DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the document chunks with their token ids.

    Spark does not read files in filename order, so each chunk records the part number of its input file as
    ``mix_part``. Sorting sequences by their minimum ``mix_part`` and then by id restores the curriculum order.
    """
    mix_part = F.regexp_extract(F.input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "int"
    )
    return pack_documents(
        docs.withColumn("mix_part", mix_part),
        tokenizer_file(),
        carry=["doc_id", "mix_part"],
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the ``documents`` table in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
        release(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.corpus).write.parquet(args.output, compression="zstd")
    finally:
        release_all(spark)


if __name__ == "__main__":
    main()
