"""Small test corpora. All texts, people and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row given_text key turn size slice spans cut digest doc_order text_hash node component document
retries score statistics categories toxicity kept n_removed n_links class_id position target start SIZE.of""".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghiklmnoöprstuж", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def make_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, -seed - 1_000),
    ):
        tokens[index] = word
    return " ".join(tokens)


def make_edge_case_corpus() -> list[Document]:
    """Build a corpus of edge cases.

    Covers duplicate texts, rows and IDs, shared passages, nulls, unusual whitespace, and empty, repetitive and
    long texts.
    """
    passage = make_text(60, 1)
    duplicate_text = make_text(80, 2)
    return [
        (9, f"{make_text(20, 3)} {passage}\n{make_text(5, 4)}"),
        (-4, f"{passage} {make_text(40, 5)}"),
        (11, "\t".join(passage.split()[:40]) + " \r\n"),
        (12, duplicate_text),
        (13, duplicate_text),
        (13, duplicate_text),
        (13, make_text(50, 6)),
        (14, replace_words(duplicate_text, 1, 7)),
        (15, f"{make_text(45, 8)} and again {make_text(45, 8)}"),
        (None, make_text(50, 9)),
        (None, f"{make_text(50, 9)} {passage}"),
        (16, None),
        (None, None),
        (17, ""),
        (18, " \n\x0b\x0c "),
        (19, "no break\x00 \U0001f332"),
        (20, "la " * 300),
        (21, "x" * 5_000),
        (22, "x" * 70),
        (2**40, f"{make_text(30_000, 10)} {passage}"),
        *[
            (
                100 + index,
                f"{make_text(9, 50 + index)} {' '.join(passage.split()[:7])} {index}",
            )
            for index in range(40)
        ],
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with the input row index as ``number``, plus conflicting columns."""
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    docs = make_df(spark, "number long, doc_id long, text string", indexed_rows)
    return with_conflicting_columns(docs.repartition(partitions, "number"))


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (ID, vector, label) rows, with the same extra columns as ``make_documents_df``."""
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return with_conflicting_columns(
        make_df(
            spark,
            "number long, vec_id long, embedding array<double>, label int",
            indexed_rows,
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_in_input_order(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in input row order."""
    return [
        tuple(row)[1:]
        for row in sorted(
            result_df.select("number", *columns).collect(), key=lambda row: row.number
        )
    ]


def assert_preserves_columns(
    result_df: DataFrame, input_df: DataFrame, output_columns: Sequence[str]
) -> None:
    """Assert that ``result_df`` has the input columns that were not replaced, followed by ``output_columns``."""
    passthrough_dtypes = [
        column for column in input_df.dtypes if column[0] not in output_columns
    ]
    assert result_df.dtypes[: len(passthrough_dtypes)] == passthrough_dtypes
    assert result_df.columns[len(passthrough_dtypes) :] == list(output_columns)
