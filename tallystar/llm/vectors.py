"""Validate embedding columns and convert them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.llm.texts import combine_chunks


def is_valid_embedding(embedding: Column | str) -> Column:
    """Return false for vectors that are null, empty or all zeros, or that have a null or non-finite component."""
    all_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(embedding, lambda value: value != 0), F.lit(False)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix of doubles with one row per vector, zero-padded to ``dimensions``."""
    vectors = combine_chunks(column)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def to_normalized_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return ``to_matrix`` with L2-normalized rows, so that their dot products are cosine similarities."""
    matrix = to_matrix(column, dimensions)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
