"""Helpers that convert embeddings to matrices for double-precision cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(column: str = "embedding") -> Column:
    """Check that the vector is non-null, finite and non-zero. The result is never null."""
    is_finite = forall(column, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(column, lambda x: x != 0), lit(False))


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a matrix of L2-normalised rows."""
    matrix = to_scaled_matrix(vectors)
    return matrix / row_norms(matrix)[:, None]
