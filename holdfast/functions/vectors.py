"""Process array columns as NumPy matrices, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, lit, sqrt


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty batch of equal-length vectors to a matrix with one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array of doubles with one vector per row."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(
        offsets, np.asarray(matrix, dtype=np.float64).ravel()
    )


def map_vectors(
    vectors: Column | str, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply `transform` to each batch as a matrix. It must preserve row count and order."""

    @arrow_udf("array<double>")
    def transform_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(transform(to_matrix(batch)))

    return transform_batch(vectors)


def l2_norm(vectors: Column | str) -> Column:
    """Return the Euclidean norm of each vector."""
    return sqrt(aggregate(vectors, lit(0.0), lambda acc, x: acc + x * x))
