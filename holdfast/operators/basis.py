"""Dimensionality reduction of text vectors using uncentred truncated SVD.

The right singular vectors of a matrix E are the eigenvectors of its Gram matrix E'E. Each task
computes a partial Gram matrix over its partition, so fitting takes one pass and only a
width-by-width matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from holdfast.functions.vectors import from_matrix, map_vectors, to_matrix
from holdfast.runtime import collect_bounded, create_local_dataframe

DIMENSIONS = 50
BASIS_SCHEMA = "component int, singular_value double, loadings array<double>"
MAX_WIDTH = 8_192

# Singular values up to this fraction of the largest are numerical noise in a rank-deficient matrix.
_RANK_TOLERANCE = 1e-6

# Floating-point error in a matrix product depends on the batch size. Rounding gives equal vectors
# equal projections.
_DECIMALS = 12


@dataclass(frozen=True)
class Basis:
    """The leading singular values, and a row of orthonormal loadings for each."""

    singular_values: np.ndarray
    loadings: np.ndarray

    def __len__(self) -> int:
        return len(self.singular_values)

    @classmethod
    def fit(cls, df: DataFrame, column: str, dimensions: int = DIMENSIONS) -> Basis:
        """Fit up to `dimensions` components; fewer if the vectors have a lower rank.

        Signs are normalized so that each component's largest-magnitude loading is positive.
        """
        gram = _gram_matrix(df.select(column))
        if not gram.any():
            return cls(np.zeros(0), np.zeros((0, 0)))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        singular_values = np.sqrt(eigenvalues.clip(min=0))[::-1][:dimensions]
        singular_values = singular_values[
            singular_values > _RANK_TOLERANCE * singular_values[0]
        ]
        loadings = eigenvectors.T[::-1][: len(singular_values)]
        largest = np.take_along_axis(
            loadings, abs(loadings).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(singular_values, loadings * np.sign(largest))

    @classmethod
    def from_table(cls, df: DataFrame) -> Basis:
        """Load a basis from a DataFrame produced by `to_table`."""
        rows = sorted(
            collect_bounded(df, MAX_WIDTH, "components"), key=lambda r: r.component
        )
        return cls(
            np.array([r.singular_value for r in rows]),
            np.array([r.loadings for r in rows]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per component, indexed from 0."""
        rows = zip(
            range(len(self)), self.singular_values.tolist(), self.loadings.tolist()
        )
        return create_local_dataframe(spark, rows, BASIS_SCHEMA)

    def project(self, vector_col: Column | str) -> Column:
        """Project each vector in a column onto the components."""
        if not len(self):
            return array().cast("array<double>")
        return map_vectors(vector_col, self.project_rows)

    def project_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Project each row of a NumPy matrix onto the components."""
        return (
            (matrix @ self.loadings.T).round(_DECIMALS) if len(self) else matrix[:, :0]
        )


def _gram_matrix(df: DataFrame) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch.column(0)) for batch in batches if len(batch))
        gram = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(gram):
            yield pa.record_batch(
                {"line": np.arange(len(gram)), "products": from_matrix(gram)}
            )

    gram_df = (
        df.mapInArrow(compute_partial_gram, "line bigint, products array<double>")
        .groupBy("line")
        .agg(Summarizer.sum(array_to_vector(col("products"))).alias("products"))
    )
    rows = sorted(
        collect_bounded(gram_df, MAX_WIDTH, "numbers in a vector"), key=lambda r: r.line
    )
    return np.array([row.products.toArray() for row in rows])
