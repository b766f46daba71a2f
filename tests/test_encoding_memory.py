"""Test that Python workers hold only a few megabytes of vectors, regardless of partition size."""

import numpy as np
from pyspark.sql.functions import col

from holdfast.functions.vectors import map_vectors
from holdfast.operators.encoders import encode


def test_encode_and_map_vectors_use_bounded_batches(spark):
    class BatchSizeEncoder:
        def encode(self, texts):
            return np.full((len(texts), 384), float(len(texts)))

    texts_df = (
        spark.newSession().range(0, 9_000, 1, 1).selectExpr("string(id) AS visit_text")
    )
    batch_size_col = map_vectors(
        "embedding", lambda matrix: np.full((len(matrix), 1), len(matrix))
    )
    batch_sizes = (
        encode(texts_df, BatchSizeEncoder())
        .select(col("embedding")[0], batch_size_col[0])
        .collect()
    )
    max_encode_batch, max_map_batch = np.max(batch_sizes, axis=0)
    assert (
        len(batch_sizes) == 9_000 and max_encode_batch <= 512 and max_map_batch <= 3_000
    )
