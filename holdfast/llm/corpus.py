"""Shared Spark helpers for corpus operators: word counts, row keys and size-limited broadcasts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
)

from holdfast.llm.arrays import text_bytes, word_bounds
from holdfast.runtime import freeing_shuffles, materialize

WORD = r"[^\x20\x09-\x0D]+"

BROADCAST_KEYS_SETTING = "spark.holdfast.llm.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 1_000_000


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array(
            np.diff(np.searchsorted(word_bounds(data, offsets)[0], offsets))
        )

    return count_words(text)


def with_unique_key(documents: DataFrame) -> DataFrame:
    """Wrap each row in a `doc` struct and add a unique `key` that preserves `doc_id` order.

    The struct prevents name collisions between input and operator columns. Every row is a separate
    document: null ids sort last, and duplicate ids are ordered by a content hash. The input is only
    sorted and materialized if it contains null or duplicate ids.
    """
    nested_df = documents.select(struct("*").alias("doc"))
    doc_id = col("doc.doc_id")
    num_rows, num_distinct_ids = documents.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    if num_rows == num_distinct_ids:
        # A non-nullable key avoids null filters on joins, so they can reuse the same shuffle.
        return nested_df.select(
            coalesce(doc_id.cast("long"), lit(0)).alias("key"), "doc"
        )
    indexed_df = materialize(
        nested_df.withColumn("serial", monotonically_increasing_id())
    )
    sorted_df = indexed_df.orderBy(
        doc_id.asc_nulls_last(), md5(to_json("doc")), "serial"
    )
    return materialize(
        sorted_df.select(monotonically_increasing_id().alias("key"), "doc")
    )


def select_join_keys(materialized_df: DataFrame) -> DataFrame:
    """Select the `key` column, with a broadcast hint if the row count is within the limit."""
    keys = materialized_df.select("key")
    limit = int(
        keys.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )
    return broadcast(keys) if keys.count() <= limit else keys


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and eagerly clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df.select("*"))
