"""Tests that each task uses one Python worker, which holds a bounded number of text vectors."""

import numpy as np
import pytest
from pyspark.sql.functions import array, cos, count, sin

from holdfast.operators import texts
from holdfast.operators.basis import Basis
from holdfast.operators.embeddings import TextEmbedding, embed_texts
from holdfast.operators.encoders import WordTableEncoder, WordVectorEncoder
from holdfast.operators.profiles import build_reading_profiles
from holdfast.operators.skew import HEAVY_ROWS_SETTING
from tests.support import assert_same_rows


@pytest.mark.parametrize("joined", [False, True])
def test_new_texts_are_encoded_and_projected_in_one_udf_pass(spark, capsys, joined):
    words = [str(i) for i in range(20)]
    encoder = WordVectorEncoder(words, np.random.default_rng(1).normal(size=(20, 6)))
    if joined:
        encoder = WordTableEncoder(encoder.to_table(spark), 6)
    embedding = TextEmbedding(encoder, Basis(np.ones(2), np.eye(6)[[4, 1]]))
    texts_df = texts.aggregate_distinct_texts(
        spark.range(30).selectExpr("string(id) title", "'7' description")
    )
    vectors_df = embedding.vectors(texts_df)
    vectors_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert_same_rows(vectors_df, embedding.vectors(embed_texts(texts_df, encoder)))


@pytest.mark.parametrize("broadcast_texts", [20, 1000])
def test_vector_broadcast_respects_per_worker_limit(
    spark, monkeypatch, broadcast_texts
):
    session = spark.newSession()
    session.conf.set(texts.BROADCAST_BYTES_SETTING, 80 * broadcast_texts)
    session.conf.set(HEAVY_ROWS_SETTING, 300)
    visits_df = session.range(1600).selectExpr(
        "least(id % 30, 20) AS member_id",
        "bigint(sqrt(id)) AS text_high",
        "0L AS text_low",
    )
    vectors_df = visits_df.groupBy(texts.TEXT_KEY).agg(count("*").alias("visit_count"))
    vectors_df = vectors_df.withColumn(
        "vector", array(sin("text_high"), cos("text_high"))
    )
    expected = build_reading_profiles(
        visits_df, texts.TextLookup(vectors_df.drop("visit_count")), 2
    ).toArrow()

    broadcast_sizes = []
    original_broadcast = session.sparkContext.broadcast

    def record_broadcast(value):
        broadcast_sizes.append(len(value[0]))
        return original_broadcast(value)

    monkeypatch.setattr(texts, "MAX_TEXTS_PER_WORKER", 10, raising=False)
    monkeypatch.setattr(session.sparkContext, "broadcast", record_broadcast)
    assert_same_rows(
        build_reading_profiles(visits_df, texts.TextLookup.of(vectors_df, 16), 2),
        expected,
    )
    assert 0 < sum(broadcast_sizes) <= 10
