"""Test the feature table, vocabularies and text embeddings against pandas and NumPy references."""

import re
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import concat, lit

from holdfast.dataset import Dataset
from holdfast.operators import encoders
from holdfast.operators.encoders import WordVectorEncoder, word_encoder
from holdfast.operators.features import GAP_COLUMNS, FeatureLayout
from holdfast.operators.texts import (
    DEFAULT_BROADCAST_BYTES,
    TextLookup,
    aggregate_distinct_texts,
    text_key,
)
from holdfast.plans import features
from holdfast.sources.tables import read_dataset
from tests.support import LengthEncoder, collect, load, make_table_df


def get_visit_texts(visits):
    return visits.title.fillna("") + " " + visits.description.fillna("")


def reference_text_vectors(data_dir, texts):
    word_vectors = load(data_dir, "word_vectors").set_index("word").embedding.to_dict()
    embeddings = []
    for text in texts:
        vectors = [
            word_vectors.get(word.lower()) for word in re.findall("[A-Za-z0-9]+", text)
        ]
        vector_sum = sum(
            (v.astype(float) for v in vectors if v is not None), np.zeros(384)
        )
        embeddings.append(vector_sum / (np.linalg.norm(vector_sum) or 1))
    return np.array(embeddings)


def reference_gap_statistics(timestamps):
    gaps = timestamps.dropna().sort_values().diff().dropna() / pd.Timedelta(seconds=1)
    stats = [
        gaps.mean(),
        gaps.median(),
        gaps.min(),
        gaps.max(),
        gaps.skew(),
        gaps.kurt(),
    ]
    return np.nan_to_num(stats).tolist()


def flatten_features(row):
    return [
        *np.column_stack([row.emb_mean, row.emb_std]).ravel(),
        *row.page_counts,
        *[
            getattr(row, name)
            for name in ("title_count", "title_nunique", *GAP_COLUMNS)
        ],
        *row.code_counts,
        *(row.churn, row.outreach),
    ]


def test_vocabulary_has_ordered_slots_and_unique_sanitized_names(
    spark, awkward_data, tmp_path
):
    vocabulary = collect(
        features.feature_vocabulary(spark, awkward_data, str(tmp_path)), "kind", "slot"
    )
    values_by_kind = {"icd_code": load(awkward_data, "claims").icd_code}
    values_by_kind["page"] = load(awkward_data, "web_visits").title
    expected = [
        [kind, value, slot, count]
        for kind, column in values_by_kind.items()
        for slot, (value, count) in enumerate(sorted(column.value_counts().items()))
    ]
    assert vocabulary.drop(columns="column_name").to_numpy().tolist() == expected
    assert vocabulary.column_name.str.fullmatch("(page|icd_code)_[A-Za-z0-9_]+").all()
    assert vocabulary.column_name.str.lower().is_unique
    assert len(load(tmp_path, "vocabulary")) == len(vocabulary)


def test_one_hot_encoding_uses_training_vocabulary(spark, awkward_data):
    codes = sorted(load(awkward_data, "claims").icd_code.dropna().unique())
    rows = features.claim_code_indicators(spark, awkward_data).collect()
    assert len(rows) == len(load(awkward_data, "test_claims"))
    assert all(
        list(row[3:]) == [int(row.icd_code == code) for code in codes] for row in rows
    )


def test_layout_fitted_without_visits_transforms_data_with_visits(spark, awkward_data):
    full_dataset = read_dataset(spark, awkward_data)
    usage_only = Dataset(
        make_table_df(spark, "web_visits", []),
        full_dataset.app_usage,
        make_table_df(spark, "claims", []),
    )
    layout, features_df = FeatureLayout.fit_transform(
        usage_only, LengthEncoder(), dimensions=1
    )
    assert len(layout.feature_names) == 14 and "churn" not in features_df.columns
    for row in [*features_df.collect(), *layout.transform(full_dataset).collect()]:
        assert row.emb_mean == row.emb_std == row.page_counts == row.code_counts == []


def test_each_distinct_text_is_encoded_once(spark, awkward_data):
    encoded_count = spark.sparkContext.accumulator(0)

    def encode(batch):
        encoded_count.add(sum(text != " " for text in batch))
        return np.ones((len(batch), 3))

    features.member_features(
        spark, awkward_data, 2, SimpleNamespace(encode=encode)
    ).collect()
    assert encoded_count.value == len(
        set(get_visit_texts(load(awkward_data, "web_visits"))) - {" "}
    )


def test_word_vectors_ignore_case_order_and_punctuation():
    encoder = WordVectorEncoder(["kale", "sleep"], np.array([[3.0, 0.0], [0.0, 2.0]]))
    vectors = encoder.encode(
        ["kale sleep sleep", "SLEEP,Sleep_kale!", "\N{KELVIN SIGN}ale", ""]
    )
    np.testing.assert_allclose(vectors, [[0.6, 0.8], [0.6, 0.8], [0, 0], [0, 0]])


def test_handles_high_cardinality_titles_and_words(spark, monkeypatch):
    monkeypatch.setattr(encoders, "MAX_BROADCAST_WORD_BYTES", 2**20)
    words_df = spark.range(260_000).withColumn("word", concat(lit("w"), "id"))
    encoder = word_encoder(words_df.selectExpr("word", "array(3F, 4F) AS embedding"))
    visits_df = words_df.selectExpr(
        "id % 4 AS member_id",
        "word AS title",
        "word AS description",
        "now() AS event_time",
    )
    dataset = Dataset(
        visits_df,
        make_table_df(spark, "app_usage", []),
        make_table_df(spark, "claims", []),
    )
    features_pdf = collect(
        FeatureLayout.fit_transform(dataset, encoder)[1], "member_id"
    )
    assert np.stack(features_pdf.page_counts).sum(axis=0).tolist() == [1] * 260_000
    np.testing.assert_allclose(np.stack(features_pdf.emb_mean), [[0.6, 0.8]] * 4)


@pytest.mark.parametrize("room, popular", [(0, 0), (5, 4), (8, 8)])
def test_broadcasts_only_most_frequent_texts_within_size_limit(spark, room, popular):
    rows = [
        (1, None, title, None, None)
        for title in "a" * 99 + "b" * 50 + "ccccccddd" + "efgh"
    ]
    visits_df = make_table_df(spark, "web_visits", rows)
    value_bytes = DEFAULT_BROADCAST_BYTES * 2 // (2 * room + 1)
    lookup = TextLookup.of(aggregate_distinct_texts(visits_df), value_bytes)
    assert {row.visit_text[0] for row in lookup.popular.collect()} == set(
        "abcdefgh"[:popular]
    )
    joined = lookup.attach(visits_df.select("title", *text_key())).collect()
    assert len(joined) == len(rows) and all(
        row.visit_text == f"{row.title} " for row in joined
    )
