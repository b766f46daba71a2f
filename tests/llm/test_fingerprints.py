"""Test that bottom-k sketches merge exactly and approximate metrics of the full shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, lit

from holdfast.llm import jobs
from holdfast.llm.fingerprints import BottomKSketcher, to_hex, from_hex
from holdfast.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    replace_random_words,
    generate_long_text,
    generate_text,
    extract_shingles,
)
from tests.support import load

SKETCHES = BottomKSketcher(k=256)


def estimate_similarities(spark, pairs):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    sketches_df = create_local_dataframe(
        spark, rows, "doc_id long, a string, b string"
    ).withColumns({column: SKETCHES.sketch(column) for column in "ab"})
    metrics = SKETCHES.resemblance("a", "b"), SKETCHES.containment("a", "b")
    estimates = by_id(
        sketches_df.select("doc_id", *metrics, SKETCHES.distinct_count("a"))
    )
    return [tuple(row.values())[1:] for row in estimates]


def exact_similarity(text_a, text_b):
    a = extract_shingles(text_a, 5)
    b = extract_shingles(text_b, 5)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    text = generate_text(random.Random(7), 200)
    texts = [*EDGE_CASE_TEXTS, text, text.upper(), text[:500]]
    pairs = [(text_a, text_b) for text_a in texts for text_b in texts]
    assert estimate_similarities(spark, pairs) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_error_bound_for_long_texts(spark):
    rng = random.Random(8)
    text = generate_text(rng, 5000)
    pairs = [
        (text, replace_random_words(rng, text, num_edits))
        for num_edits in (0, 30, 200, 900)
    ]
    pairs += [
        (text[:15_000], text),
        (text, text[:15_000]),
        (generate_long_text(), text),
    ]
    for pair, actual in zip(pairs, estimate_similarities(spark, pairs)):
        expected = exact_similarity(*pair)
        assert actual[:2] == pytest.approx(expected[:2], abs=0.1)
        assert actual[2] == pytest.approx(expected[2], rel=0.2)


def test_merging_overlapping_chunks_matches_full_text_sketch(spark):
    words = generate_text(random.Random(9), 3000).split()
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 3000, 100)]
    texts = [" ".join(words), *chunks, *chunks, None, ""]
    sources = ["whole", *[None] * (len(texts) - 2), "empty"]
    sketches_df = make_documents_df(spark, texts, sources).withColumn(
        "sketch", SKETCHES.sketch("text")
    )
    merged = dict(SKETCHES.merge(sketches_df, "source").collect())
    assert merged == {
        "whole": merged[None],
        None: by_id(sketches_df)[0]["sketch"],
        "empty": [],
    }
    full_sketch = lit(merged["whole"])
    assert sketches_df.where(
        SKETCHES.union("sketch", full_sketch) != full_sketch
    ).isEmpty()
    assert sketches_df.where(from_hex(to_hex("sketch")) != col("sketch")).isEmpty()


def test_empty_input_has_no_sketches(spark):
    sketches_df = make_documents_df(spark, []).withColumn(
        "sketch", SKETCHES.sketch("text")
    )
    assert SKETCHES.merge(sketches_df, "source").collect() == []


def test_job_estimates_distinct_shingles_for_every_document(spark, small_data):
    texts = load(small_data, "documents").sort_values("doc_id")["text"]
    rows = by_id(jobs.document_fingerprints(spark, small_data))
    expected = [len(extract_shingles(text, 5)) for text in texts]
    assert [len(row["sketch"]) for row in rows] == [
        min(n, BottomKSketcher().k) for n in expected
    ]
    assert [row["distinct_shingles"] for row in rows] == pytest.approx(
        expected, rel=0.4
    )
