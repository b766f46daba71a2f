"""Test that each corpus pipeline stage removes its injected defects and preserves valid data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from holdfast.llm.jobs import ENCODING_TOKENIZER, read_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    replace_random_words,
    generate_long_text,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids


def test_injected_defects_are_removed_at_expected_stages(spark, tmp_path):
    rng = random.Random(13)
    clean_texts = [generate_text(rng, 200) for _ in range(20)]
    unique_text = "-" + generate_text(rng, 150) + "-"
    bad_texts = [
        None,
        "too short",
        "spam " * 50,
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 2),
    ]
    texts = [*clean_texts, *bad_texts, unique_text + clean_texts[2][:600]]
    documents_df = make_documents_df(spark, texts, ("a", "b", None)).withColumn(
        "n_chars", lit(0)
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = by_id(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))

    stage_dfs = [
        read_corpus(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES[:4]
    ]
    assert all(stage_df.columns == documents_df.columns for stage_df in stage_dfs)
    filtered, deduplicated, stripped, mixed = map(by_id, stage_dfs)
    assert [row["doc_id"] for row in filtered] == [*range(20), 23, 24, 25]
    assert [row["doc_id"] for row in deduplicated] == [*range(20), 25]
    assert [row["text"] for row in stripped] == [*clean_texts, unique_text]
    assert sum(len(row["text"].split()) for row in mixed) == pytest.approx(
        1.5 * 4150, abs=3
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stripped + mixed)
    assert sorted(row["token_ids"] for row in encoded) == sorted(
        reference_token_ids(ENCODING_TOKENIZER, row["text"]) for row in mixed
    )


@pytest.mark.parametrize(
    ("stage", "copies"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [2, 1, 1, None, 2])),
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, stage, copies):
    assert stage(spark, make_documents_df(spark, []), "").isEmpty()
    text = generate_text(random.Random(14), 50)
    texts = [text, text, generate_long_text(), *EDGE_CASE_TEXTS]
    ids = [-1, -1, None, *range(len(EDGE_CASE_TEXTS))]
    rows = by_id(stage(spark, make_documents_df(spark, texts, (None,), ids), ""))
    counts = Counter(row["doc_id"] for row in rows)
    assert counts[None] >= 1 and counts[-1] in ([copies] if copies else [2, 3, 4])
