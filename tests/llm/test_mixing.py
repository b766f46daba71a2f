"""Test that mixtures meet their targets, pack complete blocks correctly and are deterministic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.draws import permute_indices, shard_counts
from holdfast.llm.mixing import Mixture, MixtureConfig, capped_targets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_long_text,
    generate_text,
    split_words,
)
from tests.support import collect

RECIPE = MixtureConfig(share=1.5, max_epochs=2, block_words=16, shard_blocks=5)
SOURCES = ("web", "web", "Web", "é", None)


def test_capped_targets_redistribute_shortfall_to_other_sources():
    assert capped_targets([10, 100, 90], [3, 1, 2], RECIPE) == [20, 100, 180]
    assert capped_targets([0, 100, 100], [3, 1, 0], RECIPE) == [0, 200, 0]
    assert capped_targets([100, 100], [3, 2], RECIPE) == [180, 120]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_are_complete_and_differ_by_key(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    perm_a, perm_b = (
        permute_indices(indices, sizes, np.full(size, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == indices.tolist()
    assert size < 16 or (perm_a != perm_b).mean() > 0.5


def test_shard_counts_are_multinomial_and_sum_to_quotas():
    quotas = np.array([60_000, 0, 30_000, 10_003])
    counts, offsets = map(
        np.array, zip(*(shard_counts(quotas, s, 100, 0) for s in range(1001)))
    )
    assert counts.sum(axis=1).tolist() == [100] * 1000 + [3]
    assert (counts.cumsum(axis=0) - counts == offsets).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    np.testing.assert_allclose(counts[:-1].var(axis=0), [24, 0, 21, 9], rtol=0.2)


def test_blocks_documents_and_usage_are_consistent(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(60)) for _ in range(80)),
    ]
    documents_df = make_documents_df(spark, texts, SOURCES)
    mixture = Mixture(documents_df, jobs.rotating_weights, RECIPE)
    usage = by_id(mixture.usage())
    words_per_source = Counter()
    for row, text in zip(usage, texts, strict=True):
        assert row["taken"] <= 2 * row["size"] == 2 * len(split_words(text))
        words_per_source[row["source"]] += row["taken"]
    assert words_per_source == {row["source"]: int(row["target"]) for row in usage}

    expected = defaultdict(list)
    for span in sorted(mixture.spans().collect(), key=lambda span: span.offset):
        words = split_words(texts[span.doc_id])[span.first_word :][: span.n_words]
        expected[span.shard, span.position] += words
    blocks = mixture.blocks().collect()
    assert {
        (b.shard, b.position): split_words(" ".join(b.texts)) for b in blocks
    } == expected
    assert sorted(expected) == [
        divmod(block_index, 5) for block_index in range(len(blocks))
    ]
    assert sum(len(words) != 16 for words in expected.values()) <= 2 * len(
        words_per_source
    )

    mixed_df, words = mixture.documents(), Counter()
    assert mixed_df.columns == documents_df.columns
    for row in by_id(mixed_df):
        words[row["doc_id"]] += len(split_words(row["text"]))
        if len(split_words(row["text"])) == usage[row["doc_id"]]["size"]:
            assert row["text"] == texts[row["doc_id"]]
    assert [words[row["doc_id"]] for row in usage] == [row["taken"] for row in usage]


def test_handles_duplicate_rows_null_ids_long_texts_and_unweighted_sources(spark):
    texts = ["a b", "a b", generate_long_text(), "left out"]
    sources = ("x", "x", "x", "y")
    documents_df = make_documents_df(spark, texts, sources, [1, 1, None, 2])
    usage = by_id(
        Mixture(documents_df, {"x": 1}, MixtureConfig(share=3, max_epochs=2)).usage()
    )
    assert [row["taken"] for row in usage] == [4, 4, 0, 300_000]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_mixture_is_empty_for_input_without_words(spark, texts):
    mixture = Mixture(make_documents_df(spark, texts), jobs.rotating_weights, RECIPE)
    assert [row["taken"] for row in by_id(mixture.usage())] == [0] * len(texts)
    assert mixture.blocks().isEmpty()


def test_job_meets_targets_regardless_of_partitioning(spark, medium_data):
    usage = collect(jobs.source_mix(spark, medium_data), "doc_id")
    source_totals = usage.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"}
    )
    assert (source_totals["target"] - source_totals["taken"]).between(0, 1).all()
    assert source_totals["target"].sum() == pytest.approx(
        1.5 * source_totals["size"].sum()
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert collect(jobs.source_mix(other_session, medium_data), "doc_id").equals(usage)
