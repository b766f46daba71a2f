"""Test that cross-entropy scores match a reference model and detect held-out low-quality text."""

import math
import random
from collections import Counter

import pytest

from holdfast.llm import cross_entropy, jobs
from holdfast.llm.cross_entropy import NgramSettings, score_documents
from holdfast.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    split_lowercase_words,
    generate_long_text,
    generate_text,
)
from tests.support import collect, load, pairwise_auc

BOUNDARY = " "


def tokens_with_contexts(text, order):
    """Yield each token with its preceding contexts of length 0 to `order - 1`."""
    words = split_lowercase_words(text)
    padded = [BOUNDARY] * order + words + [BOUNDARY] * bool(words)
    for i in range(order, len(padded)):
        yield padded[i], [tuple(padded[i - n : i]) for n in range(order)]


def reference_cross_entropy(text, corpus, num_tokens, vocab_size, settings):
    """Return bits per token under an n-gram model of `corpus`, scaling counts to `num_tokens`."""
    ngrams = [
        (c, w)
        for doc in corpus
        for w, cs in tokens_with_contexts(doc, settings.order)
        for c in cs
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter(context for context, _ in ngrams)
    scale = num_tokens / context_counts[()]
    prior = settings.context_prior
    losses = []
    for word, (_, *nonempty_contexts) in tokens_with_contexts(text, settings.order):
        p = scale * ngram_counts[(), word] + settings.word_prior
        p /= num_tokens + settings.word_prior * vocab_size
        for context in nonempty_contexts:
            p = (scale * ngram_counts[context, word] + prior * p) / (
                scale * context_counts[context] + prior
            )
        losses.append(-math.log2(p))
    return sum(losses) / len(losses) if losses else None


def make_doc_ids_df(spark, ids):
    return create_local_dataframe(spark, [(i,) for i in ids], "doc_id long")


@pytest.mark.parametrize("order", [1, 2, 4])
def test_losses_match_leave_one_out_reference(spark, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "BLOCK_NGRAMS", 300)
    rng = random.Random(12)
    settings = NgramSettings(order, context_prior=3.0)
    texts = [generate_text(rng, rng.randrange(60), 3 + n % 5 * 9) for n in range(40)]
    texts += [*EDGE_CASE_TEXTS, texts[1], "th " * 300]
    target_ids = range(0, len(texts), 3)
    vocab_size = (
        len({word for text in texts for word in split_lowercase_words(text)}) + 1
    )
    targets_df = make_doc_ids_df(spark, [*target_ids, 0, None])
    scores_df = score_documents(make_documents_df(spark, texts), targets_df, settings)
    for i, row in enumerate(by_id(scores_df)):
        target_texts = [texts[j] for j in target_ids if j != i]
        num_tokens = sum(len([*tokens_with_contexts(text, 1)]) for text in target_texts)
        background_texts = texts[:i] + texts[i + 1 :]
        for column, corpus in ("target_loss", target_texts), (
            "background_loss",
            background_texts,
        ):
            expected = reference_cross_entropy(
                texts[i], corpus, num_tokens, vocab_size, settings
            )
            assert row[column] == pytest.approx(expected)


def test_duplicate_long_and_null_id_rows_score_zero_without_targets(spark):
    documents_df = make_documents_df(
        spark, ["a b", "a b", None, generate_long_text()], ids=[1, 1, 2, None]
    )
    rows = by_id(score_documents(documents_df, make_doc_ids_df(spark, [])))
    assert [row["score"] for row in rows] == pytest.approx([0, 0, None, 0])
    assert [row["n_tokens"] for row in rows] == [3, 3, 0, 150_001]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_scores_are_null_for_input_without_words(spark, texts):
    rows = by_id(
        score_documents(make_documents_df(spark, texts), make_doc_ids_df(spark, [0]))
    )
    assert [row["score"] for row in rows] == [None] * len(texts)


def test_held_out_low_quality_documents_score_higher(spark, large_data):
    labels_df = jobs.read_corpus(spark, large_data, "labels")
    targets_df = labels_df.where("quality = 1 AND doc_id % 3 > 0")
    scores = collect(
        score_documents(jobs.read_corpus(spark, large_data), targets_df), "doc_id"
    )
    held_out = scores.merge(load(large_data, "labels")).query("doc_id % 3 == 0")
    assert pairwise_auc(held_out["score"], 1 - held_out["quality"]) > 0.75


def test_job_scores_every_document(spark, small_data):
    scores = collect(jobs.cross_entropy_scores(spark, small_data), "doc_id")
    assert scores["score"].count() == len(load(small_data, "documents"))
