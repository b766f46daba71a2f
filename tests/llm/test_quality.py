"""Tests for document quality metrics and host filtering by smoothed failure rate."""

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.quality import QualityEvaluator, fit_beta_prior
from holdfast.runtime import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_long_text,
    generate_text,
    split_words,
)
from tests.support import collect, load


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_indices = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_indices),
        "base_failed": len(words) < 20 or 100 * len(repeat_indices) > 30 * len(words),
    }


def test_quality_metrics_match_reference(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, n, vocabulary=2) for n in range(90)]
    texts += [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "a\n \na\n \na\r\nb$"]
    texts.append(generate_long_text() + generate_long_text()[:999])
    rows = by_id(QualityEvaluator(make_documents_df(spark, texts)).verdicts())
    for row, text in zip(rows, texts, strict=True):
        assert row.items() >= reference_quality_metrics(text).items()
        assert not (row["kept"] and row["base_failed"])


def test_drops_all_documents_from_low_quality_host_unless_sample_is_small(spark):
    valid_text = generate_text(random.Random(11), 30)
    host_counts = {"spam": (40, 10), "small": (2, 1), None: (30, 1)}
    host_counts |= {f"site{n}": (2, 38) for n in range(10)}
    rows = [
        (t, host)
        for host, (n_bad, n_good) in host_counts.items()
        for t in ["bad"] * n_bad + [valid_text] * n_good
    ]
    documents_df = make_documents_df(
        spark, *zip(*rows), ids=[None, *[1] * (len(rows) - 1)]
    )
    evaluator = QualityEvaluator(documents_df)
    assert [row.host for row in evaluator.hosts().collect() if not row.host_kept] == [
        "spam"
    ]
    filtered_df = evaluator.kept_documents()
    assert filtered_df.columns == documents_df.columns
    expected = {
        host: n_good for host, (_, n_good) in host_counts.items() if host != "spam"
    }
    assert Counter(row["source"] for row in by_id(filtered_df)) == expected


def test_fit_beta_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    document_counts = rng.integers(1, 200, 5000)
    failure_counts = rng.binomial(document_counts, rng.beta(2, 8, len(document_counts)))
    rows = zip(document_counts.tolist(), failure_counts.tolist())
    hosts_df = create_local_dataframe(spark, rows, "n_documents long, n_failed long")
    assert fit_beta_prior(hosts_df, 2) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    evaluator = QualityEvaluator(make_documents_df(spark, []))
    assert by_id(evaluator.verdicts()) == by_id(evaluator.kept_documents()) == []


def test_quality_job_retains_high_quality_and_drops_most_low_quality_documents(
    spark, large_data
):
    verdicts_pdf = collect(jobs.quality_verdicts(spark, large_data), "doc_id")
    verdicts_pdf = verdicts_pdf.merge(load(large_data, "labels")).query("n_words >= 20")
    pass_rates = verdicts_pdf.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2
