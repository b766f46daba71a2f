"""Document-level and host-level quality filters, implemented with Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.corpus import WORD, select_join_keys, with_unique_key
from holdfast.runtime import materialize

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document, or a host and all of its documents."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5
    min_prior_documents: float = 2.0

    def base_failed(self) -> Column:
        """Return a predicate on the metric columns for documents that are too short or repetitive."""
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return a predicate on the metric columns for documents that fail any rule."""
        too_many_symbols = 100 * col(
            "n_symbols"
        ) > self.max_symbols_per_100_words * col("n_words")
        too_many_dup_lines = 100 * col("n_dup_lines") > self.max_dup_line_percent * col(
            "n_lines"
        )
        return self.base_failed() | too_many_symbols | too_many_dup_lines


DEFAULT_RULES = QualityRules()


class QualityEvaluator:
    """Evaluates quality rules on a DataFrame of `doc_id`, `text` and a host column.

    Text metrics are computed once. Each host's failure rate is smoothed towards the corpus rate
    using a beta prior fitted to all hosts, so that a small site is not rejected for two bad pages.
    A document is kept if it passes every rule and its host's smoothed rate is within the threshold.

    Null text has zero words and fails. Documents with a null host skip the host check. Each row
    counts as a document, including duplicates, and other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        host: Column | str = "source",
        rules: QualityRules = DEFAULT_RULES,
    ) -> None:
        host = col(host) if isinstance(host, str) else host
        docs_with_host = documents.select(
            "doc_id", host.alias("host"), struct("*").alias("row")
        )
        self._rows = with_unique_key(docs_with_host)
        metrics = text_metrics(col("doc.row.text")).alias("measures")
        doc_metrics = materialize(
            self._rows.select("key", "doc.doc_id", "doc.host", metrics)
        )
        self._measured = doc_metrics.select(
            "key", "doc_id", "host", "measures.*"
        ).withColumns({"base_failed": rules.base_failed(), "failed": rules.failed()})
        self._hosts = _host_verdicts(self._measured, rules)

    def hosts(self) -> DataFrame:
        """Return each `host` with `n_documents`, `n_failed`, smoothed `host_rate` and `host_kept`."""
        return self._hosts

    def verdicts(self) -> DataFrame:
        """Return each document's metrics, failure flags, host result and `kept` flag."""
        return self._judged().drop("key")

    def kept_documents(self) -> DataFrame:
        """Return the input rows that pass the quality filters, with all their columns."""
        rejected_keys = materialize(self._judged().where(~col("kept")).select("key"))
        return self._rows.join(
            select_join_keys(rejected_keys), "key", "left_anti"
        ).select("doc.row.*")

    def _judged(self) -> DataFrame:
        # Both join inputs are materialized, so AQE can split a large host's skewed partition.
        hosts = self._hosts.select("host", "host_rate", "host_kept")
        host_kept = coalesce("host_kept", lit(True))
        return self._measured.join(hosts, "host", "left").select(
            *self._measured.columns,
            "host_rate",
            host_kept.alias("host_kept"),
            (host_kept & ~col("failed")).alias("kept"),
        )


def text_metrics(text: Column) -> Column:
    """Return a struct of text metrics for the quality rules.

    `word_chars` counts the code points in words. `n_lines` counts the lines containing a word, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    any 8-gram that occurs more than once, including its first occurrence.
    """
    text = coalesce(text, lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        words,
        lambda words_col: _let(
            lines, lambda lines_col: build_metrics(words_col, lines_col)
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Referencing it directly in a lambda would re-evaluate it for every array element.
    """
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, has_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        new_word_counts = transform(
            dup_starts, lambda s, i: least(s - get(dup_starts, i - 1), ngram_size)
        )
        return aggregate(new_word_counts, lit(0), lambda total, n: total + n)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        )

    ngram_size = lit(REPEAT_WINDOW)
    # Most texts have no repeats, so check hashes first to avoid building and sorting the n-grams.
    hashes = array_distinct(transform(starts, lambda start: xxhash64(get_ngram(start))))
    ngrams = sort_array(transform(starts, build_ngram_struct))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(hashes) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(_let(_let(ngrams, find_duplicate_starts), count_covered_words))
    )


def _host_verdicts(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    hosts = materialize(
        doc_metrics.where(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_documents"), count_if("failed").alias("n_failed"))
    )
    prior_mean, prior_weight = fit_beta_prior(hosts, rules.min_prior_documents)
    rate = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_documents") + prior_weight
    )
    return hosts.withColumns(
        {"host_rate": rate, "host_kept": rate <= rules.max_host_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame, min_weight: float) -> tuple[float, float]:
    """Fit a beta prior by the method of moments and return its mean and weight in documents.

    The more overdispersed the host failure rates, the lower the weight. If there is no
    overdispersion, or too little data to estimate it, the weight is the total document count.
    """
    n_docs = col("n_documents").cast("double")
    n_failed = col("n_failed").cast("double")
    num_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sum_sq_rates = (
        hosts.agg(
            F.count("*"),
            F.sum(n_docs),
            F.sum(n_failed),
            F.sum(n_docs**2),
            F.sum(n_failed**2 / n_docs),
        ).first()
    )
    if not num_hosts:
        return 0.0, min_weight
    mean = total_failed / total_docs
    variance = mean * (1 - mean)
    excess = weighted_sum_sq_rates - total_failed * mean - variance * (num_hosts - 1)
    max_excess = variance * (total_docs - sum_sq_sizes / total_docs - (num_hosts - 1))
    weight = max_excess / excess - 1 if excess > 0 and max_excess > 0 else total_docs
    return mean, max(min(weight, total_docs), min_weight)
