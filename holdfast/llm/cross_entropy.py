"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are estimated from the full corpus: a target model on documents selected by
the caller, and a background model on all documents. To keep them comparable, both use the same
order, smoothing and vocabulary (every word in the corpus), and the background counts are scaled to
the target size. Each order is smoothed towards the next lower order with a Dirichlet prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from holdfast.functions.numbers import sum_or_zero
from holdfast.llm import ngram_counts
from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    counts_to_offsets,
    parent_indices,
    iter_slices,
    word_hashes,
)
from holdfast.llm.corpus import with_unique_key, word_count
from holdfast.runtime import limit_arrow_batch_size, materialize

BLOCK_NGRAMS = 1_000_000

_BOUNDARY = np.uint64(1)


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram order, per-word pseudocount and lower-order prior weight for both models."""

    order: int = 2
    word_prior: float = 0.1
    context_prior: float = 500.0


DEFAULT_SETTINGS = NgramSettings()


class _CorpusSize(NamedTuple):
    vocabulary: int
    target_tokens: int
    tokens: int


def score_documents(
    documents: DataFrame, targets: DataFrame, settings: NgramSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each `doc_id` with `n_tokens`, both losses in bits per token, and their difference.

    `targets` lists the `doc_id` of in-domain examples. A lower `score` means a document is more
    similar to them. Scoring is leave-one-out: a document's own counts are excluded from both
    models, so target documents get no advantage.

    Tokens are words with A-Z lowercased, plus an end marker. Texts that are null or have no words
    get null losses and a null score. With no targets, all other scores are 0. Duplicate rows count
    as separate documents. Null or duplicate ids in `targets`, and any other columns, are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    rows = with_unique_key(documents.select("doc_id", "text")).select("key", "doc.*")
    target_docs = rows.join(targets.select("doc_id"), "doc_id", "left_semi")
    target_markers = materialize(target_docs.select("key", lit(True).alias("is_mark")))
    size = _compute_corpus_size(rows, target_markers)

    # Union the target markers in as separate rows to avoid a join on the document texts.
    num_blocks = size.tokens * settings.order // BLOCK_NGRAMS + 1
    combined_df = rows.unionByName(target_markers, allowMissingColumns=True)
    by_block = combined_df.withColumn(
        "block", pmod(xxhash64("key"), lit(num_blocks))
    ).groupBy("block")
    requests_df = by_block.applyInArrow(
        lambda block: _build_count_requests(
            _with_target_flag(block), settings, num_blocks
        ),
        ngram_counts.REQUEST_SCHEMA,
    )
    replies_df = requests_df.groupBy("shard").applyInArrow(
        ngram_counts.replies, ngram_counts.REPLY_SCHEMA
    )
    losses = by_block.cogroup(replies_df.groupBy("block")).applyInArrow(
        lambda block, replies: _compute_losses(
            _with_target_flag(block), replies, settings, size
        ),
        "doc_id bigint, in_target boolean, n_tokens bigint, "
        "target_loss double, background_loss double",
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text token counts. Texts with words end in a boundary token."""
    tokens, lengths = [], []
    for chunk in iter_slices(texts):
        hashes, offsets = word_hashes(texts[chunk], fold_case=True)
        has_words = np.diff(offsets) > 0
        tokens.append(np.insert(hashes, offsets[1:][has_words], _BOUNDARY))
        lengths.append(np.diff(offsets) + has_words)
    return np.concatenate(tokens), np.concatenate(lengths)


def _compute_corpus_size(rows: DataFrame, target_markers: DataFrame) -> _CorpusSize:
    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.sort(_tokens(batch["text"])[0])
            yield pa.record_batch(
                {"word": tokens[run_start_mask(tokens)].view(np.int64)}
            )

    vocabulary = (
        rows.select("text").mapInArrow(extract_distinct_words, "word bigint").distinct()
    )
    word_counts = rows.select("key", word_count("text").alias("words")).join(
        target_markers, "key", "left"
    )
    num_tokens = when(col("words") > 0, col("words") + 1)
    totals = word_counts.agg(
        sum_or_zero(when(col("is_mark"), num_tokens)), sum_or_zero(num_tokens)
    )
    return _CorpusSize(vocabulary.count(), *totals.first())


def _with_target_flag(block: pa.Table) -> pa.Table:
    """Return a block's documents with an `in_target` flag derived from its marker rows."""
    target_keys = block.filter(block["is_mark"])["key"].combine_chunks()
    documents = block.filter(block["is_mark"].is_null())
    return documents.append_column("in_target", pc.is_in(documents["key"], target_keys))


class _Ngrams:
    """The n-grams that end at each token of a block.

    Each text is treated as circular: its closing boundary token also precedes its first word, so
    every n-gram is the context of exactly one token. N-grams never extend back past the boundary.
    """

    def __init__(self, block: pa.Table, order: int) -> None:
        tokens, self.lengths = _tokens(block["text"].combine_chunks())
        offsets = counts_to_offsets(self.lengths)
        has_words = self.lengths > 0
        self.document = parent_indices(offsets)
        self.in_target = np.asarray(block["in_target"])
        self.previous = np.arange(len(tokens)) - 1
        self.previous[offsets[:-1][has_words]] = offsets[1:][has_words] - 1
        self.opening = tokens[self.previous] == _BOUNDARY
        ngrams = [mix64(tokens)]
        for level in range(1, order):
            context = np.where(
                self.opening, np.uint64(level), ngrams[-1][self.previous]
            )
            ngrams.append(mix64(context * GOLDEN_RATIO_64 + tokens))
        self.distinct, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
        self.entries = inverse.reshape(order, -1)

    def own_counts(self, level: int) -> np.ndarray:
        """Count the occurrences of each token's n-gram within its own document."""
        pair_keys = self.document * len(self.distinct) + self.entries[level]
        _, inverse, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _build_count_requests(
    block: pa.Table, settings: NgramSettings, num_shards: int
) -> pa.Table:
    ngrams = _Ngrams(block, settings.order)
    entries_by_model = (
        ngrams.entries[:, ngrams.in_target[ngrams.document]],
        ngrams.entries,
    )
    counts = [
        np.bincount(entries.ravel(), minlength=len(ngrams.distinct))
        for entries in entries_by_model
    ]
    block_id = block["block"][0].as_py()
    return ngram_counts.build_requests(
        block_id, ngrams.distinct, np.stack(counts, axis=1), num_shards
    )


def _compute_losses(
    block: pa.Table, replies: pa.Table, settings: NgramSettings, size: _CorpusSize
) -> pa.Table:
    ngrams = _Ngrams(block, settings.order)
    bits = np.zeros((2, len(block)))
    if len(ngrams.distinct):
        totals = ngram_counts.corpus_counts(replies, len(ngrams.distinct)).T
        for model, probabilities in enumerate(
            _token_probabilities(ngrams, totals, settings, size)
        ):
            bits[model] = np.bincount(
                ngrams.document, -np.log2(probabilities), len(block)
            )
    target_loss, background_loss = bits / np.maximum(ngrams.lengths, 1)
    return pa.table(
        {
            "doc_id": block["doc_id"].cast(pa.int64()),
            "in_target": block["in_target"],
            "n_tokens": ngrams.lengths,
            "target_loss": pa.array(target_loss, mask=ngrams.lengths == 0),
            "background_loss": pa.array(background_loss, mask=ngrams.lengths == 0),
        }
    )


def _token_probabilities(
    ngrams: _Ngrams, totals: np.ndarray, settings: NgramSettings, size: _CorpusSize
) -> Iterator[np.ndarray]:
    """Yield per-token probabilities under the target model, then under the background model."""
    doc_counts = [ngrams.own_counts(level) for level in range(settings.order)]
    in_target = ngrams.in_target[ngrams.document]
    lengths = ngrams.lengths[ngrams.document]
    target_size = size.target_tokens - lengths * in_target
    background_scale = target_size / np.maximum(size.tokens - lengths, 1)
    denominator = target_size + settings.word_prior * size.vocabulary
    for model_counts, in_model, scale in zip(
        totals, (in_target, 1), (1, background_scale)
    ):
        counts = [
            scale * (model_counts[idx] - n * in_model)
            for idx, n in zip(ngrams.entries, doc_counts)
        ]
        probability = (counts[0] + settings.word_prior) / denominator
        prior = settings.context_prior
        for lower, higher in zip(counts, counts[1:]):
            context = np.where(
                ngrams.opening, counts[0][ngrams.previous], lower[ngrams.previous]
            )
            probability = (higher + prior * probability) / (context + prior)
        yield probability
