"""Count tokens by encoding each distinct pre-token once and joining the counts to documents.

One row per document and rare pre-token would be larger than the corpus. Instead, each slice of
documents emits one packed payload per join bucket, with its distinct pre-tokens and their postings.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm.arrays import (
    binary_array,
    compress,
    decompress,
    group_indices,
    hash_spans,
    mix64,
    counts_to_offsets,
    parent_indices,
    pack_int_arrays,
    concat_ranges,
    iter_slices,
    text_bytes,
    unpack,
)
from holdfast.llm.corpus import with_unique_key, materialize_and_cleanup
from holdfast.llm.pretokens import (
    SpaceRunSplitter,
    Splitter,
    json_splitter,
    read_tokenizer,
)
from holdfast.runtime import (
    limit_arrow_batch_size,
    broadcast_factory,
    get_shuffle_partitions,
)

# The sample only selects which pre-tokens are joined map-side; it never affects the counts. Those
# pre-tokens are broadcast, using at most COMMON_PRE_TOKENS * COMMON_BYTES bytes of text.
SAMPLE_DOCUMENTS = 30_000
COMMON_PRE_TOKENS = 300_000
COMMON_BYTES = 48

# Each join bucket is held in memory, so it receives at most this many documents' worth of data.
BUCKET_DOCUMENTS = 10_000

_SLICE_BYTES = 4 << 20
_SPACE_MARK = "▁"


class SentencePieceCounter:
    """Pre-tokenizer and token counter for a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._by_words = self._encodes_words_apart()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """See `Splitter.split`. The model's implicit leading space is added explicitly."""
        if not self._by_words:
            return Splitter().split(texts)
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return SpaceRunSplitter().split(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens in each pre-token."""
        if not self._by_words:
            return [len(ids) for ids in self._model.encode(pre_tokens, num_threads=1)]
        encoded = self._model.encode([word[1:] for word in pre_tokens], num_threads=1)
        return [max(len(ids), 1) for ids in encoded]

    def _encodes_words_apart(self) -> bool:
        """Return whether normalization only changes spaces and no token spans a word boundary."""
        ids = list(range(self._model.vocab_size()))
        probe = "  ".join(map(chr, range(1, 0xD800))) + " "
        return (
            self._model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
            and not any(
                _SPACE_MARK in p.lstrip(_SPACE_MARK)
                for p in self._model.id_to_piece(ids)
            )
            and self._model.piece_to_id(_SPACE_MARK) != self._model.unk_id()
        )


class JsonCounter:
    """Pre-tokenizer and token counter for a Hugging Face `tokenizers` JSON definition."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.split = json_splitter(json.loads(definition)).split

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens in each pre-token."""
        return [
            len(self._tokenizer.encode(p, add_special_tokens=False)) for p in pre_tokens
        ]


PieceCounter = Callable[[], SentencePieceCounter | JsonCounter]


def count_tokens(
    documents: DataFrame, tokenizer: str, folder: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, using a `.model` or `.json` tokenizer.

    No BOS or EOS token is added, and nothing is truncated. Null text is treated as empty, duplicate
    rows are each counted, and other columns are ignored. Common pre-tokens, which would be hot
    keys, are joined map-side; only the rare ones are shuffled.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    counter_cls = JsonCounter if tokenizer.endswith(".json") else SentencePieceCounter
    counter = broadcast_factory(
        spark, partial(counter_cls, read_tokenizer(spark, tokenizer, folder))
    )
    rows = with_unique_key(documents.select("doc_id", "text"))
    texts = rows.select("key", "doc.text")

    count = texts.count()
    buckets = max(get_shuffle_partitions(spark), -(-count // BUCKET_DOCUMENTS))
    common = spark.sparkContext.broadcast(_build_common_lexicon(texts, count, counter))
    payloads = texts.mapInArrow(
        partial(_build_bucket_payloads, counter, common, buckets),
        "bucket long, pre_tokens binary, uses binary",
    )
    totals = (
        payloads.groupBy("bucket")
        .applyInArrow(
            lambda group: _count_bucket_tokens(counter, buckets, group),
            "home long, sums binary",
        )
        .groupBy("home")
        .applyInArrow(_totals, "key long, n_bytes long, n_tokens long")
    )
    return rows.select("key", "doc.doc_id").join(totals, "key").drop("key")


def _build_lexicon(distinct: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each of the given distinct pre-tokens with its token count (`pieces`)."""

    @arrow_udf("bigint")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(counter().count(pre_tokens.to_pylist()), pa.int64())

    return distinct.select("pre_token", count_pieces("pre_token").alias("pieces"))


def _build_common_lexicon(
    texts: DataFrame, count: int, counter: PieceCounter
) -> pa.Table:
    sample = texts.sample(min(1.0, SAMPLE_DOCUMENTS / max(count, 1)), seed=0)
    common = (
        _count_pre_tokens(sample, counter)
        .where(octet_length("pre_token") <= COMMON_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .where(col("occurrences") > 1)
        .orderBy(desc("occurrences"), "pre_token")
        .limit(COMMON_PRE_TOKENS)
    )
    return (
        materialize_and_cleanup(_build_lexicon(common, counter))
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens(texts: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return the pre-tokens in `texts` with partial occurrence counts per batch."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct, indices, _ = counter().split(batch["text"])
            yield pa.record_batch(
                {"pre_token": distinct, "occurrences": np.bincount(indices)}
            )

    return texts.select("text").mapInArrow(
        count_batches, "pre_token string, occurrences bigint"
    )


def _build_bucket_payloads(
    counter: PieceCounter,
    common: Broadcast,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for chunk in iter_slices(batch["text"], _SLICE_BYTES):
            payloads = _build_slice_payloads(
                batch[chunk].sort_by("key"), counter, common.value, buckets
            )
            yield pa.RecordBatch.from_pylist(list(payloads))


def _build_slice_payloads(
    rows: pa.RecordBatch, counter: PieceCounter, lexicon: pa.Table, buckets: int
) -> Iterator[dict]:
    """Bucket rare pre-tokens by hash, and byte sizes and common-token counts by document key."""
    keys = rows["key"].to_numpy()
    sizes = pc.binary_length(rows["text"]).fill_null(0).to_numpy()
    distinct, indices, offsets = counter().split(rows["text"])
    known_pieces = lexicon["pieces"].take(pc.index_in(distinct, lexicon["pre_token"]))
    pieces = known_pieces.fill_null(-1).to_numpy()[indices]
    common_totals = np.diff(counts_to_offsets(np.maximum(pieces, 0))[offsets])

    postings = np.sort(
        indices[pieces < 0].astype(np.int64) << 32 | parent_indices(offsets)[pieces < 0]
    )
    rare_ids, starts, counts = np.unique(
        postings >> 32, return_index=True, return_counts=True
    )
    data, bounds = text_bytes(distinct.take(rare_ids))
    lengths = np.diff(bounds)
    doc_buckets = _hash_to_bucket(keys, buckets)
    bucket_indices = group_indices(
        _hash_to_bucket(hash_spans(data, bounds[:-1], bounds[1:]), buckets), buckets
    )
    for bucket, idx in enumerate(bucket_indices):
        doc_indices = postings[concat_ranges(starts[idx], counts[idx])] & 0xFFFFFFFF
        mask = doc_buckets == bucket
        mask[doc_indices] = True
        if mask.any():
            in_bucket = doc_buckets[mask] == bucket
            sums = (
                _delta_encode(keys[mask]),
                sizes[mask] * in_bucket,
                common_totals[mask] * in_bucket,
            )
            yield {
                "bucket": bucket,
                "pre_tokens": compress(data[concat_ranges(bounds[idx], lengths[idx])]),
                "uses": pack_int_arrays(
                    *sums, lengths[idx], counts[idx], np.cumsum(mask)[doc_indices] - 1
                ),
            }


def _count_bucket_tokens(
    counter: PieceCounter, buckets: int, payloads: pa.Table
) -> pa.Table:
    """Encode each distinct pre-token in a bucket once, and sum the token counts per document."""
    key_deltas, sizes, common_totals, lengths, counts, doc_indices = zip(
        *map(unpack, payloads["uses"].to_pylist())
    )
    data = np.concatenate(
        [decompress(packed) for packed in payloads["pre_tokens"].to_pylist()]
    )
    pre_tokens = binary_array(data, counts_to_offsets(np.concatenate(lengths))).view(
        pa.string()
    )
    encoded = pre_tokens.dictionary_encode()
    pieces = np.zeros(len(encoded.dictionary), np.int64)
    for chunk in iter_slices(encoded.dictionary):
        pieces[chunk] = counter().count(encoded.dictionary[chunk].to_pylist())

    payload_pieces = np.split(
        pieces[encoded.indices.to_numpy()], np.cumsum([len(c) for c in counts])
    )
    tokens = [totals.copy() for totals in common_totals]
    for total, doc_idx, num_pieces, occurrences in zip(
        tokens, doc_indices, payload_pieces, counts
    ):
        np.add.at(total, doc_idx, np.repeat(num_pieces, occurrences))
    keys, sums = _sum_by_key(key_deltas, sizes, tokens)
    return pa.Table.from_pylist(
        [
            {
                "home": doc_bucket,
                "sums": pack_int_arrays(_delta_encode(keys[idx]), *sums[:, idx]),
            }
            for doc_bucket, idx in enumerate(
                group_indices(_hash_to_bucket(keys, buckets), buckets)
            )
            if len(idx)
        ]
    )


def _totals(parts: pa.Table) -> pa.Table:
    keys, (sizes, tokens) = _sum_by_key(*zip(*map(unpack, parts["sums"].to_pylist())))
    return pa.table({"key": keys, "n_bytes": sizes, "n_tokens": tokens})


def _sum_by_key(
    key_deltas: Sequence[np.ndarray], *columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys across payloads, and one row of per-key sums for each column."""
    keys, inverse = np.unique(
        np.concatenate([np.cumsum(d) for d in key_deltas]), return_inverse=True
    )
    sums = np.zeros((len(columns), len(keys)), np.int64)
    for total, column in zip(sums, columns):
        np.add.at(total, inverse, np.concatenate(column))
    return keys, sums


def _delta_encode(keys: np.ndarray) -> np.ndarray:
    """Delta-encode ascending keys so that they compress better."""
    return np.diff(keys, prepend=0)


def _hash_to_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(values.view(np.uint64)) % np.uint64(buckets)).view(np.int64)
