"""Exact corpus-wide counts of hashed n-grams, looked up per block of documents.

Each block sends its distinct n-grams and their local counts to the matching shards of the count
table. Each shard sums the counts and returns the totals to each block in request order. An n-gram
that occurs in every document therefore needs only one entry per block, and no table is broadcast.
Entries are shuffled in packed arrays, at a few bytes each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    binary_array,
    run_start_mask,
    counts_to_offsets,
    text_bytes,
)

REQUEST_SCHEMA = "shard bigint, block bigint, ngrams binary, counts binary"
REPLY_SCHEMA = "shard bigint, block bigint, counts binary"

# The high bits of a hash select the shard, and the low 40 bits are the n-gram's key within it. The
# shard count scales with the corpus, so the collision rate stays at about one n-gram in a million.
_NGRAM_KEY_BYTES = 5


def build_requests(
    block: int, ngrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    """Partition a block's sorted distinct hashes, each with a row of counts, into shard requests."""
    shard_ids = (
        ((ngrams >> np.uint64(40)) * np.uint64(num_shards)) >> np.uint64(24)
    ).view(np.int64)
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(ngrams))
    key_bytes = (
        ngrams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_NGRAM_KEY_BYTES].ravel()
    )
    return pa.table(
        {
            "shard": shard_ids[bounds[:-1]],
            "block": np.full(len(bounds) - 1, block),
            "ngrams": binary_array(key_bytes, bounds * _NGRAM_KEY_BYTES),
            "counts": _packed(counts.ravel(), bounds * counts.shape[1]),
        }
    )


def replies(asked: pa.Table) -> pa.Table:
    """Sum n-gram counts across one shard's requests and return the totals for each request."""
    key_bytes, offsets = text_bytes(asked["ngrams"].combine_chunks())
    padded = np.zeros((len(key_bytes) // _NGRAM_KEY_BYTES, 8), np.uint8)
    padded[:, :_NGRAM_KEY_BYTES] = key_bytes.reshape(-1, _NGRAM_KEY_BYTES)
    _, ngram_ids = np.unique(padded.view("<u8").ravel(), return_inverse=True)
    counts = _unpack_int_arrays(asked["counts"]).reshape(len(ngram_ids), -1)
    for column in counts.T:
        column[:] = np.bincount(ngram_ids, column)[ngram_ids]
    totals = _packed(counts.ravel(), offsets // _NGRAM_KEY_BYTES * counts.shape[1])
    return asked.select(["shard", "block"]).append_column("counts", totals)


def corpus_counts(block_replies: pa.Table, num_ngrams: int) -> np.ndarray:
    """Decode a block's replies into one row of totals for each of its sorted distinct hashes."""
    return _unpack_int_arrays(block_replies.sort_by("shard")["counts"]).reshape(
        num_ngrams, -1
    )


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each slice of counts as base-128 varints, with the high bit as the continuation bit."""
    lengths = np.maximum((np.frexp(values)[1] + 6) // 7, 1)
    offsets = counts_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(data, offsets[bounds])


def _unpack_int_arrays(packed: pa.ChunkedArray) -> np.ndarray:
    data, _ = text_bytes(packed.combine_chunks())
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    while len(pending):
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[positions[pending]] & 0x7F
        pending = pending[data[positions[pending] - 1] > 0x7F]
    return values
