"""NumPy views of Arrow string arrays, for vectorized word splitting and hashing inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of roughly `target_bytes` bytes without splitting any text."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(starts // target_bytes)).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying `data`. Inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def compress(data: np.ndarray) -> bytes:
    """Compress a byte array with zstd and prefix it with its uncompressed length."""
    return len(data).to_bytes(8, "little") + pa.compress(
        data.tobytes(), "zstd", asbytes=True
    )


def decompress(packed: bytes) -> np.ndarray:
    """Decompress the output of `compress`."""
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(
        pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8
    )


def pack_int_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays to one blob, byte-shuffled so that small values compress well."""
    values = np.concatenate(([len(arrays), *map(len, arrays)], *arrays), dtype="<i8")
    return compress(values.view(np.uint8).reshape(-1, 8).T.ravel())


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack_int_arrays`."""
    values = decompress(packed).reshape(8, -1).T.ravel().view("<i8")
    header_length = values[0] + 1
    return np.split(values[header_length:], np.cumsum(values[1 : header_length - 1]))


def group_indices(labels: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Return the ascending indices at which each label in `range(num_groups)` occurs."""
    ends = np.cumsum(np.bincount(labels, minlength=num_groups))
    return np.split(np.argsort(labels, kind="stable"), ends[:-1])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. Words never cross text boundaries."""
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:] |= space_mask
    is_boundary[:-1] |= space_mask
    return (
        np.flatnonzero(is_boundary[:-1] & ~space_mask),
        np.flatnonzero(is_boundary[1:] & ~space_mask) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = (ends - starts).astype(np.int64)
    counts = (lengths + 7) >> 3
    offsets = counts_to_offsets(counts)
    chunk_indices = concat_ranges(np.zeros_like(counts), counts)
    chunks = windows[np.repeat(starts, counts) + (chunk_indices << 3)]
    chunks[offsets[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
    chunks += (chunk_indices + 1).view(np.uint64) * GOLDEN_RATIO_64
    return mix64(np.add.reduceat(mix64(chunks), offsets[:-1]) + lengths.view(np.uint64))


def word_hashes(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and each text's offsets into them, optionally lowercasing A-Z."""
    data, offsets = text_bytes(texts)
    if fold_case:
        data = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
            np.uint8
        ) * np.uint8(0x20)
    starts, ends = word_bounds(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
