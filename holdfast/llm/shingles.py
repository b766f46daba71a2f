"""Word shingle sets, represented as sorted 63-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    list_array,
    mix64,
    counts_to_offsets,
    parent_indices,
    iter_slices,
    word_hashes,
)

DEFAULT_SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's word shingles, with A-Z lowercased.

    A text with fewer than `shingle_size` words produces a single shingle of all its words. A null
    text or a text with no words produces an empty array.
    """
    for row_slice in iter_slices(texts):
        hashes, offsets = word_hashes(texts[row_slice], fold_case=True)
        # Zero-pad each text to complete short shingles and keep shingles from spanning two texts.
        starts = offsets + shingle_size * np.arange(len(offsets))
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[np.arange(len(hashes)) + shingle_size * parent_indices(offsets)] = hashes
        combined = padded[: starts[-1]].copy()
        for shift in range(1, shingle_size):
            combined *= GOLDEN_RATIO_64
            combined += padded[shift : starts[-1] + shift]
        shingles = (mix64(combined) >> np.uint64(1)).view(np.int64)
        for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist()):
            doc_shingles = np.sort(
                shingles[
                    start : start + max(n_words - shingle_size + 1, min(n_words, 1))
                ]
            )
            yield doc_shingles[run_start_mask(doc_shingles)]


def shingle_hashes(
    text: Column | str, shingle_size: int, bottom_k: int | None = None
) -> Column:
    """Return a text's sorted shingle hashes, optionally limited to the `bottom_k` smallest."""
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = [
            shingles[:bottom_k] for shingles in shingle_sets(texts, shingle_size)
        ]
        return list_array(
            np.concatenate(hash_sets),
            counts_to_offsets([len(hashes) for hashes in hash_sets]),
        )

    return hash_shingles(text)
