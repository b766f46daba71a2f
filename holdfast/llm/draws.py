"""Seeded, deterministic sampling for source mixing, so any task can reproduce any draw."""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import GOLDEN_RATIO_64, mix64

_FAN_OUT = 64
_FEISTEL_ROUNDS = 4


def shard_counts(
    quotas: np.ndarray, shard: int, slots_per_shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in `shard` and its total over all preceding shards.

    Counts are drawn from a multinomial over the remaining quotas, so they sum exactly to the quotas
    across all shards. Sampling is hierarchical, from shard ranges down to single shards, which
    makes the cost logarithmic in the number of shards.
    """
    counts = quotas.copy()
    preceding_counts = np.zeros_like(quotas)
    span = 1
    while span * slots_per_shard < quotas.sum():
        span *= _FAN_OUT
    while span > 1:
        rng = np.random.default_rng([seed, span, shard // span])
        span //= _FAN_OUT
        for _ in range(shard // span % _FAN_OUT):
            skipped = _capped_multinomial(rng, counts, span * slots_per_shard)
            counts = counts - skipped
            preceding_counts = preceding_counts + skipped
        counts = _capped_multinomial(rng, counts, span * slots_per_shard)
    return counts, preceding_counts


def _capped_multinomial(
    rng: np.random.Generator, quotas: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample slots in proportion to the remaining quotas, resampling any that exceed a quota."""
    if num_slots >= quotas.sum():
        return quotas
    counts = np.zeros_like(quotas)
    while unassigned := num_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, capacity / capacity.sum()), capacity
        )
    return counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` defined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + GOLDEN_RATIO_64)
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].view(np.int64) >= sizes[pending]]
    return values.view(np.int64)
