"""Prefix signatures made of token combinations (Wang et al., 2016), for exact Jaccard joins.

Sort all tokens globally, rarest first, and partition them into groups, each with a combination size
`k`. A set that shares no `k` tokens of a group with another must be missing all but `k - 1` of the
other's tokens in that group. Once a prefix is long enough for these mismatches to exceed what the
threshold allows, two similar sets are guaranteed to share a combination from their prefixes. Rare
tokens are selective alone; frequent ones need pairs or triples, and a somewhat longer prefix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np

# A token in more sets than the first limit is indexed in pairs; above the second, in triples.
CLASS_LIMITS = (32, 1024)


def min_overlap(size: int, percent: int) -> int:
    """Return the minimum number of tokens a set must share with any similar set."""
    return -(-size * percent // 100)


def prefix_signatures(
    size: int, tokens: np.ndarray, frequencies: np.ndarray, percent: int
) -> list[int]:
    """Return the signatures of a set of `size` tokens, given the tokens it shares with other sets.

    `tokens` must be sorted by frequency, then value. Tokens unique to the set come first in its
    prefix, and need no signature because they cannot match another set.
    """
    prefix_length = max(len(tokens) - min_overlap(size, percent) + 1, 0)
    classes = np.searchsorted(CLASS_LIMITS, frequencies) + 1
    num_rare = min(int(np.count_nonzero(classes == 1)), prefix_length)
    signatures = set(tokens[:num_rare].tolist())
    if num_rare < prefix_length:
        frequent = list(zip(tokens[num_rare:].tolist(), classes[num_rare:].tolist()))
        # Two sets match under the grouping for the smaller size, rounded down to a power of two.
        for bits in range(
            min_overlap(size, percent).bit_length(), size.bit_length() + 1
        ):
            num_groups = _groups_per_class(1 << (bits - 1), percent)
            signatures.update(
                _hash_combinations(frequent, num_groups, prefix_length - num_rare)
            )
    return sorted(signatures)


def _groups_per_class(size: int, percent: int) -> int:
    """Return a group count that keeps combinations linear in `size` and the prefix in bounds."""
    overlap = min_overlap(size, percent)
    uncounted = sum(range(len(CLASS_LIMITS) + 1))
    return min(max((size - overlap) // 2, 1), (overlap - 1) // uncounted)


def _hash_combinations(
    frequent: list[tuple[int, int]], num_groups: int, remaining: int
) -> Iterator[int]:
    if not num_groups:
        yield from (token for token, _ in frequent[:remaining])
        return
    tokens_by_group = defaultdict(list)
    for token, k in frequent:
        group_tokens = tokens_by_group[k, token % num_groups]
        yield from (
            hash((*others, token)) for others in combinations(group_tokens, k - 1)
        )
        group_tokens.append(token)
        remaining -= len(group_tokens) >= k
        if not remaining:
            return
