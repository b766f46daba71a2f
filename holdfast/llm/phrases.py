"""Suffix sorting using prefix-free parsing (Boucher et al., 2019).

A trigger is a short window with a small rolling hash. A phrase extends from just after the start of
one trigger to the end of the next, so no phrase suffix that contains its trigger is a prefix of
another. Two text suffixes can therefore be compared by the ranks of their phrase suffixes in the
dictionary of distinct phrases, with ties broken by the rest of the parse.

Only the first `depth` bytes of a suffix are compared. If they contain no trigger, the window with
the smallest hash is used as a fallback. This bounds the phrase length while ensuring that suffixes
that match up to that depth still have the same phrase suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    binary_array,
    run_start_mask,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts, given as bytes and offsets, to compare suffixes by their first `depth` bytes."""

    depth: int

    def __post_init__(self) -> None:
        if self.depth < 6:
            raise ValueError("Repeats must be at least 6 bytes long")

    @property
    def window(self) -> int:
        """Trigger length in bytes: the largest power of two that is at most `depth / 3`."""
        return 1 << ((self.depth // 3).bit_length() - 1)

    def phrases(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each phrase's start, count of full-depth suffixes and trigger position.

        Every text must have at least `depth` bytes.
        """
        triggers = self._closing_triggers(self._rolling_hashes(data))
        start_limits = offsets[1:] - self.depth + 1
        is_boundary = np.append(run_start_mask(triggers), True)
        is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        starts, counts = bounds[:-1], np.diff(bounds)
        is_full_depth = (
            starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
        )
        return (
            starts[is_full_depth],
            counts[is_full_depth],
            triggers[starts[is_full_depth]].astype(np.int64),
        )

    def suffix_order(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted full-depth suffixes and a mask of those equal to their predecessor.

        Suffixes are compared up to `depth` bytes. Each text is an excerpt containing one phrase's
        suffixes to their full depth. A suffix with a fallback trigger may be out of lexicographic
        order, but equal suffixes are always adjacent.
        """
        hashes = self._rolling_hashes(data)
        starts = offsets[:-1]
        closing_triggers = self._closing_triggers(hashes)[starts].astype(np.int64)
        parse, parse_offsets = self._parse(data, offsets, hashes, closing_triggers)
        parse_starts = parse_offsets[:-1]

        _, unique_indices, phrase_ids = np.unique(
            parse[parse_starts], return_index=True, return_inverse=True
        )
        lengths = (closing_triggers + self.window - starts)[unique_indices]
        dictionary_offsets = counts_to_offsets(lengths)
        dictionary_ranks = suffix_ranks(
            data[concat_ranges(starts[unique_indices], lengths)], dictionary_offsets
        )

        tail_order = np.argsort(suffix_ranks(parse, parse_offsets)[parse_starts + 1])
        tail_ranks = np.argsort(tail_order)
        lcp = self._common_prefixes(
            data, closing_triggers[tail_order] + 1, offsets[1:][tail_order]
        )

        counts = np.diff(offsets) - self.depth + 1
        primary_ranks = dictionary_ranks[
            concat_ranges(dictionary_offsets[phrase_ids], counts)
        ]
        secondary_ranks = np.repeat(tail_ranks, counts)
        order = np.argsort(primary_ranks * len(starts) + secondary_ranks)
        suffixes = concat_ranges(starts, counts)[order]
        secondary_ranks = secondary_ranks[order]

        equals_previous = ~run_start_mask(primary_ranks[order])
        ties = np.flatnonzero(equals_previous)
        required_lcp = self.depth - (
            np.repeat(closing_triggers, counts)[order[ties]] + 1 - suffixes[ties]
        )
        equals_previous[ties] = (
            _range_minima(lcp, secondary_ranks[ties - 1], secondary_ranks[ties])
            >= required_lcp
        )
        return suffixes, equals_previous

    @property
    def _threshold(self) -> np.uint32:
        """Hash threshold at which one in `depth / 2` windows is a trigger on average."""
        return np.uint32(2**33 // self.depth)

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the Karp-Rabin hash of each window by combining the hashes of its two halves."""
        hashes, span = _BYTE_HASHES.take(data), 1
        while span < self.window:
            hashes = (
                hashes[:-span] * np.uint32(pow(_HASH_BASE, span, 2**32)) + hashes[span:]
            )
            span *= 2
        return hashes

    def _closing_triggers(self, hashes: np.ndarray) -> np.ndarray:
        """Find each suffix's first trigger within `depth`, or else its minimum-hash window."""
        min_keys = np.maximum(hashes, self._threshold).astype(np.uint64) << np.uint64(
            32
        )
        min_keys |= np.arange(len(min_keys), dtype=np.uint64)
        span = 1
        num_windows = self.depth - self.window + 1
        while span < num_windows:
            step = min(span, num_windows - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return min_keys.astype(np.uint32)

    def _parse(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        hashes: np.ndarray,
        closing_triggers: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each excerpt as lexicographic phrase ranks. Its last phrase is truncated."""
        triggers = np.flatnonzero(hashes <= self._threshold)
        in_bounds = (
            triggers + self.window
            <= offsets[np.searchsorted(offsets, triggers, "right")]
        )
        triggers = np.union1d(triggers[in_bounds], closing_triggers)
        starts = np.sort(np.concatenate((offsets[:-1], triggers + 1)))
        lengths = (
            np.sort(np.concatenate((triggers + self.window, offsets[1:]))) - starts
        )
        phrases = binary_array(
            data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )
        return pc.rank(phrases, tiebreaker="dense").to_numpy(), np.searchsorted(
            starts, offsets
        )

    def _common_prefixes(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each span and the next.

        Spans must be shorter than `depth` bytes.
        """
        padded = np.concatenate((data, np.zeros(self.depth, np.uint8)))
        spans = np.lib.stride_tricks.sliding_window_view(padded, self.depth)[starts]
        mismatches = spans[:-1] != spans[1:]
        lengths = ends - starts
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:])
        )


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the sequences, giving equal suffixes the same rank.

    Uses a variant of prefix doubling that packs as many ranks as fit into each integer sort key.
    """
    ranks = symbols.astype(np.int64) + 1
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(ranks))
    span = 1
    max_length = suffix_lengths.max(initial=0)
    while span < max_length:
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        shifts = range(span, min(span * (63 // bits), max_length), span)
        for shift in shifts:
            keys <<= bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        order = np.argsort(keys)
        ranks[order] = np.cumsum(run_start_mask(keys[order]))
        span += shifts[-1]
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty `values[start:end]`, using the sparse table method."""
    minima = np.zeros(len(starts), values.dtype)
    levels = np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        queries = np.flatnonzero(levels == level)
        span = 1 << level
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - span]
        )
        values = np.minimum(values[:-span], values[span:])
    return minima
