"""Suffix mergesort with logarithmic-time comparisons based on polynomial prefix hashes (Karp and Rabin 1987).

Adjacent suffixes are verified byte by byte after the hash-based sort, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

HASH_BASE = 0xD6E8FEB86659FD93

Extensions = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MAX_CACHED_POWERS = 1 << 20
_powers_cache: dict[int, np.ndarray] = {}


def _get_powers(base: int, count: int) -> np.ndarray:
    """Return at least ``count`` consecutive powers of ``base`` modulo 2**64, starting at exponent 1."""
    if count > _MAX_CACHED_POWERS:
        return np.cumprod(np.full(count, base, np.uint64))
    if base not in _powers_cache:
        _powers_cache[base] = np.cumprod(np.full(_MAX_CACHED_POWERS, base, np.uint64))
    return _powers_cache[base]


class PrefixHashes:
    """Computes the hash of any substring of ``data`` in constant time. ``base`` must be odd."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE):
        count = len(data) + 1
        self._sums = np.zeros(count, np.uint64)
        np.cumsum(data * _get_powers(base, count)[: len(data)], out=self._sums[1:])
        self._scales = _get_powers(pow(base, -1, 1 << 64), count)

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums.take(starts + lengths) - self._sums.take(starts)
        ) * self._scales.take(starts)

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length, indexed by start offset."""
        return (self._sums[length:] - self._sums[:-length]) * self._scales[
            : len(self._sums) - length
        ]


class Suffixes:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. Every suffix used must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASE):
        self._data = data
        self._depth = depth
        self._hashes = PrefixHashes(data, base)

    def sort(
        self, starts: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort ``starts`` by group and then by suffix, and the matching LCP array: each
        suffix's longest common prefix length with its predecessor, or 0 for the first suffix of a group.
        """
        order = np.argsort(groups, kind="stable")
        groups = groups[order]
        order = self._mergesort(starts, order, groups, self._hashed_extensions)
        non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        lcp = np.zeros(len(order), np.int64)
        while True:
            previous = starts[order[non_first - 1]]
            current = starts[order[non_first]]
            lcp[non_first] = self._exact_extensions(previous, current)
            out_of_order = self._precedes(current, previous, lcp[non_first])
            if not out_of_order.any():
                return order, lcp
            unsorted = np.isin(groups, groups[non_first[out_of_order]])
            order[unsorted] = self._mergesort(
                starts, order[unsorted], groups[unsorted], self._exact_extensions
            )

    def _hashed_extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, found by binary search for the longest prefixes with equal hashes."""
        lcp = np.full(len(a), self._depth)
        unequal = np.flatnonzero(
            self._hashes.at(a, self._depth) != self._hashes.at(b, self._depth)
        )
        a = a[unequal]
        b = b[unequal]
        matched = np.zeros(len(unequal), np.int64)
        for bit in reversed(range((self._depth - 1).bit_length())):
            probe = np.minimum(matched + (1 << bit), self._depth)
            matched = np.where(
                self._hashes.at(a, probe) == self._hashes.at(b, probe), probe, matched
            )
        lcp[unequal] = matched
        return lcp

    def _exact_extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        prefixes = sliding_window_view(self._data, self._depth)
        mismatches = prefixes[a] != prefixes[b]
        return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self._depth)

    def _precedes(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        mismatch_offset = np.minimum(lcp, self._depth - 1)
        return self._data[a + mismatch_offset] < self._data[b + mismatch_offset]

    def _mergesort(
        self,
        starts: np.ndarray,
        order: np.ndarray,
        groups: np.ndarray,
        lcp_fn: Extensions,
    ) -> np.ndarray:
        """Run a bottom-up mergesort, vectorized across groups, inserting right runs into left runs by binary search."""
        rank = np.arange(len(order)) - np.searchsorted(groups, groups)
        for level in range(int(rank.max(initial=0)).bit_length()):
            width = 1 << level
            right = np.flatnonzero(rank & width)
            run_offset = rank[right] % width
            low = right - run_offset - width
            high = right - run_offset
            # Probe the end of the left run first, so duplicates are resolved in one comparison.
            active, probe = np.arange(len(right)), high - 1
            while active.size:
                a = starts[order[right[active]]]
                b = starts[order[probe]]
                is_less = self._precedes(a, b, lcp_fn(a, b))
                high[active[is_less]], low[active[~is_less]] = (
                    probe[is_less],
                    probe[~is_less] + 1,
                )
                active = active[low[active] < high[active]]
                probe = (low[active] + high[active]) // 2
            # Hash collisions can make insertion points non-monotonic; the running maximum keeps output slots unique.
            from_right = np.zeros(len(order), bool)
            from_right[np.maximum.accumulate(low) + run_offset] = True
            merged = np.empty_like(order)
            merged[from_right], merged[~from_right] = (
                order[right],
                order[rank & width == 0],
            )
            order = merged
        return order
