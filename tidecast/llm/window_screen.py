"""A Bloom filter (Bloom 1970) of benchmark n-grams, which lets most texts skip the lookup in the benchmark shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidecast.llm.batches import WordBatch, segment_sums
from tidecast.llm.hashing import GOLDEN_GAMMA, mix64, hash_words

MAX_SCREEN_BYTES = 1 << 27
_NUM_PROBES = 8


class NgramPrefilter:
    """Flags texts that may contain a benchmark n-gram, with no false negatives.

    An n-gram is any ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. With ``n_bytes``
    as large as the items' text, the false positive rate is about one in a million n-grams. The size is capped at
    ``MAX_SCREEN_BYTES``, beyond which the false positive rate rises.
    """

    def __init__(self, cells: np.ndarray, ngram_size: int):
        """The first ``ngram_size + 1`` cells flag the n-gram sizes present. Merge filters by OR-ing their cells."""
        self.cells, self._window = cells, ngram_size
        self._has_size, self._bits = np.split(cells, [ngram_size + 1])

    @classmethod
    def empty(cls, n_bytes: int, ngram_size: int) -> NgramPrefilter:
        return cls(
            np.zeros(ngram_size + 2 + min(n_bytes, MAX_SCREEN_BYTES) // 8, np.uint64),
            ngram_size,
        )

    def add(self, items: WordBatch) -> None:
        lengths = np.diff(items.bounds)
        ngram_sizes = np.repeat(np.minimum(lengths, self._window), lengths)
        self._has_size[ngram_sizes] = 1
        for size, starts, hashes in self._windows(items):
            hashes = hashes[ngram_sizes[starts] == size]
            for _ in range(_NUM_PROBES):
                hashes = mix64(hashes)
                np.bitwise_or.at(self._bits, *self._places(hashes))

    def suspects(self, texts: WordBatch) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a benchmark n-gram."""
        hits = np.zeros(len(texts.indexes), bool)
        for _, starts, hashes in self._windows(texts):
            for _ in range(_NUM_PROBES):
                hashes = mix64(hashes)
                cell_indices, masks = self._places(hashes)
                is_set = self._bits[cell_indices] & masks != 0
                starts, hashes = starts[is_set], hashes[is_set]
            hits[starts] = True
        return segment_sums(hits, texts.bounds) > 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 6) % len(self._bits), 1 << (hashes & 63)

    def _windows(
        self, words: WordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram size in the filter, with the start offsets and hashes of all n-grams of that size."""
        word_hashes = hash_words(words)
        words_left = words.words_left()
        hashes = np.zeros_like(word_hashes)
        for size in range(1, np.flatnonzero(self._has_size).max(initial=0) + 1):
            hashes = hashes * GOLDEN_GAMMA + np.roll(word_hashes, 1 - size)
            if self._has_size[size]:
                starts = np.flatnonzero(words_left >= size)
                yield size, starts, hashes[starts]
