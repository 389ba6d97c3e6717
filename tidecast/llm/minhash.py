"""Word shingles and their one-permutation MinHash signatures (Li, Owen and Zhang 2012; Shrivastava 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tidecast.llm.batches import (
    WHITESPACE,
    WordBatch,
    lengths_to_bounds,
    to_list_array,
    bounds_to_segment_ids,
)
from tidecast.llm.hashing import GOLDEN_GAMMA, mix64, hash_words

SKETCH_SCHEMA = {"size": "bigint", "fingerprint": "binary", "buckets": "array<bigint>"}
SHINGLES_SCHEMA = {
    "size": "bigint",
    "fingerprint": "binary",
    "shingles": "array<bigint>",
    "parity": "array<bigint>",
}
PARITY_WORDS = 32

_EMPTY_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash with LSH banding.

    Two sets with Jaccard similarity s share no bucket with probability (1 - s ** rows) ** bands. With the defaults,
    this false negative rate is 5e-6 at s = 0.75.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4

    def shingle_sets(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, plus per-text bounds."""
        words = WordBatch.split(texts, WHITESPACE)
        word_hashes = hash_words(words)
        lengths = np.diff(words.bounds)
        words_remaining = words.words_left()

        shingles = word_hashes.copy()
        for offset in range(1, self.shingle_words):
            shingles *= GOLDEN_GAMMA
            shingles[:-offset] += word_hashes[offset:] * (
                words_remaining[:-offset] > offset
            )
        shingles = mix64(
            shingles[
                words_remaining
                >= np.repeat(np.minimum(lengths, self.shingle_words), lengths)
            ]
        )
        bounds = lengths_to_bounds(
            np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        )

        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        keep_mask = np.ones(len(shingles) + 1, bool)
        keep_mask[1:-1] = shingles[1:] != shingles[:-1]
        keep_mask[bounds] = True
        return shingles[keep_mask[:-1]], bounds - np.searchsorted(
            np.flatnonzero(~keep_mask), bounds
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash per bin.

        Signatures are densified: each empty bin copies the first non-empty bin in its own pseudorandom probe order.
        """
        num_bins = self.bands * self.rows
        min_hashes = np.full((len(bounds) - 1, num_bins), _EMPTY_SENTINEL, np.uint64)
        flat_indices = bounds_to_segment_ids(bounds) * num_bins + (
            (shingles >> 32) * np.uint64(num_bins) >> 32
        ).view(np.int64)
        np.minimum.at(min_hashes.ravel(), flat_indices, shingles)

        densified = min_hashes.copy()
        set_ids, empty_bins = np.nonzero(
            (min_hashes == _EMPTY_SENTINEL) & (np.diff(bounds) > 0)[:, None]
        )
        for probe_bins in (
            mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            .reshape(num_bins, num_bins)
            .argsort(axis=0)
        ):
            if not set_ids.size:
                break
            densified[set_ids, empty_bins] = fill_values = min_hashes[
                set_ids, probe_bins[empty_bins]
            ]
            set_ids = set_ids[fill_values == _EMPTY_SENTINEL]
            empty_bins = empty_bins[fill_values == _EMPTY_SENTINEL]
        return densified

    def sketch(self, texts: pa.StringArray) -> dict:
        """Return the ``SKETCH_SCHEMA`` fields: each shingle set's size, 128-bit digest and LSH bucket per band."""
        shingles, bounds = self.shingle_sets(texts)
        signatures = self.signatures(shingles, bounds).reshape(
            len(texts), self.rows, self.bands
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = mix64(buckets + signatures[:, row])
        bucket_lists = to_list_array(
            buckets.ravel().view(np.int64), np.arange(len(texts) + 1) * self.bands
        )
        return _fingerprint_sets(shingles, bounds) | {"buckets": bucket_lists}

    def shingles(self, texts: pa.StringArray) -> dict:
        """Return the ``SHINGLES_SCHEMA`` fields. Each shingle flips one bit of ``parity``, so the Hamming distance of
        two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo 2020).
        """
        shingles, bounds = self.shingle_sets(texts)
        parity = np.zeros(len(texts) * PARITY_WORDS, np.uint64)
        parity_indices = bounds_to_segment_ids(bounds) * PARITY_WORDS + (
            (shingles >> 6) % PARITY_WORDS
        ).view(np.int64)
        np.bitwise_xor.at(parity, parity_indices, 1 << (shingles & 63))
        return _fingerprint_sets(shingles, bounds) | {
            "shingles": to_list_array(shingles.view(np.int64), bounds),
            "parity": to_list_array(
                parity.view(np.int64), np.arange(len(texts) + 1) * PARITY_WORDS
            ),
        }


def _fingerprint_sets(shingles: np.ndarray, bounds: np.ndarray) -> dict:
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    return {"size": np.diff(bounds), "fingerprint": digests}
