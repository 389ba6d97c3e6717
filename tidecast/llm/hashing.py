"""64-bit word hashing, and mixing primitives for combining word hashes into n-gram hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from tidecast.llm.batches import WordBatch

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_words(words: WordBatch) -> np.ndarray:
    """Return the hash of every word in the batch, in order. Each distinct word is hashed only once."""
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.indexes]
