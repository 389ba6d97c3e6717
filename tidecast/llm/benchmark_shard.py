"""Array-backed suffix automaton for one shard of a benchmark, with n-gram search over input texts.

A *window* is an n-gram of ``window`` consecutive words from an item, or the entire item if it is shorter.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidecast.llm.batches import (
    WordBatch,
    lengths_to_bounds,
    flatten_to_bytes,
    to_string_array,
)
from tidecast.llm.mapped import Arrays
from tidecast.llm.suffix_automaton import ROOT, SuffixAutomaton

_SLOTS_PER_PAIR = 16


def _hash_bigrams_to_slots(word_ids: np.ndarray, num_slots: int) -> np.ndarray:
    return (word_ids[:-1].astype(np.int64) * 1_000_003 + word_ids[1:]) & (num_slots - 1)


def build_shard(item_ids: pa.StringArray, words: WordBatch, window: int) -> Arrays:
    items = [words.indexes[start:end].tolist() for start, end in pairwise(words.bounds)]
    automaton = SuffixAutomaton(items)
    link, length = automaton.link, automaton.length
    states_by_length = sorted(range(1, len(link)), key=length.__getitem__)

    # A state represents at most one window, since all its strings are suffixes of its longest one.
    window_state = list(range(len(link)))
    for state in states_by_length:
        if length[link[state]] >= window:
            window_state[state] = window_state[link[state]]
    window_size, postings = [0] * len(link), []
    for item_idx, item in enumerate(items):
        size = min(window, len(item))
        for state, match_length in automaton.longest_matches(item):
            if match_length >= size:
                window_size[window_state[state]] = size
                postings.append(window_state[state] << 32 | item_idx)
    nearest_window = [ROOT] * len(link)
    for state in states_by_length:
        nearest_window[state] = (
            state if window_size[state] else nearest_window[link[state]]
        )

    postings = np.unique(np.array(postings, np.int64))
    item_lengths = np.diff(words.bounds)
    postings = postings[np.asarray(item_ids.is_valid())[postings.astype(np.int32)]]
    shortest_window = np.full(len(words.distinct) + 1, np.iinfo(np.int32).max, np.int32)
    np.minimum.at(
        shortest_window,
        words.indexes,
        np.repeat(np.minimum(item_lengths, window), item_lengths),
    )
    bigram_filter = np.zeros(
        1 << (_SLOTS_PER_PAIR * len(words.indexes)).bit_length(), np.uint8
    )
    bigram_filter[_hash_bigrams_to_slots(words.indexes, len(bigram_filter))] = 1
    return automaton.arrays() | {
        "window_size": np.array(window_size, np.int32),
        "nearest_window": np.array(nearest_window, np.int32),
        "holder_bounds": lengths_to_bounds(
            np.bincount(postings >> 32, None, len(link))
        ).astype(np.int32),
        "holders": postings.astype(np.int32),
        "shortest_window": shortest_window,
        "pair_seen": bigram_filter,
        **dict(zip(("word_bytes", "word_bounds"), flatten_to_bytes(words.distinct))),
        **dict(zip(("id_bytes", "id_bounds"), flatten_to_bytes(item_ids))),
    }


class BenchmarkShard:
    """Searches the arrays produced by ``build_shard`` without copying them."""

    def __init__(self, arrays: Arrays, window: int):
        self._arrays, self._window = arrays, window

    def occurrences(self, words: WordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(text index, start word, end word, longest match, state)`` per window match, in order of its end."""
        nearest_window, window_size, link = self._views(
            "nearest_window", "window_size", "link"
        )
        symbols = self._symbols(words)
        for start, end in self._stretches(symbols, words.bounds):
            text_idx = int(np.searchsorted(words.bounds, start, "right")) - 1
            matches = self._longest_matches(symbols[start:end].tolist())
            for stop, (state, length) in enumerate(
                matches, start - int(words.bounds[text_idx]) + 1
            ):
                while (state := nearest_window[state]) != ROOT:
                    if (size := window_size[state]) <= length:
                        yield text_idx, stop - size, stop, (
                            length if size == self._window else size
                        ), state
                    state = link[state]

    def items_of(self, states: Iterable[int]) -> set[str]:
        """Return the ids of the items that contain the windows of the given states."""
        bounds, postings, id_bytes, id_bounds = self._views(
            "holder_bounds", "holders", "id_bytes", "id_bounds"
        )
        items = {
            item
            for state in states
            for item in postings[bounds[state] : bounds[state + 1]]
        }
        return {
            str(id_bytes[id_bounds[item] : id_bounds[item + 1]], "utf-8")
            for item in items
        }

    def _views(self, *names: str) -> list[memoryview]:
        return [memoryview(self._arrays[name]) for name in names]

    def _symbols(self, words: WordBatch) -> np.ndarray:
        """Map each word to its index in the shard's vocabulary, or -1 if it is out of vocabulary."""
        vocabulary = to_string_array(
            self._arrays["word_bytes"], self._arrays["word_bounds"]
        )
        positions = (
            pc.index_in(vocabulary, value_set=words.distinct).fill_null(-1).to_numpy()
        )
        symbols = np.full(len(words.distinct) + 1, -1, np.int32)
        symbols[positions] = np.arange(len(positions))
        return symbols[words.indexes]

    def _longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        bounds, labels, targets, link, lengths = self._views(
            "move_bounds", "symbols", "targets", "link", "length"
        )
        state, length = ROOT, 0
        for symbol in symbols:
            while True:
                transition = bisect_left(
                    labels, symbol, bounds[state], bounds[state + 1]
                )
                if transition < bounds[state + 1] and labels[transition] == symbol:
                    state, length = targets[transition], length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                length = lengths[state]
            yield state, length

    def _stretches(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate segments to scan. A window cannot span a bigram that occurs in no item."""
        bigram_filter = self._arrays["pair_seen"]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            bigram_filter[_hash_bigrams_to_slots(symbols, len(bigram_filter))] == 0
        )
        is_boundary[bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_lengths = np.repeat(np.diff(boundaries), np.diff(boundaries))
        candidate_words = np.flatnonzero(
            self._arrays["shortest_window"][symbols] <= segment_lengths
        )
        candidate_segments = np.unique(
            np.searchsorted(boundaries, candidate_words, "right") - 1
        )
        return zip(
            boundaries[candidate_segments].tolist(),
            boundaries[candidate_segments + 1].tolist(),
        )
