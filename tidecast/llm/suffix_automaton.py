"""A generalised suffix automaton (Blumer et al. 1985) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from tidecast.llm.batches import lengths_to_bounds, bounds_to_segment_ids

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings that share a set of end positions.

    ``moves`` holds each state's transitions, ``length`` the length of its longest substring, and ``link`` its suffix
    link: the state of the longest suffix with more end positions. There are fewer than two states per input symbol.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        transitions = self.moves
        suffix_links = self.link
        lengths = self.length
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state].get(symbol, ROOT)
            length += state != ROOT
            yield state, length

    def arrays(self) -> dict[str, np.ndarray]:
        """Export the automaton as flat arrays that use a tenth of the memory.

        Transitions are stored in CSR layout with ``move_bounds`` as the offsets, sorted by symbol within each state.
        """
        bounds = lengths_to_bounds(np.fromiter(map(len, self.moves), np.int32))
        symbols = np.fromiter(chain.from_iterable(self.moves), np.int32)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, self.moves)), np.int32
        )
        order = np.argsort(bounds_to_segment_ids(bounds) << 32 | symbols)
        transitions = {
            "move_bounds": bounds.astype(np.int32),
            "symbols": symbols[order],
            "targets": targets[order],
        }
        return transitions | {
            "link": np.array(self.link, np.int32),
            "length": np.array(self.length, np.int32),
        }

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._successor(last, symbol)
        state = self._add_state({}, ROOT, self.length[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._successor(last, symbol)
        return state

    def _successor(self, source: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``source`` plus ``symbol``.

        The transition's target is cloned if it also represents longer strings.
        """
        target = self.moves[source][symbol]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[source] + 1
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(symbol) == target:
            self.moves[source][symbol] = clone
            source = self.link[source]
        return clone
