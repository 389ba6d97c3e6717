"""A double-array trie (Aoe 1989) with vectorized prefix search from every position of a text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np


class DoubleArrayTrie:
    """A map from strings to ids. Node ``base[n] + symbol`` is a child of ``n`` if its ``check`` entry is ``n``."""

    def __init__(self, ids: Mapping[str, int]):
        alphabet = [char for char, _ in Counter("".join(ids)).most_common()]
        char_to_symbol = {char: symbol for symbol, char in enumerate(alphabet, 1)}
        self._symbols = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        self._symbols[[ord(char) for char in alphabet]] = list(char_to_symbol.values())

        base, check, value = {}, {}, {}
        occupied, search_start = bytearray([1]), 1
        queue = [(0, 0, list(ids))]
        for node, depth, keys in queue:
            children: dict[int, list[str]] = {}
            for key in keys:
                if len(key) == depth:
                    value[node] = ids[key]
                else:
                    children.setdefault(char_to_symbol[key[depth]], []).append(key)
            if children:
                base[node] = _find_free_base(occupied, sorted(children), search_start)
                search_start = max(search_start, base[node] - 64)
                for symbol, child_keys in children.items():
                    child = base[node] + symbol
                    occupied[child], check[child] = 1, node
                    queue.append((child, depth + 1, child_keys))

        size = len(occupied) + len(alphabet)
        self._base = _to_dense_array(base, size, 0)
        self._check = _to_dense_array(check, size, -1)
        self._value = _to_dense_array(value, size, -1)

    def matches(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of matching keys for lengths 1, 2, ... Matches never cross ``bounds``."""
        symbols = self._symbols.take(codes, mode="clip")
        can_extend = np.ones(len(codes) + 1, bool)
        can_extend[bounds] = False
        cursors = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.int32)
        length = 0
        while cursors.size:
            children = self._base.take(nodes) + symbols.take(cursors)
            valid = np.flatnonzero(self._check.take(children) == nodes)
            cursors = cursors.take(valid) + 1
            nodes = children.take(valid)
            length = length + 1
            ids = self._value.take(nodes)
            terminal = np.flatnonzero(ids >= 0)
            yield cursors.take(terminal) - length, ids.take(terminal)
            active = np.flatnonzero(can_extend.take(cursors))
            cursors = cursors.take(active)
            nodes = nodes.take(active)


def _find_free_base(occupied: bytearray, symbols: list[int], start: int) -> int:
    """Return the first base at or after ``start`` with a free slot for every child, growing ``occupied`` as needed."""
    base = start
    while True:
        occupied.extend(bytes(max(0, base + symbols[-1] + 1 - len(occupied))))
        if not any(occupied[base + symbol] for symbol in symbols):
            return base
        free_slot = occupied.find(0, base + symbols[0] + 1)
        base = (free_slot if free_slot >= 0 else len(occupied)) - symbols[0]


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
