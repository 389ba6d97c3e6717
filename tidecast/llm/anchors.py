"""Select an anchor substring for every sliding window of a text, using mod-minimizers (Groot Koerkamp and Pibiri 2024).

The selection depends only on the window's bytes, so identical windows have the same anchor at the same offset.
Adjacent windows usually share an anchor, forming *runs* that can be shuffled as a single record.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidecast.llm.hashing import GOLDEN_GAMMA, mix64
from tidecast.llm.suffix_sort import PrefixHashes

MAX_WINDOWS_PER_RUN = 32
_MIN_SEED_BYTES = 7

# ``number`` is the run's index within its ``text``, while ``start`` is a byte offset into the concatenated texts.
# ``lead`` is the anchor's offset in the run's first window.
RUN_DTYPE = np.dtype(
    [(name, "i8") for name in ("text", "number", "start", "windows", "lead")]
    + [("anchor", "u8")]
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class AnchorScheme:
    """Mod-minimizer sampling scheme for a given window size.

    For 50-byte windows, anchors are 29 bytes long, and runs contain 15 windows on average and 22 at most.
    """

    window: int

    def __post_init__(self):
        if self.window <= _MIN_SEED_BYTES:
            raise ValueError(
                f"a window needs more than {_MIN_SEED_BYTES} bytes, not {self.window}"
            )

    @property
    def longest_run(self) -> int:
        return min((self.window + 1 - _MIN_SEED_BYTES) // 2, MAX_WINDOWS_PER_RUN)

    @property
    def run_bytes(self) -> int:
        return self.window + self.longest_run - 1

    def runs(self, hashes: PrefixHashes, bounds: np.ndarray) -> np.ndarray:
        """Return ``RUN_DTYPE`` records for the texts delimited by ``bounds``. Each window is in exactly one run."""
        num_windows = int(bounds[-1]) - self.window + 1
        max_run_length = self.longest_run
        if num_windows <= 0:
            return np.zeros(0, RUN_DTYPE)
        seed_keys = (
            hashes.of_all(self.window - 2 * max_run_length + 1) * GOLDEN_GAMMA
            >> 32
            << 32
        )
        seed_keys |= np.arange(len(seed_keys), dtype=np.uint64)
        positions = np.arange(num_windows, dtype=np.int32)
        anchors = _sliding_minimum(seed_keys, 2 * max_run_length).astype(np.int32)
        anchors -= (anchors - positions >= max_run_length) * np.int32(max_run_length)
        anchors[
            positions
            > np.repeat((bounds[1:] - self.window).astype(np.int32), np.diff(bounds))[
                :num_windows
            ]
        ] = -1

        run_bounds = np.flatnonzero(
            np.diff(anchors, prepend=np.int32(-1), append=np.int32(-1))
        )
        is_valid = anchors[run_bounds[:-1]] >= 0
        starts = run_bounds[:-1][is_valid]
        runs = np.zeros(len(starts), RUN_DTYPE)
        runs["text"] = text_ids = np.searchsorted(bounds, starts, "right") - 1
        runs["number"] = (
            np.arange(len(starts)) - np.searchsorted(starts, bounds)[text_ids]
        )
        runs["start"], runs["windows"], runs["lead"] = (
            starts,
            np.diff(run_bounds)[is_valid],
            anchors[starts] - starts,
        )
        runs["anchor"] = mix64(
            hashes.at(anchors[starts], self.window - max_run_length + 1)
        )
        return runs

    def single_windows(self, hashes: PrefixHashes, runs: np.ndarray) -> np.ndarray:
        """Explode ``runs`` into single-window runs, each using the entire window as its anchor."""
        exploded = np.repeat(runs, runs["windows"])
        exploded["start"] += window_offsets(runs["windows"])
        exploded["windows"], exploded["lead"] = 1, 0
        exploded["anchor"] = mix64(hashes.at(exploded["start"], self.window))
        return exploded


def window_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return each window's offset within its run, given the number of windows in each consecutive run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        run_lengths.cumsum() - run_lengths, run_lengths
    )
