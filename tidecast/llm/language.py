"""Language identification by cross-parsing (Ziv and Merhav 1993).

A text is greedily parsed into the longest phrases that occur in a language's training text. Each phrase costs the bits
of a pointer into that text, so the phrase count estimates the cross entropy. The lowest-cost language is predicted.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidecast.functions.sql import quoted
from tidecast.llm.batches import (
    lengths_to_bounds,
    flatten_to_bytes,
    bounds_to_segment_ids,
    apply_text_udf,
    segment_sums,
)
from tidecast.llm.columns import sanitize_text, expand_struct
from tidecast.llm.groups import stratified_sample
from tidecast.llm.mapped import Arrays, build_per_group
from tidecast.llm.suffix_automaton import SuffixAutomaton

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 64
# Each block's log-likelihoods are scaled to this many bytes so that scores do not saturate.
EVIDENCE_BYTES = 3

# Parsing is vectorized over blocks. Phrases can span blocks, so the block size does not affect phrase counts.
BLOCK_BYTES = 256
_WARMUP_BYTES = 128
_PADDING = 0
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code) in string.ascii_lowercase else ord(" ")
    for code in range(256)
)


def normalize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and per-text bounds, collapsing ASCII non-letters to a single space after each word."""
    data, bounds = flatten_to_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8)
    is_letter = data != ord(" ")
    follows_letter = np.append(False, is_letter)
    follows_letter[bounds] = False
    keep_mask = is_letter | follows_letter[:-1]
    return data[keep_mask], bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds)


def build_phrase_counter(texts: pa.StringArray) -> Arrays:
    """Build a packed suffix automaton over the full texts, using about 30 bytes per input byte.

    Each state has one cell per 32 symbols. A cell's low bits are a bitmask of the symbols that have a transition, and
    its high bits are their offset into ``entries``. An entry is twice the index of the next state's first cell, plus 1
    if the transition starts a phrase.
    """
    data, bounds = normalize(texts)
    alphabet, symbol_ids = np.unique(data, return_inverse=True)
    byte_to_symbol = np.full(256, len(alphabet), np.int64)
    byte_to_symbol[alphabet] = np.arange(len(alphabet))
    automaton = SuffixAutomaton(
        symbol_ids[start:end].tolist() for start, end in pairwise(bounds)
    ).arrays()

    cells_per_state = len(alphabet) // 32 + 1
    transition_cells = (
        bounds_to_segment_ids(automaton["move_bounds"]) * cells_per_state
        + automaton["symbols"] // 32
    )
    masks = np.bincount(
        transition_cells,
        2.0 ** (automaton["symbols"] % 32),
        len(automaton["link"]) * cells_per_state,
    ).astype(np.int64)
    entries = 2 * cells_per_state * automaton["targets"]
    entry_offsets = lengths_to_bounds(np.bitwise_count(masks))[:-1]
    # A byte with no transition starts a new phrase using the root's transition, as does any byte read at the root.
    masks[:cells_per_state] = 0
    restarts = np.ones(256, np.int32)
    restarts[alphabet], restarts[_PADDING] = entries[: len(alphabet)] + 1, 0
    return {
        "cells": entry_offsets << 32 | masks,
        "entries": np.append(entries, np.int32(0)),
        "restarts": restarts,
        "cell_of_byte": (byte_to_symbol // 32).astype(np.int32),
        "bit_of_byte": 1 << byte_to_symbol % 32,
        "bits_per_phrase": np.log2([len(data) + 256]),
    }


class PhraseCounter:
    """Counts phrases in texts using the arrays from ``build_phrase_counter``."""

    def __init__(self, arrays: Arrays):
        self._tables = [
            arrays[name]
            for name in ("cells", "entries", "restarts", "cell_of_byte", "bit_of_byte")
        ]

    def count(self, blocks: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases that start in each block (one column of bytes).

        ``is_continuation`` marks blocks that continue the previous block's text. Parses from different offsets converge
        quickly, so a warm-up pass over each block's tail almost always predicts the next block's start state. Blocks
        with a mispredicted start state are reparsed individually.
        """
        warmup_states, _ = self._parse_all(
            blocks[-_WARMUP_BYTES:], np.zeros(len(is_continuation), np.int32)
        )
        start_states = np.roll(warmup_states, 1) * is_continuation
        end_states, counts = self._parse_all(blocks, start_states)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                i < len(is_continuation)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], counts[i] = self._parse_one(
                    blocks[:, i], int(start_states[i])
                )
                i += 1
        return counts

    def _parse_all(
        self, blocks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (cells, entries, restarts, cell_of_byte, bit_of_byte), counts = (
            self._tables,
            np.zeros_like(states),
        )
        for byte_row in blocks:
            cell = cells.take((states >> 1) + cell_of_byte.take(byte_row))
            bit = bit_of_byte.take(byte_row)
            next_states = entries.take((cell >> 32) + np.bitwise_count(cell & bit - 1))
            states = np.where(cell & bit, next_states, restarts.take(byte_row))
            counts += states & 1
        return states, counts

    def _parse_one(self, block: np.ndarray, state: int) -> tuple[int, int]:
        (cells, entries, restarts, cell_of_byte, bit_of_byte), count = (
            map(memoryview, self._tables),
            0,
        )
        for byte in block.tolist():
            cell = cells[(state >> 1) + cell_of_byte[byte]]
            bit = bit_of_byte[byte]
            state = (
                entries[(cell >> 32) + (cell & bit - 1).bit_count()]
                if cell & bit
                else restarts[byte]
            )
            count += state & 1
        return state, count


class LanguageModel:
    """Holds one loader per language, each returning the arrays for that language's phrase counter."""

    def __init__(self, loaders: Mapping[str, Callable[[], Arrays]]):
        self.languages = sorted(loaders)
        self._counters = [loaders[language] for language in self.languages]

    @classmethod
    def of(cls, texts_by_language: Mapping[str, Sequence[str]]) -> LanguageModel:
        """Build an in-memory model from a few texts per language. The model is serialized with the tasks."""
        return cls(
            {
                lang: partial(dict, build_phrase_counter(pa.array(texts, pa.string())))
                for lang, texts in texts_by_language.items()
            }
        )

    def phrases(self, texts: pa.StringArray) -> np.ndarray:
        """Return the phrase count for each text (rows) in each language (columns)."""
        counts, _, bounds = self._per_block(texts)
        return np.column_stack(
            [segment_sums(lang_counts, bounds) for lang_counts in counts.T]
        )

    def _per_block(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return phrase counts per block and language, unpadded block sizes, and per-text block bounds."""
        data, bounds = normalize(texts)
        padding = -np.diff(bounds) % BLOCK_BYTES
        block_bounds = lengths_to_bounds(np.diff(bounds) + padding) // BLOCK_BYTES
        blocks = np.insert(data, np.repeat(bounds[1:], padding), _PADDING).reshape(
            -1, BLOCK_BYTES
        )
        blocks = blocks.T.astype(np.intp, order="C")
        is_continuation = ~np.isin(np.arange(blocks.shape[1]), block_bounds)
        counts = [
            PhraseCounter(load_arrays()).count(blocks, is_continuation)
            for load_arrays in self._counters
        ]
        return np.column_stack(counts), (blocks != _PADDING).sum(axis=0), block_bounds

    def predict(self, texts: pa.StringArray) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        counts, block_sizes, bounds = self._per_block(texts)
        bits_per_phrase = np.concatenate(
            [load_arrays()["bits_per_phrase"] for load_arrays in self._counters]
        )
        best_lang_ids = (
            np.column_stack(
                [segment_sums(lang_counts, bounds) for lang_counts in counts.T]
            )
            * bits_per_phrase
        ).argmin(axis=1)
        likelihoods = np.exp2(
            -EVIDENCE_BYTES * counts * bits_per_phrase / block_sizes[:, None]
        )
        text_ids = bounds_to_segment_ids(bounds)
        weighted_probs = (
            block_sizes
            * likelihoods[np.arange(len(text_ids)), best_lang_ids[text_ids]]
            / likelihoods.sum(axis=1)
        )
        scores = np.minimum(
            np.bincount(text_ids, weighted_probs, len(texts))
            / np.maximum(segment_sums(block_sizes, bounds), 1),
            1,
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        return {
            "lang_pred": pc.if_else(
                has_letter, pa.array(self.languages).take(best_lang_ids), UNDETERMINED
            ),
            "score": pc.if_else(has_letter, scores, 0.0),
        }


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Train on the full text of at most ``texts_per_language`` documents per language, sampled by hash.

    Each language is built in its own task, which needs about 400 times the size of the sampled texts in memory. The
    result is memory-mapped wherever it is used. Rows with a null language or no letters are ignored, and duplicate
    rows count once.
    """
    text_expr = sanitize_text(text_col)
    labelled_df = docs.selectExpr(
        f"xxhash64({quoted(id_col)}, {text_expr}) AS lot",
        f"string({quoted(lang_col)}) AS lang",
        f"{text_expr} AS text",
    ).filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    sample_df = stratified_sample(labelled_df, texts_per_language, "lot", "lang")

    def build_language_arrays(group: pa.Table) -> Arrays:
        return build_phrase_counter(
            group.sort_by("lot")["text"].combine_chunks().cast(pa.string())
        )

    return LanguageModel(
        build_per_group(
            sample_df,
            "lang",
            docs.sparkSession.sparkContext.defaultParallelism,
            build_language_arrays,
        )
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's normalized likelihood averaged over the text's blocks.

    An even mix of two languages scores about 0.5, and ties are broken by language name. Null texts and texts without
    letters get ``und`` and 0, as do all texts if the model has no languages. Long texts are not truncated. Duplicate
    rows are preserved, existing columns with these names are overwritten, and empty input produces empty output.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            model.predict, {"lang_pred": "string", "score": "double"}, text_col
        ),
    )
