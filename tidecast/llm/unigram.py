"""SentencePiece encoding and decoding, using unigram Viterbi search (Kudo 2018) with byte fallback."""

from __future__ import annotations

import io
import re
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidecast.functions.sql import quoted
from tidecast.llm.batches import (
    CharacterBatch,
    WordBatch,
    lengths_to_bounds,
    flatten_to_bytes,
    to_list_array,
    bounds_to_segment_ids,
    apply_chunked_udf,
    apply_text_udf,
    segment_sums,
    to_string_array,
)
from tidecast.llm.columns import expand_struct
from tidecast.llm.trie import DoubleArrayTrie

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

_NO_PIECE, _UNKNOWN = -1, -2
# Protobuf field numbers and the unigram enum value in SentencePiece's model format.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM = 2, 3, 1
_LONG_STRETCH = 256
_ENCODED_SCHEMA = {
    "ids": "array<int>",
    "n_tokens": "bigint",
    "n_byte_tokens": "bigint",
    "log_score": "double",
    "round_trip": "boolean",
}


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message, keeping each field's last value. SentencePiece has no API for the model type."""
    stream, fields = io.BytesIO(message), {}

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        fields[field] = (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
    return fields


class PieceModel:
    """A vocabulary of pieces with log scores, plus 256 byte-fallback ids for out-of-vocabulary characters.

    ``SPACE_MARKER`` in a piece represents a space. A literal marker in a text is therefore encoded as bytes, so it
    survives a round trip.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        piece_to_id = {
            piece.replace(SPACE_MARKER, " "): piece_id
            for piece_id, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(piece_to_id)
        self._splits_at_words = not any(
            re.search("[^ ] ", piece) for piece in piece_to_id
        )
        self._byte_ids = np.array(byte_ids, np.int32)

        # Two sentinel scores follow the last id, addressed by the negative indexes _UNKNOWN and _NO_PIECE.
        self.size = max([*pieces, *byte_ids]) + 1
        scores = [score for _, score in pieces.values()]
        self._scores = np.append(
            np.zeros(self.size), [min(scores, default=0) - UNKNOWN_PENALTY, -np.inf]
        )
        self._scores[list(pieces)] = scores
        self._scores[self._byte_ids[np.arange(256) & 0xC0 != 0x80]] = self._scores[
            _UNKNOWN
        ]

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {byte_id: bytes([byte]) for byte, byte_id in enumerate(byte_ids)}
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size + 1)],
            pa.binary(),
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece model that has byte fallback and applies no normalization except a leading space.

        A unigram model provides its own log scores. A BPE model only ranks its pieces, so their log probabilities are
        derived from rank using Zipf's law. The resulting ids decode identically, but rarely match those of BPE merging.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        byte_ids = [piece_id for piece_id in all_ids if model.is_byte(piece_id)]
        probe = " A  \N{LATIN SMALL LIGATURE FI}\t"
        if len(byte_ids) != 256 or model.normalize(probe) != f" {probe}".replace(
            " ", SPACE_MARKER
        ):
            raise ValueError(
                f"{path} lacks byte fallback or rewrites texts, so it cannot encode them without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (
            _fields(_fields(model.serialized_model_proto())[_TRAINER_SPEC]).get(
                _MODEL_TYPE, _UNIGRAM
            )
            != _UNIGRAM
        ):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(dict(zip(ids, zip(model.id_to_piece(ids), scores))), byte_ids)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids. If no piece spans two words, each distinct word is segmented only once."""
        data, bounds = flatten_to_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_start = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        words = WordBatch.of(
            to_string_array(data, starts), np.searchsorted(starts, bounds)
        )
        ids_per_word = self._segment(CharacterBatch.of(words.distinct)).take(
            words.indexes
        )
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.bounds]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        piece_bytes = self._surfaces.take(
            np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
        )
        text_bytes = pc.binary_join(
            to_list_array(
                piece_bytes,
                lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in text_bytes.to_pylist()
            ],
            pa.string(),
        )

    def describe(self, ids: pa.ListArray) -> dict:
        flat_ids = ids.values.to_numpy()
        bounds = ids.offsets.to_numpy()
        return {
            "n_tokens": np.diff(bounds),
            "n_byte_tokens": segment_sums(np.isin(flat_ids, self._byte_ids), bounds),
            "log_score": np.bincount(
                bounds_to_segment_ids(bounds), self._scores[flat_ids], len(ids)
            ),
        }

    def _segment(self, chars: CharacterBatch) -> pa.ListArray:
        lattice, cuts = self._lattice(chars)
        ends = self._best_path(lattice, cuts)
        starts = np.append(0, ends)[:-1]
        pieces = lattice[ends - starts - 1, ends]

        token_counts = np.where(
            pieces == _UNKNOWN, chars.offsets[ends] - chars.offsets[starts], 1
        )
        ids = np.repeat(pieces, token_counts)
        id_bounds = lengths_to_bounds(token_counts)
        fallback = np.flatnonzero(ids == _UNKNOWN)
        piece_indexes = np.searchsorted(id_bounds, fallback, "right") - 1
        ids[fallback] = self._byte_ids[
            chars.data[
                chars.offsets[starts[piece_indexes]]
                + fallback
                - id_bounds[piece_indexes]
            ]
        ]
        return to_list_array(ids, id_bounds[np.searchsorted(starts, chars.bounds)])

    def _lattice(self, chars: CharacterBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice of piece ids by length and end position, and the cut points that no piece crosses."""
        size = len(chars.codes)
        matches = list(self._trie.matches(chars.codes, chars.bounds))
        lattice = np.full((max(len(matches), 1), size + 1), _NO_PIECE, np.int32)
        lattice[0] = _UNKNOWN
        max_ends = np.arange(size + 1)
        for length, (starts, ids) in enumerate(matches, 1):
            lattice[length - 1, starts + length] = ids
            max_ends[starts + 1] = starts + length
        return lattice, np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(size + 1)
        )

    def _best_path(self, lattice: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Return the end positions of the pieces on the Viterbi path.

        The search is vectorized across the spans between cut points. A long span, such as a run of one character, would
        be the only active span for most of its steps, so it uses a scalar loop that finds the same path.
        """
        order = np.argsort(np.diff(cuts))
        span_starts = cuts[order]
        span_lengths = np.diff(cuts)[order]
        best_scores = np.zeros(lattice.shape[1])
        backpointers = np.zeros(lattice.shape[1], np.int64)
        is_long = span_lengths > _LONG_STRETCH
        for span_start, span_length in zip(span_starts[is_long], span_lengths[is_long]):
            span = slice(span_start + 1, span_start + span_length + 1)
            backpointers[span] = np.fromiter(
                self._last_lengths(lattice[:, span]), np.int64, span_length
            )

        span_starts = span_starts[~is_long]
        span_lengths = span_lengths[~is_long]
        for step in range(1, span_lengths.max(initial=0) + 1):
            first_active, first_unfinished = np.searchsorted(
                span_lengths, [step, step + 1]
            )
            ends = span_starts[first_active:] + step
            max_length = min(step, len(lattice))
            lengths = np.arange(max_length, 0, -1)[:, None]
            path_scores = best_scores.take(ends - lengths) + self._scores.take(
                lattice[:max_length].take(ends, axis=1)[::-1]
            )
            backpointers[ends] = max_length - path_scores.argmax(axis=0)
            best_scores[ends[first_unfinished - first_active :]] = path_scores.max(
                axis=0
            )[first_unfinished - first_active :]

        on_path = np.zeros(lattice.shape[1], bool)
        cursors = cuts
        while cursors.size:
            on_path[cursors] = True
            cursors = cursors - backpointers[cursors]
            cursors = cursors[~on_path[cursors]]
        return np.flatnonzero(on_path)[1:]

    def _last_lengths(self, sublattice: np.ndarray) -> Iterator[int]:
        """Yield the backpointer for each position of one span: the length of the last piece on the best path to it."""
        recent_scores = deque([0.0], len(sublattice))
        for start in range(0, sublattice.shape[1], _LONG_STRETCH):
            for scores in self._scores[
                sublattice[:, start : start + _LONG_STRETCH].T
            ].tolist():
                best_score, length = max(zip(map(add, recent_scores, scores), count(1)))
                recent_scores.appendleft(best_score)
                yield length


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add each text's highest-scoring ``ids``, with ``log_score``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. Ties go to the path with the longer last piece. Null
    and empty texts have no ids and score 0, and long texts are not truncated. Duplicate rows are preserved, existing
    columns with these names are replaced, and empty input produces no rows.
    """

    def encode_chunk(texts: pa.StringArray) -> dict:
        ids = model.encode(texts)
        return {
            "ids": ids,
            "round_trip": pc.equal(model.decode(ids), texts),
            **model.describe(ids),
        }

    return expand_struct(docs, apply_text_udf(encode_chunk, _ENCODED_SCHEMA, text_col))


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each list of ids into ``text_col``, converting markers to spaces and removing the leading space.

    A null list decodes to an empty string. Null, control and out-of-range ids are skipped, and byte ids that form
    invalid UTF-8 decode to U+FFFD. Long lists are not truncated. Duplicate rows are preserved, an existing
    ``text_col`` is replaced, and empty input produces no rows.
    """
    ids = col(quoted(ids_col))
    return expand_struct(
        df,
        apply_chunked_udf(
            lambda chunk: {text_col: model.decode(chunk)}, {text_col: "string"}, ids
        ),
    )
