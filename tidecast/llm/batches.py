"""Executor-side text helpers that split Arrow batches into bounded chunks and read them as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidecast.llm.columns import sanitize_text
from tidecast.schemas import Schema, to_ddl

CHUNK_BYTES = 1 << 19

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWERCASE_TABLE = bytes(range(256)).lower()


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_string_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and their bounds without copying the data."""
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


def flatten_to_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the bounds of each text within them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


@dataclass(frozen=True)
class CharacterBatch:
    """The concatenated code points of a batch of texts. Character ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> CharacterBatch:
        data, byte_bounds = flatten_to_bytes(texts)
        offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<i4")
        return cls(code_points, np.searchsorted(offsets, byte_bounds), data, offsets)


@dataclass(frozen=True)
class WordBatch:
    """The concatenated words of a batch of texts, dictionary-encoded as indexes into ``distinct``."""

    distinct: pa.StringArray
    indexes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, bounds: np.ndarray) -> WordBatch:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def split(cls, texts: pa.StringArray, separators: bytes) -> WordBatch:
        """Tokenize on ASCII separators and lowercase ASCII letters."""
        data, bounds = flatten_to_bytes(texts)
        raw_bytes = data.tobytes()
        in_word = np.frombuffer(
            raw_bytes.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        after_boundary = np.append(True, ~in_word)
        after_boundary[bounds] = True
        starts = np.flatnonzero(in_word & after_boundary[:-1])
        before_boundary = np.append(~in_word, True)
        before_boundary[bounds] = True
        ends = np.flatnonzero(in_word & before_boundary[1:]) + 1
        words = to_string_array(
            raw_bytes.translate(_LOWERCASE_TABLE, separators),
            lengths_to_bounds(ends - starts),
        )
        return cls.of(words, np.searchsorted(starts, bounds))

    def positions_in(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return each distinct word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return pc.index_in(self.distinct, value_set=vocabulary).fill_null(-1).to_numpy()

    def words_left(self) -> np.ndarray:
        """Return the number of words remaining in the text at each position, including the current word."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.indexes)
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as distinct word indexes, their counts, and the bounds of each text."""
        packed_keys, counts = np.unique(
            bounds_to_segment_ids(self.bounds) << 32 | self.indexes, return_counts=True
        )
        return (
            packed_keys & 0xFFFFFFFF,
            counts,
            np.searchsorted(packed_keys, np.arange(len(self.bounds)) << 32),
        )


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``size`` bytes or list elements to limit memory use. A text or list is never split."""
    if pa.types.is_large_string(values.type):
        values = values.cast(pa.string())
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = lengths_to_bounds(lengths.fill_null(0).to_numpy())[:-1] // size
    chunk_bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)]
    for start, end in zip(chunk_bounds, chunk_bounds[1:]):
        yield values[start:end]
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def apply_chunked_udf(
    func: Callable[[pa.Array], Mapping],
    schema: Schema,
    column: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``column`` in an Arrow UDF and return a struct column.

    ``func`` maps a chunk of values to one array or list per schema field. Each result is yielded immediately, so
    the worker holds at most one input batch and one chunk's intermediate data.
    """
    return_type = StructType.fromDDL(to_ddl(schema))
    fields = list(to_arrow_type(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(func, iter_chunks(batch, size)):
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return arrow_udf(apply, return_type)(column)


def apply_text_udf(
    func: Callable[[pa.StringArray], Mapping],
    schema: Schema,
    text_col: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Run ``apply_chunked_udf`` on a sanitized text column, so ``func`` never receives nulls or invalid UTF-8."""
    return apply_chunked_udf(func, schema, expr(sanitize_text(text_col)), size)
