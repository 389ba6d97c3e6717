"""Count tokens for a byte-level BPE tokenizer without materializing each document's token ids.

BPE never merges across pre-tokens, so a text's token count is the sum of its pre-tokens' counts, and the expensive
merge step runs only once per distinct pre-token in the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from tidecast.functions.sql import quoted, aggregate_by
from tidecast.llm.batches import (
    CharacterBatch,
    WordBatch,
    lengths_to_bounds,
    iter_chunks,
    to_list_array,
    apply_text_udf,
    segment_sums,
    to_string_array,
)
from tidecast.llm.columns import sanitize_text, expand_struct
from tidecast.llm.groups import OutputFileBudget, filter_top_buckets

MAX_COMMON_PRETOKENS = 500_000
MAX_COMMON_BYTES = 32

# Larger chunks deduplicate more pre-tokens locally, which reduces shuffle volume and lookups.
_CHUNK_BYTES = 1 << 21
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_COUNT_SCHEMA = {
    "n_bytes": "bigint",
    "n_pretokens": "bigint",
    "common_tokens": "bigint",
    "rare": "array<struct<pretoken: string, frequency: bigint>>",
}


class PreTokenizer:
    """Vectorized byte-level split into contractions and runs of letters, numbers, other characters or whitespace."""

    def __init__(self, special_tokens: list[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds = np.zeros(0, np.uint8)

    def split(self, texts: pa.StringArray) -> WordBatch:
        chars = CharacterBatch.of(texts)
        classes = self._kinds_of(chars.codes)
        special_spans = list(self._special_spans(chars))
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[chars.bounds] = is_boundary[np.array(special_spans, int)] = True

        # Split off the last character of a whitespace run when text follows. A space then prefixes the next pre-token.
        is_start = is_boundary.copy()
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (chars.codes[:-1] != ord(" "))
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_start[:-1] & (chars.codes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[chars.codes[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        starts = np.flatnonzero(is_start)
        return WordBatch.of(
            to_string_array(chars.data, chars.offsets[starts]),
            np.searchsorted(starts, chars.bounds),
        )

    def _special_spans(self, chars: CharacterBatch) -> Iterator[tuple[int, int]]:
        if self._special:
            text = str(chars.data, "utf-8")
            bounds = chars.bounds.tolist()
            for start, end in zip(bounds, bounds[1:]):
                yield from (
                    match.span() for match in self._special.finditer(text, start, end)
                )

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Return each code point's character class, probing ``tokenizers`` on a cache miss to match its Unicode version."""
        if not self._kinds.size:
            self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        classes = self._kinds.take(codes)
        if classes.all():
            return classes
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!", _SPACE: "\n"}
        for code in np.unique(codes[classes == _UNSEEN]):
            self._kinds[code] = next(
                char_class
                for char_class, char in examples.items()
                if len(split(char + chr(code))) == 1
            )
        return self._kinds.take(codes)


def load_tokenizer(path: str) -> tuple[PreTokenizer, Tokenizer]:
    """Load a ``tokenizers`` file. The tokenizer must be byte-level and must not modify the text before splitting it."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config["add_prefix_space"]
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PreTokenizer([token["content"] for token in added_tokens]), tokenizer


def build_pretoken_vocabulary(
    texts: DataFrame, pre_tokenizer: PreTokenizer, tokenizer: Tokenizer
) -> DataFrame:
    """Return each distinct ``pretoken`` in the ``text`` column with its ``occurrences`` and token count, ``pieces``."""

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(
                pre_tokenizer.split, iter_chunks(batch["text"], _CHUNK_BYTES)
            ):
                yield pa.record_batch(
                    {
                        "pretoken": words.distinct,
                        "occurrences": np.bincount(words.indexes),
                    }
                )

    def count_pieces(pretokens: pa.StringArray) -> dict:
        return {
            "pieces": [
                len(tokenizer.encode(word, add_special_tokens=False))
                for word in pretokens.to_pylist()
            ]
        }

    partial_counts = texts.select("text").mapInArrow(
        count_pretokens, "pretoken string, occurrences bigint"
    )
    pretoken_counts = aggregate_by(
        partial_counts, ["pretoken"], {"occurrences": "sum(occurrences)"}
    )
    return expand_struct(
        pretoken_counts, apply_text_udf(count_pieces, {"pieces": "int"}, "pretoken")
    )


def _collect_common_pretokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens to the driver."""
    short_pretokens = vocabulary.filter(f"octet_length(pretoken) <= {MAX_COMMON_BYTES}")
    return (
        filter_top_buckets(short_pretokens, "int(8 * log2(occurrences))", limit)
        .select("pretoken", "pieces")
        .toArrow()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_common: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return each document's id with its ``n_bytes``, ``n_pretokens`` and ``n_tokens``.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears in a text
    counts as one token. Each document's pre-token frequencies are joined to the corpus vocabulary in two parts. Up to
    ``max_common`` frequent pre-tokens, which would be hot keys in a shuffle, are sent to the tasks for a map-side
    lookup. The rest use a shuffle join. This split does not affect the counts.

    Null and empty texts count as 0, and long texts are not truncated. Rows are deduplicated by id and text, with null
    treated as a regular id. Other columns are ignored, and empty input produces no rows.
    """
    pre_tokenizer, tokenizer = load_tokenizer(tokenizer_path)
    texts = docs.selectExpr(
        f"{quoted(id_col)} AS id", f"{sanitize_text(text_col)} AS text"
    )
    budget = OutputFileBudget.of(docs)
    vocabulary = budget.store(
        build_pretoken_vocabulary(texts, pre_tokenizer, tokenizer)
    )
    common_table = _collect_common_pretokens(vocabulary, max_common)
    common_pretokens = common_table["pretoken"].combine_chunks().cast(pa.string())
    common_piece_counts = np.append(common_table["pieces"].to_numpy(), 0).astype(
        np.uint8
    )

    def compute_partial_counts(chunk: pa.StringArray) -> dict:
        words = pre_tokenizer.split(chunk)
        indexes, frequencies, bounds = words.frequencies()
        positions = words.positions_in(common_pretokens)[indexes]
        is_rare = positions < 0
        rare_fields = [words.distinct.take(indexes[is_rare]), frequencies[is_rare]]
        return {
            "n_bytes": pc.binary_length(chunk),
            "n_pretokens": np.diff(words.bounds),
            "common_tokens": segment_sums(
                frequencies * common_piece_counts[positions], bounds
            ),
            "rare": to_list_array(
                pa.StructArray.from_arrays(rare_fields, ["pretoken", "frequency"]),
                lengths_to_bounds(is_rare)[bounds],
            ),
        }

    hashed_texts = texts.withColumn("variant", xxhash64("text"))
    partial_counts = expand_struct(
        hashed_texts,
        apply_text_udf(compute_partial_counts, _COUNT_SCHEMA, "text", _CHUNK_BYTES),
    )
    # Only a document's first row holds its totals. Documents without rare pre-tokens join on id to avoid null-key skew.
    exploded = partial_counts.selectExpr(
        "*", "posexplode_outer(rare) AS (place, entry)"
    ).selectExpr(
        "id",
        "variant",
        "coalesce(entry.pretoken, string(id), string(variant)) AS pretoken",
        "entry.frequency",
        "if(place > 0, NULL, struct(n_bytes, n_pretokens, common_tokens)) AS totals",
    )
    count_aggs = {
        "n_bytes": "max(totals.n_bytes)",
        "n_pretokens": "max(totals.n_pretokens)",
        "n_tokens": "max(totals.common_tokens) + coalesce(sum(frequency * pieces), 0) div count(totals)",
    }
    doc_counts = aggregate_by(
        exploded.join(vocabulary.hint("merge"), "pretoken", "left"),
        ["id", "variant"],
        count_aggs,
    )
    return budget.gather(doc_counts).select(col("id").alias(id_col), *count_aggs)
