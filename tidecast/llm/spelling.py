"""Group rare spelling variants under a frequent word at edit distance 1.

Candidate pairs come from neighbourhood generation over a reduced alphabet (Boytsov 2011). Letters are hashed to a few
symbols. One edit of a word is at most one edit of its reduced form, whose neighbourhood is small enough to enumerate
and join to the reduced vocabulary. The candidates are then verified against the original words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecast.functions.sql import literal, quoted, aggregate_by
from tidecast.llm.batches import (
    CharacterBatch,
    to_list_array,
    bounds_to_segment_ids,
    apply_text_udf,
)
from tidecast.llm.columns import ascii_lower, let, sanitize_text, expand_struct
from tidecast.llm.groups import OutputFileBudget
from tidecast.llm.hashing import GOLDEN_GAMMA, mix64
from tidecast.llm.suffix_sort import HASH_BASE, PrefixHashes

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10
SYMBOLS = 6

_CHUNK_BYTES = 1 << 16
_MAX_SHORT_WORD_LENGTH = 256


@dataclass(frozen=True)
class ReducedAlphabet:
    """Generates join keys for reduced words and their neighbours, in constant time per key for any word length.

    A single edit leaves one half of the word unchanged. Each key also hashes that half's original letters, which
    separates words that have the same reduced form.
    """

    symbols: int = SYMBOLS

    def entries(self, words: pa.StringArray) -> dict:
        """Return the index ``keys`` of each word, one per half."""
        return self._keys(words, with_edits=False)

    def neighbourhoods(self, words: pa.StringArray) -> dict:
        """Return the ``keys`` of each reduced word and of its neighbours at edit distance 1.

        The relation is symmetric, so each pair is generated in one direction only: an insertion as a deletion from the
        longer word, and a substitution from the smaller symbol to the larger.
        """
        return self._keys(words, with_edits=True)

    def _keys(self, words: pa.StringArray, with_edits: bool) -> dict:
        chars = CharacterBatch.of(words)
        codes = chars.codes.astype(np.uint64)
        starts = chars.bounds[:-1]
        ends = chars.bounds[1:]
        char_hashes = PrefixHashes(codes + 1)
        key_batches = []
        for word_ids, reduced_hashes, lengths, edit_positions in self._variants(
            codes, chars.bounds, with_edits
        ):
            use_prefix = edit_positions >= lengths // 2
            half_lengths = np.where(use_prefix, lengths // 2, lengths - lengths // 2)
            half_hashes = char_hashes.at(
                np.where(use_prefix, starts[word_ids], ends[word_ids] - half_lengths),
                half_lengths,
            )
            key_batches.append(
                (word_ids, mix64(mix64(reduced_hashes + use_prefix) + half_hashes))
            )
        word_ids, keys = map(np.concatenate, zip(*key_batches))
        order = np.lexsort((keys, word_ids))
        word_ids = word_ids[order]
        keys = keys[order].view(np.int64)
        is_first = np.append(
            True, (word_ids[1:] != word_ids[:-1]) | (keys[1:] != keys[:-1])
        )[: len(word_ids)]
        return {
            "keys": to_list_array(
                keys[is_first],
                np.searchsorted(word_ids[is_first], np.arange(len(words) + 1)),
            )
        }

    def _variants(
        self, codes: np.ndarray, bounds: np.ndarray, with_edits: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of (word index, hash, length, edit position) for the variants of each reduced word."""
        symbols = mix64(codes * GOLDEN_GAMMA) % np.uint64(self.symbols) + 1
        hashes = PrefixHashes(symbols)
        lengths = np.diff(bounds)
        word_ids = np.arange(len(bounds) - 1)
        word_hashes = hashes.at(bounds[:-1], lengths)
        # A substitution in either half may map to the same symbol, leaving the reduced word unchanged.
        yield word_ids, word_hashes, lengths, np.full(len(word_ids), -1)
        yield word_ids, word_hashes, lengths, lengths
        if not with_edits:
            return
        word_id = bounds_to_segment_ids(bounds)
        position = np.arange(len(codes))
        length = lengths[word_id]
        offset = position - bounds[word_id]
        weight = np.uint64(HASH_BASE) ** offset.astype(np.uint64)
        deletion_hashes = hashes.at(bounds[word_id], offset) + weight * hashes.at(
            position + 1, length - offset - 1
        )
        yield word_id, deletion_hashes, length - 1, offset
        for symbol in np.arange(2, self.symbols + 1, dtype=np.uint64):
            idx = np.flatnonzero(symbols < symbol)
            yield word_id[idx], word_hashes[word_id[idx]] + (
                symbol - symbols[idx]
            ) * weight[idx], length[idx], offset[idx]


def _is_one_edit_apart(longer: str, shorter: str) -> str:
    """Build a SQL predicate that tests for an edit distance of exactly 1.

    Spark's ``levenshtein`` takes quadratic time, so long words use a binary search for the first mismatch instead.
    """
    probe = "same + shiftleft(1, bit)"
    prefixes_match = f"{probe} <= length({shorter}) AND left({longer}, {probe}) = left({shorter}, {probe})"
    prefix_length = f"aggregate(sequence(29, 0), 0, (same, bit) -> IF({prefixes_match}, {probe}, same))"
    suffixes_match = (
        f"substring({longer}, common + 2) = substring({shorter}, common + 2 - surplus)"
    )
    bindings = {
        "common": prefix_length,
        "surplus": f"length({longer}) - length({shorter})",
    }
    long_word_check = let(
        bindings, f"surplus IN (0, 1) AND {longer} <> {shorter} AND {suffixes_match}"
    )
    return f"IF(length({longer}) <= {_MAX_SHORT_WORD_LENGTH}, levenshtein({longer}, {shorter}, 1) = 1, {long_word_check})"


def _find_neighbor_pairs(vocabulary: DataFrame, alphabet: ReducedAlphabet) -> DataFrame:
    """Pair each ``word`` with every neighbour (``near``) at edit distance 1 and that neighbour's count (``near_n``)."""

    def explode_keys(key_fn, *columns: str) -> DataFrame:
        with_keys = expand_struct(
            vocabulary,
            apply_text_udf(key_fn, {"keys": "array<bigint>"}, "word", _CHUNK_BYTES),
        )
        return with_keys.selectExpr(*columns, "explode(keys) AS key")

    index = explode_keys(
        alphabet.entries, "id AS near_id", "word AS near", "n AS near_n"
    )
    candidates = (
        explode_keys(alphabet.neighbourhoods, "id")
        .join(index.hint("merge"), "key")
        .filter("id <> near_id")
    )
    verified = candidates.join(vocabulary.hint("merge"), "id").filter(
        _is_one_edit_apart("word", "near")
    )
    symmetric_pairs = "array(struct(word, near, near_n), struct(near AS word, word AS near, n AS near_n))"
    return verified.selectExpr(f"inline({symmetric_pairs})").distinct()


def _resolve_roots(words: DataFrame, budget: OutputFileBudget) -> DataFrame:
    """Resolve the ``root`` of every ``word`` with a non-null ``form`` by pointer jumping. Each iteration doubles the
    distance covered, and chains are short because counts grow geometrically along them.
    """
    links = words.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not links.filter("moved").isEmpty():
        next_hops = links.selectExpr("word AS root", "root AS further").hint("merge")
        updated_cols = [
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS moved",
        ]
        links = budget.store(
            links.join(next_hops, "root", "left").selectExpr(*updated_cols)
        )
    return links.drop("moved")


def extract_words(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    letters: str = LETTERS,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` ``letters``, as ``word`` with A-Z lowercased.

    The text column is dropped, an existing ``word`` column is replaced, and other columns are preserved. Null and empty
    texts produce no rows, long texts are not truncated, and duplicate rows are not deduplicated.
    """
    matches = f"regexp_extract_all({sanitize_text(text_col)}, {literal(f'[{letters}]{{{max(min_length, 1)},}}')}, 0)"
    other_cols = [
        quoted(name)
        for name in docs.columns
        if name.lower() not in (text_col.lower(), "word")
    ]
    return docs.selectExpr(*other_cols, f"explode({matches}) AS word").selectExpr(
        *other_cols, f"{ascii_lower('word')} AS word"
    )


def group_spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = MIN_FREQUENCY_RATIO,
    alphabet: ReducedAlphabet = ReducedAlphabet(),
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences to its canonical form.

    ``n`` is the word's row count, and ``n_near`` is the number of qualifying words one code point insertion, deletion
    or substitution away. The most frequent neighbour (the lexicographically smallest on ties) becomes its ``form`` if
    that neighbour's count, ``form_n``, is at least ``dominance`` times ``n``; otherwise both columns are null.
    ``root`` is the result of following ``form`` transitively, or the word itself if it has no form.

    Null and empty words are dropped, and long words are not truncated. Other columns are ignored, and empty input
    produces no rows.
    """
    if dominance <= 1:
        raise ValueError(
            f"a form must be commoner than its variants, so the dominance cannot be {dominance}"
        )
    budget = OutputFileBudget.of(occurrences)
    sanitized = occurrences.selectExpr(f"{sanitize_text(word_col)} AS word")
    word_counts = aggregate_by(sanitized, ["word"], {"n": "count(*)"})
    # Combining both checks in one expression prevents pushdown of the length filter, which would run per occurrence.
    eligible = word_counts.filter(
        f"IF(n >= {min_count}, length(word), 0) >= {max(min_length, 1)}"
    )
    vocabulary = budget.store(
        eligible.selectExpr("*", "monotonically_increasing_id() AS id")
    )

    neighbor_aggs = {
        "n_near": "count(*)",
        "best": "min(struct(-near_n AS rarity, near))",
    }
    neighbor_stats = aggregate_by(
        _find_neighbor_pairs(vocabulary, alphabet), ["word"], neighbor_aggs
    )
    is_variant = f"-best.rarity >= {literal(dominance)} * n"
    words = vocabulary.join(neighbor_stats.hint("merge"), "word", "left").selectExpr(
        "word",
        f"IF({is_variant}, best.near, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({is_variant}, -best.rarity, NULL) AS form_n",
    )
    words = budget.store(words)
    with_roots = budget.gather(
        words.join(_resolve_roots(words, budget).hint("merge"), "word", "left")
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
