"""Detect and remove benchmark contamination in training text, using a suffix automaton of the benchmark items.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. A benchmark of any size is
indexed on the executors, in shards that tasks memory-map, so the corpus is read once and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecast.functions.sql import with_columns, literal, quoted, aggregate_by
from tidecast.llm.batches import (
    NOT_ALPHANUMERIC,
    WordBatch,
    iter_chunks,
    apply_text_udf,
)
from tidecast.llm.benchmark_shard import BenchmarkShard, build_shard
from tidecast.llm.columns import (
    restore_columns,
    restore_and_replace_spans,
    stash_columns,
    sanitize_text,
    expand_struct,
)
from tidecast.llm.mapped import Arrays, MappedArrays, build_per_group
from tidecast.llm.window_screen import NgramPrefilter

WINDOW = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 3 << 19

_WORD_PATTERN = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
_OVERLAP_SCHEMA = {
    "n_words": "bigint",
    "longest_match": "bigint",
    "items": "array<string>",
    "spans": "array<struct<start: int, end: int, first_word: int, n_words: int>>",
}


def _extend(intervals: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a word interval, merging overlapping or adjacent ones. Intervals must be added in order of ``end``."""
    while intervals and intervals[-1][1] >= start:
        start = min(start, intervals.pop()[0])
    intervals.append((start, end))


@dataclass(frozen=True)
class BenchmarkIndex:
    """A sharded benchmark index. With multiple shards, a prefilter (``screen``) lets most texts skip the search."""

    window: int
    shards: Sequence[MappedArrays]
    screen: MappedArrays | None

    def overlap(self, texts: pa.StringArray) -> dict:
        words = WordBatch.split(texts, NOT_ALPHANUMERIC)
        candidates = np.arange(len(texts))
        n_words = np.diff(words.bounds)
        if self.screen:
            candidates = candidates[
                NgramPrefilter(self.screen()["cells"], self.window).suspects(words)
            ]
            words = WordBatch.split(texts.take(candidates), NOT_ALPHANUMERIC)

        longest_match = [0] * len(texts)
        item_ids = defaultdict(set)
        hits = defaultdict(list)
        for load_arrays in self.shards if candidates.size else ():
            shard = BenchmarkShard(load_arrays(), self.window)
            for candidate_idx, occurrences in groupby(
                shard.occurrences(words), itemgetter(0)
            ):
                text_idx, intervals, states = int(candidates[candidate_idx]), [], set()
                for _, start, end, length, state in occurrences:
                    _extend(intervals, start, end)
                    states.add(state)
                    longest_match[text_idx] = max(longest_match[text_idx], length)
                hits[text_idx] += intervals
                item_ids[text_idx] |= shard.items_of(states)

        spans = [[]] * len(texts)
        for text_idx, text_hits in hits.items():
            intervals, offsets = [], [
                word.span() for word in _WORD_PATTERN.finditer(texts[text_idx].as_py())
            ]
            for interval in sorted(text_hits, key=itemgetter(1)):
                _extend(intervals, *interval)
            spans[text_idx] = [
                (offsets[start][0], offsets[end - 1][1], start, end - start)
                for start, end in intervals
            ]
        return dict(
            zip(
                _OVERLAP_SCHEMA,
                (
                    n_words,
                    longest_match,
                    [sorted(item_ids[text_idx]) for text_idx in range(len(texts))],
                    spans,
                ),
            )
        )


def _build_prefilter(items_df: DataFrame, n_bytes: int, window: int) -> MappedArrays:
    """Build an n-gram prefilter for each partition and merge them cell by cell with a bitwise OR."""

    def build_partition_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prefilter = NgramPrefilter.empty(n_bytes, window)
        for texts in (
            texts for batch in batches for texts in iter_chunks(batch["text"])
        ):
            prefilter.add(WordBatch.split(texts, NOT_ALPHANUMERIC))
        nonzero_idx = np.flatnonzero(prefilter.cells)
        yield pa.record_batch(
            {
                "cell": nonzero_idx.astype(np.int32),
                "bits": prefilter.cells[nonzero_idx].view(np.int64),
            }
        )

    def to_dense_arrays(nonzero_cells: pa.Table) -> Arrays:
        cells = NgramPrefilter.empty(n_bytes, window).cells
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return {"cells": cells}

    merged_df = aggregate_by(
        items_df.mapInArrow(build_partition_filter, "cell int, bits bigint"),
        ["cell"],
        {"bits": "bit_or(bits)"},
    )
    return build_per_group(
        merged_df.selectExpr("*", "cell >= 0 AS whole"), "whole", 1, to_dense_arrays
    )[True]


def index_benchmark(
    benchmark: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> BenchmarkIndex:
    """Index benchmark items in shards of about ``shard_bytes`` of text. Building a shard needs 100x that in memory."""

    def build_shard_arrays(shard: pa.Table) -> Arrays:
        ids, texts = (
            shard[name].combine_chunks().cast(pa.string()) for name in ("id", "text")
        )
        return build_shard(ids, WordBatch.split(texts, NOT_ALPHANUMERIC), window)

    items_df = benchmark.selectExpr(
        f"string({quoted(id_col)}) AS id", f"{sanitize_text(text_col)} AS text"
    )
    items_df = items_df.filter(r"text RLIKE r'[0-9A-Za-z\P{ASCII}]'").distinct()
    total_bytes = items_df.selectExpr(
        "coalesce(sum(octet_length(concat_ws(' ', id, text)) + 8), 1)"
    ).first()[0]
    n_shards = math.ceil(total_bytes / shard_bytes)
    sharded_df = items_df.selectExpr(
        "*", f"pmod(xxhash64(id, text), {n_shards}) AS shard"
    )
    prefilter = (
        _build_prefilter(sharded_df.repartition(n_shards, "shard"), total_bytes, window)
        if n_shards > 1
        else None
    )
    return BenchmarkIndex(
        window,
        list(
            build_per_group(sharded_df, "shard", n_shards, build_shard_arrays).values()
        ),
        prefilter,
    )


def _with_overlap(
    docs: DataFrame, index: BenchmarkIndex, text_col: str, threshold_percent: float
) -> DataFrame:
    """Stash the input columns, then add the benchmark overlap metrics and the ``contaminated`` flag."""
    overlap_df = expand_struct(
        stash_columns(docs, text_col),
        apply_text_udf(index.overlap, _OVERLAP_SCHEMA, "given"),
    )
    hit_counts_df = with_columns(
        overlap_df, {"n_hit": "aggregate(spans, 0L, (total, s) -> total + s.n_words)"}
    )
    return with_columns(
        hit_counts_df,
        {
            "contaminated": f"n_hit > 0 AND 100 * n_hit >= {literal(threshold_percent)} * n_words"
        },
    )


def find_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    text_col: str = "text",
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Add benchmark overlap metrics to each document, using the ``index`` from ``index_benchmark``.

    ``n_hit`` counts how many of the text's ``n_words`` are covered by a matching window, and ``spans`` locates them
    (code point offsets, end exclusive). ``longest_match`` is the longest run of words that a match shares with its
    item. ``items`` lists the ids of all items containing a matched window, sorted as strings; items with a null id
    match but are not listed. A text is ``contaminated`` if it has matches and they cover at least
    ``threshold_percent`` of its words.

    Null and empty texts have no words, in both documents and items, and long texts are not truncated. Duplicate rows
    are preserved, and existing columns with these names are replaced. An empty benchmark matches nothing, and empty
    input returns an empty DataFrame.
    """
    new_columns = {
        name: name
        for name in (
            "n_words",
            "n_hit",
            "longest_match",
            "items",
            "spans",
            "contaminated",
        )
    }
    return restore_columns(
        _with_overlap(docs, index, text_col, threshold_percent), docs, new_columns
    )


def decontaminate(
    docs: DataFrame,
    index: BenchmarkIndex,
    text_col: str = "text",
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    min_span_words: int = WINDOW,
) -> DataFrame:
    """Drop contaminated documents, and remove matched spans of at least ``min_span_words`` words from the rest.

    All input columns are preserved regardless of their names. Remaining rows without such a span are unchanged,
    including null and empty texts. Long texts are not truncated, duplicate rows are treated identically, and empty
    input returns an empty DataFrame.
    """
    clean_df = _with_overlap(docs, index, text_col, threshold_percent).filter(
        "NOT contaminated"
    )
    return restore_and_replace_spans(
        clean_df, docs, text_col, f"filter(spans, s -> s.n_words >= {min_span_words})"
    )
