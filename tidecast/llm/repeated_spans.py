"""Deduplicate substrings that occur in an earlier document (Lee et al. 2022), using a bucketed suffix array.

A *window* is the first ``min_bytes`` of a suffix. Equal windows have the same anchor, so the suffixes of each anchor
can be sorted independently.

1. Shuffle the anchor hashes to find those shared by multiple documents. Most are not, so their text is not sent on.
2. Extract the remaining runs of windows as *excerpts* and shuffle them to their anchor's bucket. Sort each bucket's
   suffixes and flag a window as repeated if an equal window has a smaller document id.
3. Merge the repeated windows of each document into spans.

Each task deduplicates its excerpts map-side and shuffles the text of first occurrences only, so a passage may occur in
any number of documents. Hot anchors are split to avoid skew: each of their windows is partitioned by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidecast.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    over,
    quoted,
    aggregate_by,
)
from tidecast.llm.anchors import AnchorScheme, window_offsets
from tidecast.llm.batches import flatten_to_bytes, iter_chunks
from tidecast.llm.columns import let, sanitize_text
from tidecast.llm.groups import OutputFileBudget, filter_top_buckets
from tidecast.llm.hashing import mix64
from tidecast.llm.parcels import Batches, shuffle_by_bucket, rebatch_records
from tidecast.llm.suffix_sort import PrefixHashes, Suffixes

MIN_BYTES = 50
HOT_ANCHOR_MIN_DOCUMENTS = 50_000
MAX_HOT_ANCHORS = 1_000_000

_TEXT_BYTES_PER_BUCKET = 1 << 24
_EXCERPTS_PER_BUCKET = 1 << 18
_OCCURRENCE_SHUFFLE_BATCH_SIZE = 1 << 19
_EXCERPT_SHUFFLE_BATCH_SIZE = 1 << 17
_EXCERPT_SORT_BATCH_SIZE = 1 << 13

# ``mark`` is the anchor's fingerprint: the half of its hash not used for bucketing. ``holders`` is a document count.
_OCCURRENCE_DTYPE = np.dtype(
    [("mark", "u4"), ("id", "i8"), ("run", "u4"), ("holders", "i4")]
)
_KNOWN_SHARED = -1


def _iter_text_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of rows, each with its concatenated text bytes and the text boundary offsets."""
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"]):
            yield batch.slice(row_offset, len(texts)), *flatten_to_bytes(texts)
            row_offset += len(texts)


def _is_group_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _uniform_shuffle_hashes(ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return uniformly distributed hashes for pass-through records, which need no co-location."""
    return mix64(mix64(ids.astype(np.uint64)) + (positions >> 16))


def _find_shared_runs(
    texts: DataFrame, anchor_scheme: AnchorScheme, hot_documents: int
) -> DataFrame:
    """Return the ``id`` and run number (``value``) of each run whose anchor may occur in another document.

    Rows with a null id hold the fingerprints of hot anchors, with the log2 of their document count as ``heat``.
    """
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()

    def iter_anchors(batches: Batches) -> Iterator[np.ndarray]:
        for rows, data, bounds in _iter_text_chunks(batches):
            runs = anchor_scheme.runs(PrefixHashes(data), bounds)
            ids = rows["id"].to_numpy()[runs["text"]]
            yield np.column_stack(
                [runs["anchor"].astype(np.int64), ids, runs["number"]]
            )

    def map_occurrences(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for anchors in rebatch_records(
            iter_anchors(batches), _OCCURRENCE_SHUFFLE_BATCH_SIZE
        ):
            hashes, ids, run_numbers = anchors.take(
                np.argsort(anchors[:, 0], kind="stable"), axis=0
            ).T
            hashes, is_first = hashes.astype(np.uint64), _is_group_start(hashes)
            anchor_idx = is_first.cumsum() - 1
            doc_counts = np.bincount(anchor_idx[is_first | _is_group_start(ids)])[
                anchor_idx
            ]
            known_shared = ~is_first & (doc_counts > 1)
            occurrences = np.zeros(len(anchors), _OCCURRENCE_DTYPE)
            occurrences["mark"], occurrences["id"], occurrences["run"] = (
                hashes * ~known_shared,
                ids,
                run_numbers,
            )
            occurrences["holders"] = np.where(
                known_shared, _KNOWN_SHARED, doc_counts * is_first
            )
            yield occurrences, np.where(
                known_shared,
                _uniform_shuffle_hashes(ids, occurrences["run"]),
                hashes >> 32,
            )

    def reduce_occurrences(chunks: Iterator[np.ndarray]) -> Batches:
        occurrences = np.concatenate(list(chunks))
        fingerprints, anchor_idx = np.unique(occurrences["mark"], return_inverse=True)
        doc_counts = np.bincount(anchor_idx, np.maximum(occurrences["holders"], 0))
        shared = occurrences[
            (doc_counts[anchor_idx] > 1) | (occurrences["holders"] == _KNOWN_SHARED)
        ]
        null_heat = pa.nulls(len(shared), pa.int32())
        is_hot = doc_counts > hot_documents
        yield pa.record_batch(
            {
                "id": shared["id"].copy(),
                "value": shared["run"].astype(np.int32),
                "heat": null_heat,
            }
        )
        null_ids = pa.nulls(is_hot.sum(), pa.int64())
        log_counts = np.log2(doc_counts[is_hot]).astype(np.int32)
        yield pa.record_batch(
            {
                "id": null_ids,
                "value": fingerprints[is_hot].view(np.int32),
                "heat": log_counts,
            }
        )

    return shuffle_by_bucket(
        texts,
        _OCCURRENCE_DTYPE,
        n_bytes // _TEXT_BYTES_PER_BUCKET,
        map_occurrences,
        reduce_occurrences,
        "id bigint, value int, heat int",
    )


def _find_earliest_occurrences(
    suffixes: Suffixes,
    depth: int,
    starts: np.ndarray,
    groups: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """For each suffix, return the index of the suffix with the smallest id that shares its first ``depth`` bytes."""
    order, lcp = suffixes.sort(starts, groups)
    group_starts = np.flatnonzero(lcp < depth)
    ids = ids[order]
    group_sizes = np.diff(group_starts, append=len(order))
    min_id_positions = np.flatnonzero(
        ids == np.repeat(np.minimum.reduceat(ids, group_starts), group_sizes)
    )
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(
        order[min_id_positions[np.searchsorted(min_id_positions, group_starts)]],
        group_sizes,
    )
    return earliest


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    is_start = _is_group_start(sorted_values)
    return ~(is_start & np.roll(is_start, -1))


def _all_windows_mask(excerpts: np.ndarray) -> np.ndarray:
    return (1 << excerpts["windows"].astype(np.int64)) - 1


@dataclass(frozen=True)
class _ExcerptComparator:
    """Extracts and compares excerpts. An excerpt's ``repeated`` field is a bitmask with one bit per window."""

    anchoring: AnchorScheme
    hot_marks: Broadcast[np.ndarray]

    @property
    def record(self) -> np.dtype:
        numeric_fields = [
            ("mark", "u4"),
            ("id", "i8"),
            ("start", "u4"),
            ("repeated", "u4"),
            ("windows", "u1"),
            ("lead", "u1"),
        ]
        return np.dtype([*numeric_fields, ("text", "u1", self.anchoring.run_bytes)])

    def send(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for keyed in rebatch_records(self._cut(batches), _EXCERPT_SHUFFLE_BATCH_SIZE):
            excerpts = self._compared(keyed["excerpt"].copy())
            fully_repeated = excerpts["repeated"] == _all_windows_mask(excerpts)
            excerpts["text"][fully_repeated] = excerpts["mark"][fully_repeated] = 0
            yield excerpts, np.where(
                fully_repeated,
                _uniform_shuffle_hashes(excerpts["id"], excerpts["start"]),
                keyed["to"],
            )

    def receive(self, chunks: Iterator[np.ndarray]) -> Batches:
        """Stream a bucket and yield its repeated byte ranges, buffering only first occurrences."""
        buffered = np.zeros(0, self.record)
        for incoming in rebatch_records(chunks, _EXCERPTS_PER_BUCKET):
            buffered = self._compared(np.concatenate([buffered, incoming]))
            fully_repeated = buffered["repeated"] == _all_windows_mask(buffered)
            yield self._covered(buffered[fully_repeated])
            buffered = buffered[~fully_repeated]
        yield self._covered(buffered[buffered["repeated"] > 0])

    def _cut(self, batches: Batches) -> Iterator[np.ndarray]:
        width = self.anchoring.run_bytes
        hot_fingerprints = self.hot_marks.value
        for rows, data, bounds in _iter_text_chunks(batches):
            hashes = PrefixHashes(data)
            shared_runs = rows["runs"]
            runs = self.anchoring.runs(hashes, bounds)
            row_idx = np.repeat(
                np.arange(len(rows)), shared_runs.value_lengths().to_numpy()
            )
            runs = runs[
                np.isin(
                    runs["text"] << 32 | runs["number"],
                    row_idx << 32 | shared_runs.flatten().to_numpy(),
                )
            ]
            fingerprints = runs["anchor"].astype(np.int32)
            is_hot = np.searchsorted(
                hot_fingerprints, fingerprints, "right"
            ) > np.searchsorted(hot_fingerprints, fingerprints)
            runs = np.concatenate(
                [runs[~is_hot], self.anchoring.single_windows(hashes, runs[is_hot])]
            )

            padded = sliding_window_view(
                np.append(data, np.zeros(width, np.uint8)), width
            )
            for chunk in np.split(
                runs,
                range(
                    _EXCERPT_SHUFFLE_BATCH_SIZE, len(runs), _EXCERPT_SHUFFLE_BATCH_SIZE
                ),
            ):
                keyed = np.zeros(len(chunk), [("to", "u8"), ("excerpt", self.record)])
                excerpts = keyed["excerpt"]
                lengths = chunk["windows"] + self.anchoring.window - 1
                keyed["to"], excerpts["mark"] = chunk["anchor"] >> 32, chunk["anchor"]
                excerpts["id"], excerpts["start"] = (
                    rows["id"].to_numpy()[chunk["text"]],
                    chunk["start"] - bounds[chunk["text"]],
                )
                excerpts["windows"], excerpts["lead"] = chunk["windows"], chunk["lead"]
                excerpts["text"] = padded[chunk["start"]] * (
                    np.arange(width) < lengths[:, None]
                )
                yield keyed

    def _compared(self, excerpts: np.ndarray) -> np.ndarray:
        """Flag, in place, windows that also occur in an excerpt with a smaller id. Batches never split an anchor."""
        order = np.flatnonzero(excerpts["repeated"] != _all_windows_mask(excerpts))
        order = order[np.argsort(excerpts["mark"][order])]
        order = order[_is_duplicated(excerpts["mark"][order])]
        fingerprints = excerpts["mark"][order]
        for batch_idx in np.split(
            order,
            np.searchsorted(fingerprints, fingerprints[::_EXCERPT_SORT_BATCH_SIZE]),
        ):
            if batch_idx.size:
                excerpts["repeated"][batch_idx] |= self._repeated(
                    excerpts[batch_idx]
                ).astype(np.uint32)
        return excerpts

    def _originals(self, excerpts: np.ndarray) -> np.ndarray:
        """For each excerpt, return the index of the identical excerpt with the smallest id.

        When one anchor has very many excerpts, most are duplicates (e.g. from a long run of one character), so large
        inputs are first deduplicated in batches.
        """
        width = self.anchoring.run_bytes
        canonical_idx = np.arange(len(excerpts))

        def deduplicate(indices: np.ndarray) -> None:
            subset = excerpts[indices]
            suffixes = Suffixes(subset["text"].ravel(), width)
            group_keys = subset["mark"].astype(np.int64) << 8 | subset["windows"]
            canonical_idx[indices] = indices[
                _find_earliest_occurrences(
                    suffixes,
                    width,
                    np.arange(len(subset)) * width,
                    group_keys,
                    subset["id"],
                )
            ]

        if len(excerpts) > 4 * _EXCERPT_SORT_BATCH_SIZE:
            for batch_idx in np.array_split(
                canonical_idx.copy(), len(excerpts) // _EXCERPT_SORT_BATCH_SIZE
            ):
                deduplicate(batch_idx)
        deduplicate(np.unique(canonical_idx))
        return canonical_idx[canonical_idx]

    def _repeated(self, excerpts: np.ndarray) -> np.ndarray:
        """Compute repeated-window bitmasks: deduplicate whole excerpts, then sort all suffixes of the distinct ones."""
        window = self.anchoring.window
        width = self.anchoring.run_bytes
        fingerprints, ids, windows, leads = (
            excerpts[name].astype(np.int64)
            for name in ("mark", "id", "windows", "lead")
        )
        canonical_idx = self._originals(excerpts)
        distinct_idx = np.unique(canonical_idx)
        distinct_idx = distinct_idx[_is_duplicated(fingerprints[distinct_idx])]
        bitmasks = np.zeros(len(excerpts), np.int64)
        if distinct_idx.size:
            row = np.repeat(np.arange(len(distinct_idx)), windows[distinct_idx])
            offset = window_offsets(windows[distinct_idx])
            excerpt_idx = distinct_idx[row]
            suffixes = Suffixes(excerpts["text"][distinct_idx].ravel(), window)
            group_keys = fingerprints[excerpt_idx] << 8 | leads[excerpt_idx] - offset
            earliest_idx = excerpt_idx[
                _find_earliest_occurrences(
                    suffixes, window, row * width + offset, group_keys, ids[excerpt_idx]
                )
            ]
            bitmasks = np.bincount(
                excerpt_idx,
                (ids[earliest_idx] < ids[excerpt_idx]) << offset,
                len(excerpts),
            ).astype(np.int64)
        return np.where(
            ids[canonical_idx] < ids,
            _all_windows_mask(excerpts),
            bitmasks[canonical_idx],
        )

    def _covered(self, excerpts: np.ndarray) -> pa.RecordBatch:
        """Return the byte range from each excerpt's first to its last repeated window; those two always overlap."""
        bitmasks = excerpts["repeated"].astype(np.int64)
        start = excerpts["start"].astype(np.int32)
        first_window = np.frexp(bitmasks & -bitmasks)[1] - 1
        last_window = np.frexp(bitmasks)[1] - 1
        end = start + last_window + self.anchoring.window
        return pa.record_batch(
            {"id": excerpts["id"].copy(), "start": start + first_window, "end": end}
        )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each id's overlapping and adjacent ranges into one sorted list of ``spans``."""
    prev_max_end = f"max(end) {over(['id'], 'start, end', ROWS_BEFORE_CURRENT)}"
    flagged = ranges.selectExpr(
        "*", f"int(start > coalesce({prev_max_end}, -1)) AS opens"
    )
    numbered = flagged.selectExpr(
        "*", f"sum(opens) {over(['id'], 'start, end', ROWS_THROUGH_CURRENT)} AS span"
    )
    spans = aggregate_by(
        numbered, ["id", "span"], {"start": "min(start)", "end": "max(end)"}
    )
    return aggregate_by(
        spans, ["id"], {"spans": "sort_array(collect_list(struct(start, end)))"}
    )


def _with_spans(
    docs: DataFrame, id_col: str, text_col: str, min_bytes: int, hot_documents: int
) -> DataFrame:
    """Return one row per ``id`` with its ``text`` and repeated ``spans``."""
    anchor_scheme = AnchorScheme(min_bytes)
    budget = OutputFileBudget.of(docs)
    input_texts = docs.selectExpr(
        f"bigint({quoted(id_col)}) AS id", f"{sanitize_text(text_col)} AS text"
    ).filter("id IS NOT NULL")
    shared_runs = budget.store_and_release(
        _find_shared_runs(input_texts, anchor_scheme, hot_documents)
    )
    hot_anchors = (
        filter_top_buckets(shared_runs.filter("id IS NULL"), "heat", MAX_HOT_ANCHORS)
        .select("value")
        .toArrow()
    )
    comparator = _ExcerptComparator(
        anchor_scheme,
        docs.sparkSession.sparkContext.broadcast(np.sort(hot_anchors["value"])),
    )

    # Both joins reuse one shuffle of the texts. Use sort-merge: the other sides look small but grow with the corpus.
    texts = aggregate_by(input_texts, ["id"], {"text": "max(text)"})
    runs_by_doc = aggregate_by(
        shared_runs.filter("id IS NOT NULL"), ["id"], {"runs": "collect_set(value)"}
    )
    repeated_ranges = shuffle_by_bucket(
        texts.join(runs_by_doc.hint("merge"), "id"),
        comparator.record,
        2 * shared_runs.count() // _EXCERPTS_PER_BUCKET,
        comparator.send,
        comparator.receive,
        "id bigint, start int, end int",
    )
    texts_with_spans = texts.join(
        _merge_spans(repeated_ranges).hint("merge"), "id", "left"
    )
    return texts_with_spans.selectExpr(
        "id", "text", "coalesce(spans, array()) AS spans"
    )


def _bytes_outside_spans(spans: str) -> str:
    """Build SQL for the bytes of ``raw`` outside the sorted spans. Casts between binary and string are lossless."""
    span_end_template = "coalesce(get(cuts, {}).end, 0)"
    gap = f"string(substring(raw, {span_end_template.format('i - 1')} + 1, c.start - {span_end_template.format('i - 1')}))"
    tail = f"string(substring(raw, {span_end_template.format('size(cuts) - 1')} + 1))"
    return let(
        {"cuts": spans}, f"array_join(transform(cuts, (c, i) -> {gap}), '') || {tail}"
    )


def find_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = MIN_BYTES,
    hot_documents: int = HOT_ANCHOR_MIN_DOCUMENTS,
) -> DataFrame:
    """Return each document's integer id, ``n_bytes``, repeated ``spans`` and the ``kept`` bytes outside them.

    A byte is repeated if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs in the original text of a
    document with a smaller id. Spans are maximal, zero-based, end-exclusive byte ranges and may end inside a character.
    Repeats within a single document are kept. ``hot_documents`` is the document count above which an anchor is split to
    avoid skew; it does not affect the result.

    Null and empty texts have zero bytes, and long texts are compared in full. Rows sharing an id are treated as one
    document with their maximum text, so there are no ties. Rows with a null id are dropped and other columns are
    ignored. Empty input returns no rows.
    """
    return _with_spans(docs, id_col, text_col, min_bytes, hot_documents).selectExpr(
        f"id AS {quoted(id_col)}",
        "bigint(octet_length(text)) AS n_bytes",
        "spans",
        f"binary({let({'raw': 'binary(text)'}, _bytes_outside_spans('spans'))}) AS kept",
    )


def remove_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document's text, preserving all columns.

    Characters only partly covered by a span are kept. Texts without spans (including null and empty texts) and rows
    with a null id are unchanged. Rows sharing an id are deduplicated to one row with the maximum text. Other columns
    may have any name. Empty input returns no rows.
    """

    def snap_to_char_boundary(offset: str, operator: str) -> str:
        is_continuation_byte = (
            f"substring(raw, {offset} {operator} d + 1, 1) BETWEEN X'80' AND X'BF'"
        )
        return f"{offset} {operator} filter(sequence(0, 3), d -> NOT {is_continuation_byte})[0]"

    aligned_spans = f"transform(spans, s -> named_struct('start', {snap_to_char_boundary('s.start', '+')}, 'end', {snap_to_char_boundary('s.end', '-')}))"
    texts_with_spans = _with_spans(
        docs, id_col, text_col, min_bytes, HOT_ANCHOR_MIN_DOCUMENTS
    ).filter("size(spans) > 0")
    edited = texts_with_spans.selectExpr(
        "id",
        f"{let({'raw': 'binary(text)'}, _bytes_outside_spans(aligned_spans))} AS edited",
    )

    rows = docs.selectExpr(
        f"bigint({quoted(id_col)}) AS id",
        f"{sanitize_text(text_col)} AS text",
        "struct(*) AS source",
    )
    max_text_row = expr("max_by(source, struct(text, to_json(source))) AS source")
    deduplicated = (
        rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(max_text_row)
        .join(edited.hint("merge"), "id", "left")
    )
    all_rows = deduplicated.unionByName(
        rows.filter("id IS NULL").drop("text"), allowMissingColumns=True
    )
    fields = {name: f"source.{quoted(name)}" for name in docs.columns}
    columns = (
        f"coalesce(edited, {sql})" if name.lower() == text_col.lower() else sql
        for name, sql in fields.items()
    )
    return all_rows.selectExpr(*columns).toDF(*docs.columns)
