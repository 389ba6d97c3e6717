import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)
from tidecast.llm import queries
from tidecast.llm.anchors import AnchorScheme
from tidecast.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tidecast.llm.suffix_sort import HASH_BASE, PrefixHashes, Suffixes


def reference_repeated_spans(texts, min_bytes=50):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        raw = (text or "").encode()
        windows = [
            raw[start : start + min_bytes] for start in range(len(raw) - min_bytes + 1)
        ]
        duplicate_mask = bytearray(len(raw))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(raw),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return results


def generate_overlapping_texts(count, alphabet, seed):
    """Generate texts by concatenating substrings of earlier texts with runs of a single character."""
    rng = random.Random(seed)
    texts = ["".join(rng.choices(alphabet, k=400))]
    for _ in range(count):
        segments = []
        for _ in range(rng.randint(0, 6)):
            start = rng.randrange(200)
            segments += [
                rng.choice(texts)[start : start + rng.randrange(160)],
                rng.choice(alphabet) * (start % 70),
            ]
        texts.append("".join(segments))
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=12, max_size=150),
    st.integers(1, 12),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffixes_are_sorted_even_if_hashes_collide(values, depth, base):
    data = np.array(values, np.uint8)
    starts = np.arange(len(values) - depth + 1)
    order, lcp_lengths = Suffixes(data, depth, base).sort(starts, starts % 2)
    sort_keys = [(start % 2, *values[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and sort_keys == sorted(sort_keys)
    for prev, curr, length in zip(sort_keys, sort_keys[1:], lcp_lengths[1:]):
        assert length == max(
            size
            for size in range(depth + 1)
            if not size or prev[: size + 1] == curr[: size + 1]
        )


def test_anchor_runs_cover_each_window_once_with_bounded_run_count():
    data = np.frombuffer(generate_prose(5000, seed=3).encode(), np.uint8)
    runs = AnchorScheme(50).runs(
        PrefixHashes(data), np.array([0, 49, 49, 99, len(data)])
    )
    starts = [
        start + offset
        for start, count in runs[["start", "windows"]].tolist()
        for offset in range(count)
    ]
    assert starts == [49, *range(99, len(data) - 49)]
    assert len(runs) < len(data) / 14


@pytest.mark.parametrize(
    "signs, min_bytes, hot_documents",
    [("ab", 50, 1000), ("a\0é東", 50, 3), ("abcdefgh ", 8, 20), ("ab", 101, 5)],
)
def test_spans_match_reference(spark, signs, min_bytes, hot_documents):
    texts = [
        *generate_overlapping_texts(150, signs, seed=min_bytes),
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][777:],
        "a" * 60,
    ]
    docs = documents(spark, texts).repartition(5)
    result_df = find_repeated_spans(
        docs, min_bytes=min_bytes, hot_documents=hot_documents
    )
    assert collect_sorted_by_id(result_df) == reference_repeated_spans(
        dict(enumerate(texts)), min_bytes
    )


def test_match_requires_fifty_bytes_from_single_earlier_document(spark):
    text = generate_prose(40, seed=2)
    texts = {
        -5: text[:49],
        -4: text[49:98],
        0: text[:98],
        2**62: text[:50] + "#" + text[100:160] * 2,
    }
    result_df = find_repeated_spans(
        create_df(spark, "doc_id bigint, text string", texts.items())
    )
    assert [row["spans"] for row in collect_sorted_by_id(result_df)] == [
        [],
        [],
        [],
        [{"start": 0, "end": 50}],
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_prose(30, seed=0)
    texts = [
        f"{generate_prose(3, seed)} {passage} {generate_prose(3, -seed)}"
        for seed in range(1, 3000)
    ] + [generate_prose(300, seed=0)] * 3000
    result_df = find_repeated_spans(
        documents(spark, texts).repartition(2), hot_documents=4000
    )
    assert collect_sorted_by_id(result_df) == reference_repeated_spans(
        dict(enumerate(texts))
    )


def test_handles_long_single_character_runs(spark):
    texts = ["=" * 3_000_000, "x" + "=" * 2_000_000 + "y", "=" * 49]
    result_df = find_repeated_spans(documents(spark, texts)).select("doc_id", "spans")
    assert [row["spans"] for row in collect_sorted_by_id(result_df)] == [
        [],
        [{"start": 1, "end": 2_000_001}],
        [],
    ]


def test_removal_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_prose(20, seed=4)
    rows = [
        (1, f"é{passage}é", "a"),
        (2, f"©{passage}è", None),
        (3, None, "c"),
        (None, passage, "d"),
        (4, passage, "e"),
    ]
    docs = create_df(
        spark,
        "id bigint, body string, spans string",
        [*rows, rows[1], (1, "a smaller text", "f")],
    )
    cleaned_df = remove_repeated_spans(docs, "id", "body")
    assert cleaned_df.columns == docs.columns
    assert collect_sorted_rows(cleaned_df) == [
        rows[3],
        rows[0],
        (2, "©è", None),
        rows[2],
        (4, "", "e"),
    ]


def test_handles_empty_table_and_rejects_invalid_window_size(spark):
    empty_df = documents(spark, [])
    assert (
        find_repeated_spans(empty_df).isEmpty()
        and remove_repeated_spans(empty_df).isEmpty()
    )
    with pytest.raises(ValueError, match="window"):
        find_repeated_spans(empty_df, min_bytes=7)


def test_report_matches_reference(spark, data_dir, corpus):
    expected = [
        (
            row["doc_id"],
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
        )
        + (hashlib.sha256(row["kept"]).hexdigest(),)
        for row in reference_repeated_spans(corpus)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected


def test_report_matches_duckdb_sql(spark, data_dir):
    expected = (
        connect_duckdb(data_dir).sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    )
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
