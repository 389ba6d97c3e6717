import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WHITESPACE_WORD_PATTERN,
    documents,
    generate_prose,
    split_words,
)
from tests.support import create_df, collect_sorted_rows
from tidecast import session
from tidecast.llm import near_duplicates, queries
from tidecast.llm.components import connected_components
from tidecast.llm.minhash import MinHash
from tidecast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_groups(texts: dict) -> list[tuple]:
    shingles, inverted_index = {}, {}
    for doc_id, text in texts.items():
        words = split_words(text, WHITESPACE_WORD_PATTERN)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index.setdefault(shingle, []).append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= 75 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("n_shingles", [7, 70, 700])
def test_minhash_signatures_estimate_jaccard_similarity(n_shingles):
    minhash, shift = MinHash(), n_shingles // 7
    word_lists = (
        generate_prose(n_shingles + 4 + shift, seed).split() for seed in range(200)
    )
    texts = pa.array(
        [
            " ".join(part)
            for words in word_lists
            for part in (words[shift:], words[:-shift])
        ]
    )
    signatures = minhash.signatures(*minhash.shingle_sets(texts))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.02)
    assert not (signatures[:-2] == signatures[2:]).any()
    buckets = np.array(minhash.sketch(texts)["buckets"].to_pylist())
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((700, leaf) for leaf in range(200, 900))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges + edges[:9])
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    assert result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**64


def test_groups_match_reference_near_similarity_threshold(spark):
    rng = random.Random(7)
    base = generate_prose(120, 2)
    passage = generate_prose(60, 3)
    sliding_words = generate_prose(400, 4).split()
    words = generate_prose(44, 5).split()
    variants = [apply_random_edits(base, rng.randint(1, 7), rng) for _ in range(150)]
    prefixed_texts = [
        f"{passage} {generate_prose(rng.randint(8, 30), 100 + seed)}"
        for seed in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "É b",
        "é b",
        *variants,
        *prefixed_texts,
    ]
    texts += [
        apply_random_edits(text, 1, rng) for text in variants[:40] + prefixed_texts[:40]
    ]
    texts += [" ".join(sliding_words[i : i + 100]) for i in range(0, 300, 12)]
    texts += [
        " ".join(words),
        " ".join(words[:34]),
        " ".join(words[11:]),
        *[generate_prose(30, 6)] * 200,
    ]
    rng.shuffle(texts)
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts))
    ) == reference_duplicate_groups(dict(enumerate(texts)))


def test_keeps_one_row_per_group_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_KEYS", 0)
    text = generate_prose(80, 1)
    other_text = generate_prose(80, 2)
    expected_rows = [
        (None, text, 0),
        (None, text, 0),
        (1, text, None),
        (3, other_text, 3),
        (5, None, 5),
        (6, None, 6),
    ]
    duplicate_rows = [
        (2, f"{text} tail", 2),
        (3, other_text, 3),
        (3, "shorter text under the same id", 3),
        (4, text.upper(), 4),
    ]
    docs = create_df(
        spark, "component bigint, id string, source int", expected_rows + duplicate_rows
    ).selectExpr("*", "0 AS kept")
    deduped_df = drop_near_duplicates(docs, id_col="component", text_col="id")
    assert (
        deduped_df.columns == docs.columns
        and collect_sorted_rows(deduped_df.drop("kept")) == expected_rows
    )


def test_handles_skewed_duplicate_groups(spark):
    rng = random.Random(3)
    base = generate_prose(100, 2)
    texts = [
        [
            generate_prose(50, 1),
            apply_random_edits(base, 1, rng),
            generate_prose(30, 10 + doc_id),
        ][doc_id % 3]
        for doc_id in range(6000)
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == [
        (doc_id, doc_id if doc_id % 3 == 2 else doc_id % 3) for doc_id in range(6000)
    ]


def test_templated_pages_are_grouped_with_few_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    original_confirmed = near_duplicates._confirmed
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda *args: candidate_dfs.append(args[0]) or original_confirmed(*args),
    )
    template = [f"w{i}" for i in range(610)]
    choices = np.random.default_rng(0).integers(2, size=(600, 60))
    texts = []
    for page_choices in choices:
        template[10::10] = [
            f"slot{slot}is{choice}" for slot, choice in enumerate(page_choices)
        ]
        texts.append(" ".join(template))
    shingle_diffs = 5 * (choices[:, None] != choices).sum(axis=2)
    roots = reference_connected_components(
        range(600),
        np.argwhere(100 * (606 - shingle_diffs) >= 75 * (606 + shingle_diffs)).tolist(),
    )

    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts)), "doc_id", "component_id"
    )
    assert actual == sorted(roots.items()) and len(set(roots.values())) < 550
    assert (
        candidate_dfs[0].count() <= MinHash().bands * 600
        and candidate_dfs[1].count() < 600
    )
    stars_only_rows = collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), stars_only=True),
        "doc_id",
        "component_id",
    )
    assert len(candidate_dfs) == 3 and all(
        roots[doc_id] == roots[root] for doc_id, root in stars_only_rows
    )


def test_empty_table(spark):
    result_df = find_near_duplicates(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


def test_report_matches_reference(spark, data_dir, corpus):
    assert collect_sorted_rows(
        queries.duplicate_groups(spark, data_dir)
    ) == reference_duplicate_groups(corpus)
