import random
from collections import Counter

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, split_words
from tests.support import create_df, collect_sorted_rows
from tidecast.llm.spelling import (
    ReducedAlphabet,
    group_spelling_variants,
    extract_words,
)

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def is_one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def reference_spelling_corrections(
    occurrences, min_length=7, min_count=2, dominance=10
):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in best_candidates.items()
        if counts[candidate] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def create_words_df(spark, words):
    return create_df(spark, "word string", [(word,) for word in words])


@pytest.mark.parametrize(
    "letters, symbols",
    [("ab", 4), ("abcdé", 2), ("aÀ×東😀\0", 4), ("abc", 1), ("abcdefg", 9)],
)
def test_groups_match_brute_force_pairwise_comparison(spark, letters, symbols):
    rng = random.Random(symbols)
    vocabulary = [
        "".join(rng.choices(letters, k=rng.randint(0, 7))) for _ in range(900)
    ]
    words = [
        None,
        *(word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 4, 9, 30]))),
    ]
    variants_df = group_spelling_variants(
        create_words_df(spark, words),
        min_length=1,
        dominance=2,
        alphabet=ReducedAlphabet(symbols),
    )
    assert collect_sorted_rows(variants_df) == reference_spelling_corrections(
        words, min_length=1, dominance=2
    )


def test_ties_break_lexicographically_and_correction_chains_resolve_to_root(spark):
    counts = {
        "spelxing": 2,
        "spelbing": 20,
        "spelaing": 20,
        "spelain": 200,
        "spelainé": 2000,
        "spelai": 9000,
    }
    variants_df = group_spelling_variants(
        create_words_df(spark, Counter(counts).elements())
    )
    assert collect_sorted_rows(variants_df.filter("word = 'spelxing'")) == [
        ("spelxing", "spelaing", "spelainé", 2, 2, 20)
    ]


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(0).choices("abcdé", k=100_001))
    words = [word] * 20 + [
        word[1:],
        word[:-1],
        word + "x",
        word[:50_000] + "x" + word[50_001:],
        "xx" + word[2:],
    ] * 2
    assert collect_sorted_rows(
        group_spelling_variants(create_words_df(spark, words))
    ) == reference_spelling_corrections(words)


def test_handles_edge_case_texts_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉÀCOMMONly×÷ÿĀcommonly1seventh"]
    docs_df = documents(spark, texts).selectExpr(
        "*", "1 AS word", "NULL AS n", "'x' AS id"
    )
    words_df = extract_words(docs_df)
    expected = [
        word
        for text in texts
        for word in split_words(text, WORD_PATTERN)
        if len(word) >= 7
    ]
    assert words_df.columns == ["doc_id", "n", "id", "word"]
    assert [word for (word,) in collect_sorted_rows(words_df, "word")] == sorted(
        expected
    )
    assert collect_sorted_rows(
        group_spelling_variants(words_df)
    ) == reference_spelling_corrections(expected)


def test_accepts_empty_input_and_rejects_invalid_dominance(spark):
    empty_df = extract_words(documents(spark, []))
    assert collect_sorted_rows(group_spelling_variants(empty_df)) == []
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(empty_df, dominance=1)
