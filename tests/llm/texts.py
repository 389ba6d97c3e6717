"""Synthetic test texts and helpers for passing them to operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def generate_prose(n_words: int, seed: int) -> str:
    """Generate random words interleaved with English stop words. Different seeds produce no shared passages."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of", "and"]) if i % 4 == 3 else word
        for i, word in enumerate(random_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "  two  blanks, a\ttab and an end \n\n",
    "Ünï ÉÀ ß İ ǅ 東京は晴れ 😀👍🏽 é     \u0085 ﻿ ▁ \x00 \x1f",
    "it's they're I'LL 's ''s <|endoftext|> a<|endoftext|><|endoftext|>b",
    "same words " * 40,
    "same words " * 40,
    "a" * 3000,
    generate_prose(30_000, seed=1),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(id_col).to_pylist()
