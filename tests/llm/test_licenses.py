import random
import re

import pyarrow as pa
import pytest

from tests.llm.texts import (
    ALPHANUMERIC_WORD_PATTERN,
    collect_sorted_by_id,
    generate_prose,
    split_words,
)
from tidecast.llm import queries
from tidecast.llm.licenses import RULES, LicenseRule, LicenseScanner

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def scan(texts, rules=RULES) -> dict:
    return LicenseScanner(rules).scan(pa.array(texts))


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("the GNU General Public License, version 3.", ["gpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License version 3", ["agpl-3.0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0-or-later"]),
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", ["cc-by-nc-nd"]),
        ("Creative Commons Attribution-ShareAlike 3.0", ["cc-by-sa"]),
        (
            "Permission is hereby granted, free of charge,\n * to any person obtaining a copy of this software",
            ["mit"],
        ),
        (
            "Dual: BSD 3-Clause or GPLv2. All rights reserved.",
            ["all-rights-reserved", "bsd-3-clause", "gpl-2.0"],
        ),
        ("This is not licensed under the MIT License.", []),
        ("Ich gehe mit dem Hund. Submit licenses by Friday.", []),
    ],
)
def test_detects_most_specific_license(text, licenses):
    assert scan([text])["licenses"] == [licenses]


def test_resolves_overlaps_by_priority_containment_and_rule_order():
    rules = [
        LicenseRule("long but weak", 10, ("a",), "a b c d"),
        LicenseRule("strong", 20, ("d",), "d e"),
        LicenseRule("same words, listed later", 20, ("d",), "d e"),
        LicenseRule("inside a peer", 20, ("e",), "e"),
        LicenseRule("overlaps a peer", 20, ("f",), "e f"),
        LicenseRule("inside a suppressed one", 5, ("b",), "b"),
        LicenseRule("keyword absent", 30, ("z",), "a"),
    ]
    result = scan(["a b c d e f"], rules)
    assert result["licenses"] == [
        ["inside a suppressed one", "overlaps a peer", "strong"]
    ]
    assert len(result["detections"][0]) == 6 and result["score"] == [0.2]


def test_scans_long_text_fully_and_does_not_match_across_texts():
    result = scan(
        [generate_prose(200_000, 1) + " ünï MIT license", "the apache", "license", ""]
    )
    assert [[(d["start"], d["end"]) for d in row] for row in result["detections"]] == [
        [(200_001, 200_003)],
        [],
        [],
        [],
    ]


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate a random string matching a rule's regex, expanding the innermost groups first."""
    pattern = (
        pattern.replace("[^ ]+", "word")
        .replace("{0,12}?", "?")
        .replace("[1-4]", "[1234]")
    )
    pattern = re.sub(
        r"\[(.*?)\]", lambda char_class: f"(?:{'|'.join(char_class[1])})", pattern
    )
    pattern = re.sub(r"([^()])\?", r"(?:\1)?", pattern)
    while "(" in pattern:
        pattern = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda m: rng.choice(m[1].split("|") + [""] * len(m[2])),
            pattern,
        )
    return pattern


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(5)
    assert len(RULES) > 200
    for rule in RULES:
        for example in {generate_matching_text(rule.pattern, rng) for _ in range(40)}:
            assert (
                re.fullmatch(rule.pattern, example)
                and " ".join(split_words(example, ALPHANUMERIC_WORD_PATTERN)) == example
            )
            assert set(rule.keywords) & set(example.split()), (rule.label, example)


def test_report_counts_all_base_license_occurrences(spark, data_dir, corpus):
    rows = collect_sorted_by_id(queries.license_scan(spark, data_dir))
    assert len(rows) == len(corpus) and any(
        row["labels"] != row["base_labels"] for row in rows
    )
    for row in rows:
        words = split_words(corpus[row["doc_id"]], ALPHANUMERIC_WORD_PATTERN)
        phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
        matches = {
            i: label
            for i in range(len(words))
            for p, label in phrases
            if words[i : i + len(p)] == p
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert (
            set(matches.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
