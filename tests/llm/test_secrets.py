"""All credentials in this file are fake test data."""

import hashlib
import random
import re
from importlib.util import find_spec
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tidecast.llm import queries
from tidecast.llm.secrets import (
    ENCODINGS,
    FALSE_DISCOVERY_RATE,
    RANDOMNESS_TEST_NAMES,
    find_secrets,
    randomness_tests,
    redact_secrets,
)

REFERENCE_SIGNATURES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
NON_SECRET_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/lib/python3/site-packages",
    "MAXIMUM_NUMBER_OF_RETRIES_2",
    "how-to-bake-bread-in-10-steps",
    "12345678901234567890123",
    "abcdefghij0123456789ABCDEFGHIJ",
    "z1z1z1z1z1z1z1z1z1z1z1z1",
    "-" * 40,
]


def signature_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_SIGNATURES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def generate_random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{encoding}{length}")
    return [
        "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))
        for _ in range(count)
    ]


def test_signature_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "x1.y2/z",
    ]
    parts += [HEX, ACCESS, "AKIA"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        HEX[:23],
        ACCESS[:19],
        f"é {HEX} " * 3000,
    ]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    for row, text in zip(
        collect_sorted_by_id(find_secrets(documents(spark, texts))), texts, strict=True
    ):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] in REFERENCE_SIGNATURES
        ]
        assert actual == signature_spans(text)


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    tokens = generate_random_tokens("base62", 64, 400) + generate_random_tokens(
        "upper_hex", 64, 400
    )
    results = (
        documents(spark, tokens)
        .selectExpr(f"inline(array({randomness_tests('text')}))")
        .toArrow()
    )
    assert set(results["encoding"].to_pylist()) == {"base62", "upper_hex"}
    for test_name in RANDOMNESS_TEST_NAMES:
        p_values = results[test_name].to_numpy()
        assert (
            p_values.mean() == pytest.approx(0.5, abs=0.05)
            and 0.02 < (p_values < 0.05).mean() < 0.09
        )


def test_long_token_statistics_are_exact_across_block_boundaries(spark):
    tokens = [
        generate_random_tokens("base62", length, 1)[0]
        for length in (64, 1023, 1024, 1025, 1026, 2049, 50_000)
    ]
    rows = collect_sorted_by_id(
        documents(spark, tokens).selectExpr(
            "doc_id", f"inline(array({randomness_tests('text')}))"
        )
    )
    alphabet = "".join(ENCODINGS["base62"])
    normal_cdf = NormalDist().cdf
    for row, token in zip(rows, tokens, strict=True):
        codes = np.array([alphabet.index(char) for char in token])
        expected_count = len(token) / 62
        centred = codes - 30.5
        variance = 2 / (9 * 61)
        chi_squared = (
            (np.bincount(codes, minlength=62) - expected_count) ** 2 / expected_count
        ).sum()
        correlation = (
            centred[1:] @ centred[:-1] / (np.arange(62).var() * np.sqrt(len(token) - 1))
        )
        uniformity = normal_cdf(
            (1 - variance - np.cbrt(chi_squared / 61)) / np.sqrt(variance)
        )
        assert row["runs"] == len(re.findall("[0-9]+|[A-Z]+|[a-z]+", token))
        assert row["uniformity"] == pytest.approx(uniformity, abs=1e-6)
        assert row["independence"] == pytest.approx(
            2 * normal_cdf(-abs(correlation)), abs=1e-6
        )


def test_flags_only_random_substring_when_token_matches_no_encoding(spark):
    (row,) = collect_sorted_by_id(
        find_secrets(
            documents(spark, ["+_+" + generate_random_tokens("base62", 3000, 1)[0]])
        )
    )
    assert [(span["kind"], span["start"], span["end"]) for span in row["secrets"]] == [
        ("random_base62", 3, 3003)
    ]


def test_keys_in_paths_are_detected_as_often_as_bare_keys(spark):
    keys = generate_random_tokens("base62", 32, 200)
    prefixes = ["", "example.com/services/hooks/incoming/", "example.com/my-app/"]
    rows = collect_sorted_by_id(
        redact_secrets(
            documents(spark, [prefix + key for prefix in prefixes for key in keys])
        )
    )
    bare_recall, *path_recalls = np.reshape(
        [key not in row["text"] for row, key in zip(rows, keys * 3)], (3, -1)
    ).mean(axis=1)
    assert min(path_recalls) >= bare_recall > 0.95


@pytest.mark.parametrize(
    "package, pattern",
    [("pyspark", "ml*/*.py"), ("pandas", "io/**/*.py"), ("xml", "**/*.py")],
)
def test_false_positives_in_source_code_stay_within_false_discovery_rate(
    spark, package, pattern
):
    files = sorted(Path(find_spec(package).origin).parent.glob(pattern))
    keys = generate_random_tokens("base62", 24, 10) + generate_random_tokens(
        "base64url", 40, 10
    )
    texts = [file.read_text() for file in files]
    texts[: len(keys)] = [f"connect('{key}')\n{text}" for key, text in zip(keys, texts)]
    detected = [
        row["text"][span["start"] : span["end"]]
        for row in collect_sorted_by_id(find_secrets(documents(spark, texts)))
        for span in row["secrets"]
        if span["kind"] not in REFERENCE_SIGNATURES
    ]
    assert len(set(detected) & set(keys)) >= 18
    assert sum(token not in keys for token in detected) <= FALSE_DISCOVERY_RATE * len(
        detected
    )


def test_random_token_recall_increases_with_length(spark):
    tokens = [
        token
        for length in (20, 64)
        for encoding in ENCODINGS
        for token in generate_random_tokens(encoding, length, 40)
    ]
    rows = collect_sorted_by_id(
        find_secrets(documents(spark, [f"see {token} here" for token in tokens]))
    )
    short_recall, long_recall = (
        np.array([bool(row["secrets"]) for row in rows]).reshape(2, -1).mean(axis=1)
    )
    assert 0.7 < short_recall < long_recall and long_recall > 0.93
    for row, token in zip(rows, tokens):
        assert all(
            (span["start"], span["end"]) == (4, 4 + len(token))
            for span in row["secrets"]
        )


def test_lower_false_discovery_rate_detects_fewer_secrets(spark):
    docs_df = documents(spark, [" ".join(generate_random_tokens("base62", 24, 200))])
    n_loose, n_strict, n_zero_rate = (
        len(collect_sorted_by_id(find_secrets(docs_df, rate=rate))[0]["secrets"])
        for rate in (0.2, 0.02, 0)
    )
    assert n_loose > n_strict > n_zero_rate == 0


def test_ordinary_long_tokens_are_not_flagged_even_among_secrets(spark):
    text = " ".join(NON_SECRET_TOKENS + generate_random_tokens("base62", 64, 50))
    *single_token_rows, mixed_row = collect_sorted_by_id(
        find_secrets(documents(spark, [*NON_SECRET_TOKENS, text]))
    )
    assert not any(row["secrets"] for row in single_token_rows)
    assert not {
        text[span["start"] : span["end"]] for span in mixed_row["secrets"]
    } & set(NON_SECRET_TOKENS)


def test_redaction_masks_secret_values_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{HEX}" é': '😀 token = "[REDACTED]" é',
        f"﻿{ACCESS}﻿ and password: hunter22": "﻿[REDACTED]﻿ and password: [REDACTED]",
        f"secret=x.{HEX}.y{ACCESS} end": "secret=[REDACTED] end",
        f"{HEX} " * 5000: "[REDACTED] " * 5000,
    } | {text: text for text in EDGE_CASE_TEXTS if not signature_spans(text)}
    redacted_df = redact_secrets(documents(spark, cases))
    assert [row["text"] for row in collect_sorted_by_id(redacted_df)] == list(
        cases.values()
    )
    assert not any(map(signature_spans, cases.values()))


def test_report_lists_signature_spans(spark, data_dir, corpus):
    rows = collect_sorted_by_id(queries.secret_scan(spark, data_dir))
    assert len(rows) == len(corpus) and any(row["spans"] for row in rows)
    for row in rows:
        spans = signature_spans(corpus[row["doc_id"]])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (row["spans"], row["base_sha256"]) == (
            serialized_spans,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_SIGNATURES
        )


def test_report_includes_random_token_spans_without_python_udfs(spark, tmp_path):
    (key,) = generate_random_tokens("base62", 40, 1)
    documents(spark, [f"{HEX} {key}"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.secret_scan(spark, str(tmp_path))
    (row,) = collect_sorted_by_id(report_df)
    assert row["spans"] == "hex:0:32,random_base62:33:73"
    assert row["base_sha256"] == hashlib.sha256(b"hex:0:32").hexdigest()
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
