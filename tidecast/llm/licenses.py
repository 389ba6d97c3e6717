"""Detect licenses with prioritized regex rules, each evaluated only on texts that contain one of its keywords."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidecast.llm.batches import (
    NOT_ALPHANUMERIC,
    WordBatch,
    lengths_to_bounds,
    apply_text_udf,
)
from tidecast.llm.columns import expand_struct
from tidecast.llm.license_rules import PATTERN_MACROS, RULE_TABLES_BY_PRIORITY

DENIED = "denied"

_DETECTION_FIELDS = "label: string, pattern: string, priority: int, start: int, end: int, suppressed: boolean"
_SCAN_SCHEMA = {
    "n_words": "bigint",
    "detections": f"array<struct<{_DETECTION_FIELDS}>>",
    "licenses": "array<string>",
    "score": "double",
}


@dataclass(frozen=True)
class LicenseRule:
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(tables: Mapping[int, str]) -> Iterator[LicenseRule]:
    """Parse rule tables in the ``license_rules`` format, expanding pattern macros."""
    for priority, table in tables.items():
        for line in table.strip().splitlines():
            label, keywords, pattern = line.split(maxsplit=2)
            expanded_pattern = re.sub(
                "|".join(PATTERN_MACROS),
                lambda match: PATTERN_MACROS[match[0]],
                pattern,
            )
            yield LicenseRule(
                label, priority, tuple(keywords.split(",")), expanded_pattern
            )


RULES = tuple(parse_rules(RULE_TABLES_BY_PRIORITY))


class LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._gated: dict[str, list[int]] = {}
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated.setdefault(keyword, []).append(rule_idx)
        self._keywords = pa.array(list(self._gated), pa.string())

    def scan(self, texts: pa.StringArray) -> dict:
        words = WordBatch.split(texts, NOT_ALPHANUMERIC)
        keyword_positions = np.flatnonzero(
            (words.positions_in(self._keywords) >= 0)[words.indexes]
        )
        detections: list[list[dict]] = [[]] * len(texts)
        for text_idx in np.unique(
            np.searchsorted(words.bounds, keyword_positions, "right") - 1
        ):
            text_words = words.distinct.take(
                words.indexes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            )
            detections[text_idx] = _resolve(
                list(self._matches(text_words)), len(text_words)
            )
        active_detections = [
            [d for d in matches if not d["suppressed"] and d["label"] != DENIED]
            for matches in detections
        ]
        return {
            "n_words": np.diff(words.bounds),
            "detections": detections,
            "licenses": [
                sorted({d["label"] for d in matches}) for matches in active_detections
            ],
            "score": [
                max((d["priority"] for d in matches), default=0) / 100
                for matches in active_detections
            ],
        }

    def _matches(self, words: pa.StringArray) -> Iterator[dict]:
        tokens = words.to_numpy(zero_copy_only=False)
        padded_text = f" {' '.join(tokens)} "
        space_offsets = lengths_to_bounds(pc.utf8_length(words).to_numpy() + 1)
        for rule_idx in sorted(
            {
                rule_idx
                for keyword in self._gated.keys() & tokens
                for rule_idx in self._gated[keyword]
            }
        ):
            rule = self._rules[rule_idx]
            for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text):
                start, end = np.searchsorted(space_offsets, match.span()).tolist()
                yield dict(
                    label=rule.label,
                    pattern=rule.pattern,
                    priority=rule.priority,
                    start=start,
                    end=end,
                )


def _resolve(matches: list[dict], n_words: int) -> list[dict]:
    """Suppress matches that overlap an unsuppressed higher-priority match or are contained in one of equal priority."""
    covered = np.zeros(n_words, bool)
    ranked_matches = sorted(
        matches, key=lambda match: (-match["priority"], match["start"], -match["end"])
    )
    for _, priority_group in groupby(ranked_matches, lambda match: match["priority"]):
        covered_by_higher_priority = covered.copy()
        max_end = 0
        for match in priority_group:
            span = slice(match["start"], match["end"])
            match["suppressed"] = match["end"] <= max_end or bool(
                covered_by_higher_priority[span].any()
            )
            if not match["suppressed"]:
                covered[span], max_end = True, match["end"]
    return sorted(ranked_matches, key=lambda match: match["start"])


def scan_licenses(
    docs: DataFrame, text_col: str = "text", rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add ``n_words``, all ``detections``, ``licenses`` (the sorted labels of unsuppressed detections) and ``score``.

    A detection spans word positions ``start`` to ``end`` (zero-based, end exclusive). It is ``suppressed`` if it
    overlaps an unsuppressed detection of higher priority or is contained in one of equal priority; for identical spans,
    the earlier rule takes precedence. The score is the highest unsuppressed priority divided by 100. A ``denied``
    detection can suppress others but is excluded from ``licenses`` and ``score``.

    Null or empty texts have no words and score 0. Long texts are not truncated. Duplicate rows are preserved, existing
    columns with these names are overwritten, and empty input produces empty output.
    """
    return expand_struct(
        docs, apply_text_udf(LicenseScanner(rules).scan, _SCAN_SCHEMA, text_col)
    )
