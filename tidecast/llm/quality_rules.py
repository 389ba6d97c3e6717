"""Heuristic quality filters based on Rae et al. (2021), compiled from thresholds into one Spark SQL projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidecast.functions.sql import literal, literal_list
from tidecast.llm.columns import (
    let,
    restore_columns,
    stash_columns,
    named_struct,
    sanitize_text,
    expand_struct,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is it for was on as by this are from
    de la le et les des en un du une que est pour qui dans au par pas sur
    der die und den von zu das sich mit auf für im ist dem nicht ein eine
    el y los se las del por con no una es para al
""".split()


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a metric, enforced only for texts with at least ``from_words`` words."""

    measure: str
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 0

    def broken(self) -> str:
        bounds = f"{literal(float(self.low))} AND {literal(float(self.high))}"
        return f"c.n_words >= {self.from_words} AND {MEASURES[self.measure]} NOT BETWEEN {bounds}"


THRESHOLDS = (
    Threshold("n_words", low=MIN_WORDS),
    Threshold("repeat_word_ratio", high=MAX_REPEAT_PERCENT / 100),
    Threshold("stutter_ratio", high=0.4),
    Threshold("mean_word_length", low=2.5, high=14, from_words=1),
    Threshold("symbol_ratio", high=0.2),
    Threshold("non_letter_ratio", high=0.5),
    Threshold("capital_ratio", high=0.4),
    Threshold("stop_word_ratio", low=0.02, from_words=50),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.5),
)

_COUNT_FIELDS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_stop_words n_non_letters n_capitals "
    "n_stutters n_bullet_lines n_ellipsis_lines"
).split()
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
MEASURES = {name: f"c.{name}" for name in _COUNT_FIELDS} | {
    name: f"c.{numerator} / greatest(c.{denominator}, 1)"
    for name, (numerator, denominator) in _RATIOS.items()
}


def _window_hashes() -> str:
    """Build SQL for a 32-bit hash of each n-gram in ``words``. Each pass doubles the number of words a hash covers."""
    hashes, width = "words", 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        slices = f"slice(parts, 1, size(parts) - {step}), slice(parts, {step + 1}, size(parts) - {step})"
        hashes = let(
            {"parts": hashes}, f"zip_with({slices}, (head, tail) -> hash(head, tail))"
        )
        width += step
    return hashes


def _filter_duplicates_by_key(array_expr: str, key_template: str) -> str:
    """Build SQL that keeps the array elements whose key is not unique. The key must be their leading sort key."""
    current_key, prev_key, next_key = map(
        key_template.format, ("item", "get(ordered, i - 1)", "get(ordered, i + 1)")
    )
    duplicates = f"filter(ordered, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return let({"ordered": f"sort_array({array_expr})"}, duplicates)


def _count_repeated_words() -> str:
    """Build SQL that counts the ``words`` covered by n-grams occurring more than once.

    Materializing every n-gram would take many times the text's size, so only those with equal hashes are compared.
    """
    start = "int(mark & 2147483647)"
    ngram = named_struct(
        {
            "phrase": f"concat_ws(' ', slice(words, {start} + 1, {REPEAT_WINDOW}))",
            "start": start,
        }
    )
    span_lengths = f"transform(starts, (start, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - start))"
    covered_count = let(
        {
            "suspects": _filter_duplicates_by_key(
                "transform(hashes, (h, i) -> shiftleft(bigint(h), 32) | i)",
                "shiftright({}, 32)",
            ),
            "repeats": _filter_duplicates_by_key(
                f"transform(suspects, mark -> {ngram})", "{}.phrase"
            ),
            "starts": "sort_array(repeats.start)",
        },
        f"aggregate({span_lengths}, 0, (total, gain) -> total + gain)",
    )
    count_expr = let(
        {"hashes": _window_hashes()},
        f"if(size(array_distinct(hashes)) = size(hashes), 0, {covered_count})",
    )
    return f"if(size(words) > {REPEAT_WINDOW}, {count_expr}, 0)"


def _build_counts_struct(stop_words: Iterable[str]) -> str:
    def count_matches(pattern: str) -> str:
        return f"regexp_count(body, {literal(pattern)})"

    def count_matching_lines(pattern: str) -> str:
        return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"

    case_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    trimmed_line = r"trim(TRAILING ' \t\r' FROM line)"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_lines": "size(lines)",
        "n_stop_words": f"size(filter(words, word -> word IN ({literal_list(case_variants or [''])})))",
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": f"size(filter(lines, line -> endswith({trimmed_line}, '...') OR endswith({trimmed_line}, '…')))",
    }
    return named_struct({name: f"bigint({counts[name]})" for name in _COUNT_FIELDS})


def apply_quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add all ``MEASURES`` columns, ``failed_rules`` (in ``thresholds`` order) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored. Bounds are inclusive. Every metric is 0 for null
    or empty text, and long texts are not truncated. Duplicate rows are preserved, existing columns with these names
    are overwritten, and empty input returns no rows. For other languages, pass their ``stop_words``.
    """
    unknown_measures = [
        threshold.measure
        for threshold in thresholds
        if threshold.measure not in MEASURES
    ]
    if unknown_measures:
        raise ValueError(f"there is no measure {', '.join(unknown_measures)}")
    rule_exprs = [
        f"if({threshold.broken()}, {literal(threshold.measure)}, NULL)"
        for threshold in thresholds
    ]
    bindings = {
        "body": sanitize_text(text_col),
        "words": r"regexp_extract_all(body, '\\S+', 0)",
        "lines": r"filter(split(body, '\n'), line -> line RLIKE '\\S')",
        "c": _build_counts_struct(stop_words),
        "failed": f"filter(array({', '.join([*rule_exprs, 'string(NULL)'])}), name -> name IS NOT NULL)",
    }
    result = named_struct(
        MEASURES | {"failed_rules": "failed", "kept": "size(failed) = 0"}
    )
    return expand_struct(docs, expr(let(bindings, result)))


def drop_low_quality(
    docs: DataFrame,
    text_col: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every quality rule, with exactly the input columns regardless of their names.

    Null and empty texts fail the minimum word count, and long texts are not truncated. Bounds are inclusive.
    Duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    evaluated_df = apply_quality_rules(
        stash_columns(docs, text_col), "given", thresholds, stop_words
    )
    return restore_columns(evaluated_df.filter("kept"), docs, {})
