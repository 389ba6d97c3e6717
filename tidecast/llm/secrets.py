"""Find and redact credentials in pure Spark SQL, without shuffling any text.

Signatures match secrets with a known format. Any other long token, or subtoken between separators, is a secret if it
looks randomly drawn from the alphabet of its encoding. This is decided by a set of randomness tests, weighted by the
prior probability of a secret among the corpus's tokens of that encoding and length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidecast.functions.sql import literal, literal_list, aggregate_by
from tidecast.llm.columns import (
    let,
    restore_columns,
    restore_and_replace_spans,
    running,
    stash_columns,
    named_struct,
    expand_struct,
)


@dataclass(frozen=True)
class Signature:
    """A regex for a known secret format.

    A match is a secret if capture group ``value_group``, which ends the match, has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Signature("access", r"AKIA[A-Z0-9]{16,}"),
    Signature("hex", r"[0-9a-f]{24,}"),
)

# Smallest alphabet first. Each encoding is defined by its character classes, whose runs are counted.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": ("+/", string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64url": ("-_", string.digits, string.ascii_uppercase, string.ascii_lowercase),
}
FALSE_DISCOVERY_RATE = 0.2
PLACEHOLDER = "[REDACTED]"

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# Subtokens between the slashes of a path, between the dashes of a name, and between any separators.
_SUBTOKEN_PATTERNS = (r"[A-Za-z0-9_-]{20,}", r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9]{20,}")
_CLASS_RUN_PATTERN = r"[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"
RANDOMNESS_TEST_NAMES = ("uniformity", "balance", "alternation", "independence")
# The sum of the tests' negative log p-values follows a Gamma distribution (Brown 1975). Its mean is 4 for a random
# token and grows with length for an ordinary one. These values were fitted to 900 identifiers from Python code.
_RANDOM_SHAPE, _RANDOM_MEDIAN = 3, 3.565
_ORDINARY_SHAPE, _EVIDENCE_PER_SIGN = 12, 1.1
# Reject near-certain non-secrets up front, so many high-confidence secrets in a text cannot get them selected too.
_EARLY_REJECT_THRESHOLD = 0.9
_BLOCK_CHARS = 1024


def _matches(pattern: str, text: str = "body", offset: str = "0") -> str:
    """Build SQL for the regex matches in a text, with offsets derived from the lengths of the matches and gaps."""
    gaps = f"slice(split(if(size(found) = 0, '', {text}), {literal(pattern)}), 1, size(found))"
    end_offsets = running(
        f"zip_with({gaps}, found, (gap, token) -> length(gap) + length(token))"
    )
    match_struct = named_struct(
        {
            "start": f"{offset} + stop - length(token)",
            "end": f"{offset} + stop",
            "token": "token",
        }
    )
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let(
        {"found": matches},
        f"zip_with(found, {end_offsets}, (token, stop) -> {match_struct})",
    )


def _extract_candidates() -> str:
    subtokens = ", ".join(
        _matches(pattern, "whole.token", "whole.start")
        for pattern in _SUBTOKEN_PATTERNS
    )
    with_subtokens = f"IF(whole.token RLIKE '[+/_-]', array_distinct(concat(array(whole), {subtokens})), array(whole))"
    return (
        f"flatten(transform({_matches(_CANDIDATE_PATTERN)}, whole -> {with_subtokens}))"
    )


def _build_span_struct(rank: int, kind: str, value_start: str) -> str:
    sort_keys = {"start": "m.start", "rank": str(rank), "longest_first": "-m.end"}
    return named_struct(
        sort_keys | {"end": "m.end", "kind": kind, "value_start": value_start}
    )


def _find_signature_spans(rank: int, signature: Signature) -> str:
    value = f"regexp_extract(m.token, {literal(signature.pattern)}, {signature.value_group})"
    span = _build_span_struct(rank, literal(signature.kind), f"m.end - length({value})")
    spans = f"transform({_matches(signature.pattern)}, m -> {span})"
    return f"filter({spans}, s -> s.end - s.value_start >= {signature.min_length})"


def _normal_upper_tail(z: str) -> str:
    """Build SQL for P(Z > z) of a standard normal variable (Abramowitz and Stegun, 26.2.17)."""
    series = "t * (0.319381530D + t * (-0.356563782D + t * (1.781477937D + t * (-1.821255978D + t * 1.330274429D))))"
    bindings = {"z": z, "t": "1 / (1 + 0.2316419D * abs(z))"}
    return let(
        bindings, f"abs(int(z < 0) - exp(-z * z / 2) / sqrt(2 * pi()) * {series})"
    )


def _chi_squared_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-squared upper tail probability, using the Wilson-Hilferty approximation."""
    variance = f"(2 / (9 * {dof}))"
    return _normal_upper_tail(
        f"(cbrt(({statistic}) / {dof}) - 1 + {variance}) / sqrt({variance})"
    )


def _detect_encoding(token: str) -> str:
    """Build SQL for the first encoding whose alphabet covers the token.

    The result includes the probabilities that two and three random characters belong to the same class.
    """
    encodings = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        p_same2, p_same3 = (
            sum((len(chars) / len(alphabet)) ** power for chars in classes)
            for power in (2, 3)
        )
        fields = {
            "name": name,
            "signs": alphabet,
            "k": float(len(alphabet)),
            "same2": p_same2,
            "same3": p_same3,
        }
        classes_field = {"classes": f"array({literal_list(classes)})"}
        encodings.append(
            named_struct(
                {field: literal(value) for field, value in fields.items()}
                | classes_field
            )
        )
    return f"get(filter(array({', '.join(encodings)}), e -> btrim({token}, e.signs) = ''), 0)"


def _adjacent_char_sums() -> str:
    """Build SQL that sums class ``changes`` and centred ``products`` over adjacent characters of ``word``.

    An embedded file can be one token of millions of characters, so it is processed in blocks that overlap by one.
    """
    block_bindings = {
        "block": f"string(substring(raw, first_sign, {_BLOCK_CHARS + 1}))",
        "codes": "transform(split(block, ''), sign -> instr(e.signs, sign) - (e.k + 1) / 2)",
    }
    products = "transform(codes, (c, i) -> c * coalesce(get(codes, i + 1), 0))"
    sums = {
        "changes": f"so_far.changes + regexp_count(block, {literal(_CLASS_RUN_PATTERN)}) - 1",
        "products": f"aggregate({products}, so_far.products, (total, p) -> total + p)",
    }
    block_starts = f"sequence(1, greatest(length(raw), 1), {_BLOCK_CHARS})"
    initial_sums = named_struct({"changes": "0", "products": "0D"})
    updated_sums = let(block_bindings, named_struct(sums))
    return let(
        {"raw": "binary(word)"},
        f"aggregate({block_starts}, {initial_sums}, (so_far, first_sign) -> {updated_sums})",
    )


def randomness_tests(token: str) -> str:
    """Build SQL for a token's ``encoding``, its number of character-class ``runs``, and four randomness p-values.

    ``uniformity`` is a chi-squared test of the character counts, and ``balance`` is its likelihood-ratio form (G-test)
    for the counts of digits, uppercase letters, lowercase letters and other characters. ``alternation`` is a runs test
    on those classes, and ``independence`` tests the serial correlation of adjacent characters. The p-values are null if
    no encoding covers the token. The token must have at least two characters.
    """
    bindings = {
        "word": token,
        "e": _detect_encoding("word"),
        "neighbours": _adjacent_char_sums(),
    }
    n = "octet_length(word)"
    runs = "(neighbours.changes + 1)"
    char_count = f"{n} - octet_length(replace(word, sign, ''))"
    sum_of_squares = f"aggregate(split(e.signs, ''), 0D, (total, sign) -> total + pow({char_count}, 2))"
    class_counts = f"transform(e.classes, members -> {n} - octet_length(translate(word, members, '')))"
    g_terms = f"zip_with({class_counts}, e.classes, (seen, members) -> seen * ln(seen * e.k / {n} / length(members)))"
    run_variance = f"({n} - 1) * e.same2 * (1 - e.same2) + 2 * ({n} - 2) * (e.same3 - e.same2 * e.same2)"
    alternation_z = f"({runs} - 1 - ({n} - 1) * (1 - e.same2)) / sqrt({run_variance})"
    independence_z = f"neighbours.products / ((e.k * e.k - 1) / 12 * sqrt({n} - 1))"
    results = {
        "encoding": "e.name",
        "runs": runs,
        "uniformity": _chi_squared_tail(
            f"e.k * {sum_of_squares} / {n} - {n}", "(e.k - 1)"
        ),
        "balance": _chi_squared_tail(
            f"aggregate({g_terms}, 0D, (g, x) -> g + 2 * nvl(x, 0))",
            "(size(e.classes) - 1)",
        ),
        "alternation": "2 * " + _normal_upper_tail(f"abs({alternation_z})"),
        "independence": "2 * " + _normal_upper_tail(f"abs({independence_z})"),
    }
    return let(bindings, named_struct(results))


def _score_candidates() -> str:
    """Build SQL for mixed-class ``candidates`` with ``encoding``, ``stratum`` and ``evidence`` against randomness."""
    fields = {
        "start": "c.start",
        "end": "c.end",
        "encoding": "tests.encoding",
        "stratum": "concat(tests.encoding, ':', floor(log2(c.end - c.start)))",
        "evidence": f"IF(tests.runs > 1, -ln(1e-300 + {' * '.join(f'tests.{name}' for name in RANDOMNESS_TEST_NAMES)}), NULL)",
    }
    scored = let({"tests": randomness_tests("c.token")}, named_struct(fields))
    return f"filter(transform(candidates, c -> {scored}), m -> m.evidence IS NOT NULL)"


def estimate_secret_priors(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Estimate the fraction of the corpus's tokens that are secrets, per encoding and power-of-two length bucket.

    Half of all random tokens, and hardly any others, score below the median evidence of a random token (Storey 2002).
    Priors are capped at 0.5. There are at most a few hundred strata, regardless of corpus size.
    """
    texts = expand_struct(
        stash_columns(docs, text_col),
        expr(named_struct({"candidates": _extract_candidates()})),
    )
    prior = (
        f"least((2 * count_if(evidence < {_RANDOM_MEDIAN}) + 1) / (count(*) + 2), 0.5D)"
    )
    priors = aggregate_by(
        texts.selectExpr(f"inline({_score_candidates()})"),
        ["stratum"],
        {"share": prior},
    )
    return dict(sorted(priors.collect()))


def _local_false_discovery_rate(shares: Mapping[str, float]) -> str:
    """Build SQL for the local FDR of ``m``: the probability that it is not a secret, given its stratum and evidence."""

    def gamma_log_density(shape: int, scale: str) -> str:
        return f"({shape - 1} * ln(x) - x / {scale} - {shape} * ln({scale}) - {math.lgamma(shape)}D)"

    prior_entries = literal_list(
        chain.from_iterable(({"": 0.5} | dict(shares)).items())
    )
    bindings = {
        "x": "greatest(m.evidence, 1e-9)",
        "share": f"nvl(try_element_at(map({prior_entries}), m.stratum), 0.5D)",
    }
    ordinary_log_pdf = gamma_log_density(
        _ORDINARY_SHAPE,
        f"((m.end - m.start) * {_EVIDENCE_PER_SIGN / _ORDINARY_SHAPE}D)",
    )
    random_log_pdf = gamma_log_density(
        _RANDOM_SHAPE, f"({len(RANDOMNESS_TEST_NAMES)} / {_RANDOM_SHAPE})"
    )
    return let(
        bindings,
        f"(1 - share) / (1 - share + share * exp({random_log_pdf} - {ordinary_log_pdf}))",
    )


def _with_spans(
    docs: DataFrame, text_col: str, rate: float, shares: Mapping[str, float] | None
) -> DataFrame:
    """Return each input row with its original columns stashed and its sorted secret ``spans`` added."""
    texts = stash_columns(docs, text_col)
    signature_spans = ", ".join(
        _find_signature_spans(rank, signature)
        for rank, signature in enumerate(SIGNATURES)
    )
    span_with_fdr = named_struct(
        {
            "chance": _local_false_discovery_rate(
                estimate_secret_priors(docs, text_col) if shares is None else shares
            ),
            "span": _build_span_struct(
                len(SIGNATURES), "'random_' || m.encoding", "m.start"
            ),
        }
    )

    # Step-up procedure (Sun and Cai 2007): select the likeliest secrets while their mean local FDR is at most ``rate``.
    discoveries = let(
        {"errors": running("transform(ranked, r -> r.chance)")},
        f"transform(filter(ranked, (r, i) -> errors[i] <= {literal(float(rate))} * (i + 1)), r -> r.span)",
    )
    deduplicated_spans = let(
        {"reach": running("transform(merged, s -> s.end)", "greatest({}, {})")},
        f"filter(merged, (s, i) -> s.rank < {len(SIGNATURES)} OR s.end > coalesce(get(reach, i - 1), 0))",
    )
    steps = (
        {"known": f"concat({signature_spans})", "candidates": _extract_candidates()},
        {
            "ranked": f"sort_array(filter(transform({_score_candidates()}, m -> {span_with_fdr}), r -> r.chance < {_EARLY_REJECT_THRESHOLD}))"
        },
        {"merged": f"sort_array(concat(known, {discoveries}))"},
        {"spans": deduplicated_spans},
    )
    for step in steps:
        texts = expand_struct(texts, expr(named_struct(step)))
    return texts


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rate: float = FALSE_DISCOVERY_RATE,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start``, ``end`` and ``value_start``, as zero-based code point offsets.

    A span covers the whole match and is end-exclusive; the secret itself begins at ``value_start``. Spans are sorted by
    start, with ties in ``SIGNATURES`` order. Spans from different signatures may overlap. Tokens of 20 or more
    characters that mix character classes, pass the randomness tests and are not contained in another span are added as
    ``random_<encoding>``, with a per-text false discovery rate of at most ``rate``. ``estimate_secret_priors`` makes an
    extra pass over the texts unless its result is passed as ``shares``, which is required for streaming DataFrames.

    Null and empty texts get an empty array, and long texts are scanned in full. Duplicate rows are preserved, and an
    existing ``secrets`` column is replaced. Empty input returns no rows.
    """
    output_struct = named_struct(
        {field: f"s.{field}" for field in ("kind", "start", "end", "value_start")}
    )
    return restore_columns(
        _with_spans(docs, text_col, rate, shares),
        docs,
        {"secrets": f"transform(spans, s -> {output_struct})"},
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``placeholder``. Long texts are scanned in full.

    Texts without secrets (including null and empty texts) are unchanged, as are other columns, whatever their names.
    Duplicate rows are preserved. Empty input returns no rows.
    """
    value_spans = (
        "transform(spans, s -> named_struct('start', s.value_start, 'end', s.end))"
    )
    return restore_and_replace_spans(
        _with_spans(docs, text_col, rate, shares),
        docs,
        text_col,
        value_spans,
        placeholder,
    )


def is_signature_match(span: str) -> str:
    """Build a SQL predicate for whether a span was found by a signature rather than by the randomness tests."""
    return (
        f"{span}.kind IN ({literal_list(signature.kind for signature in SIGNATURES)})"
    )
