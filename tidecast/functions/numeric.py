"""Arithmetic expressions with well-defined handling of nulls, NaN, infinities and zeros."""

from __future__ import annotations

INFINITY = "double('inf')"

_DECIMAL_CHARS_PATTERN = r"\A[0123456789.eE +-]++\z"


def is_finite(value: str) -> str:
    """Check whether a value is finite; null if it is null.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return f"abs({value}) < {INFINITY}"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a finite double, or return null. A plain cast would also accept ``1f`` and ``0x1p3``.

    The regex only restricts the character set; the cast validates the syntax. ``nullif`` evaluates the cast once,
    whereas ``finite_or_null`` would repeat it.
    """
    parsed = f"try_cast(IF({text} RLIKE r'{_DECIMAL_CHARS_PATTERN}', {text}, NULL) AS double)"
    return f"nullif(nullif({parsed}, {INFINITY}), -{INFINITY})"


def stable_mean(value: str) -> str:
    """Compute an aggregate mean that is exact when all values are equal, so a constant series shows zero change."""
    return f"double(IF(min({value}) = max({value}), min({value}), avg({value})))"


def percent_change(value: str, previous: str) -> str:
    """Compute the percent change: signed infinity for a change from zero, and 0 in all other undefined cases."""
    return f"""CASE
        WHEN {previous} != 0 THEN coalesce(nanvl(100 * ({value} / {previous} - 1), 0D), 0D)
        WHEN {previous} = 0 AND {value} != 0 THEN signum({value}) * {INFINITY}
        ELSE 0D END"""


def round_to_significant_digits(value: str, digits: int) -> str:
    """Round a finite value to ``digits`` significant digits, scaling by non-negative powers of ten to stay exact."""
    scale = f"({digits - 1} - floor(log10(abs({value}))))"
    return f"""CASE
        WHEN abs({value}) < 1e-290 THEN {value}
        WHEN {scale} >= 0 THEN rint({value} * pow(10, {scale})) / pow(10, {scale})
        ELSE rint({value} / pow(10, -{scale})) * pow(10, -{scale}) END"""


def pearson(x: str, y: str) -> str:
    """Compute the aggregate Pearson correlation; null if either column is constant.

    Both columns must be null in the same rows.
    """
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({has_variance} AND {is_finite(correlation)}, greatest(-1D, least(1D, {correlation})), NULL)"


def format_two_decimals(value: str) -> str:
    """Format a value with exactly two decimals, rounding half away from zero after removing floating-point noise."""
    decimal_value = f"try_cast({value} AS decimal(38, 9))"
    return (
        f"coalesce(string(round({decimal_value}, 2)), format_string('%.2f', {value}))"
    )
