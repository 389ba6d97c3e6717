"""Metrics derived from prices and sentiment."""

from __future__ import annotations

from tidecast.functions.sql import literal

# Bands of the 0-100 Fear and Greed Index, as (inclusive lower bound, label) pairs.
SENTIMENT_BANDS = ((75, "Extreme Greed"), (55, "Greed"), (45, "Neutral"), (25, "Fear"))
LOWEST_SENTIMENT = "Extreme Fear"


def classify_sentiment(
    value: str = "fear_greed_value", missing_label: str | None = LOWEST_SENTIMENT
) -> str:
    """Map a sentiment value to its band label, or to ``missing_label`` if it is null or NaN."""
    band_cases = " ".join(
        f"WHEN {value} >= {threshold} THEN {literal(label)}"
        for threshold, label in SENTIMENT_BANDS
    )
    missing_case = (
        f"WHEN {value} IS NULL OR isnan({value}) THEN {literal(missing_label)}"
    )
    return f"CASE {missing_case} {band_cases} ELSE {literal(LOWEST_SENTIMENT)} END"


def premium_rate(futures: str = "futures_close", spot: str = "spot_close") -> str:
    """Compute the futures premium over spot in percent; null if either price is null or spot is zero."""
    return f"try_divide(100 * ({futures} - {spot}), {spot})"


def high_low_range(market: str) -> str:
    return f"{market}_high - {market}_low"
