"""Approximate statistics with known error bounds, for pooled samples that are too large to sort.

Only fixed-size summaries are shuffled, never the raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidecast.functions.sql import literal, quoted, aggregate_by
from tidecast.operators import drift
from tidecast.session import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY, regardless of row order.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2 ** HLL_PRECISION_BITS and have a standard error of 0.8% above that.
HLL_PRECISION_BITS = 14
KS_NUM_QUANTILES = 400
HISTOGRAM_BIN_WIDTH = 0.002


def profile_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact counts, min and max, plus approximate distinct counts and quartiles, per key and column."""

    def build_profile_expr(column: str) -> str:
        value_expr = f"(double({quoted(column)}) + 0D)"
        return f"""struct(
            {literal(column)} AS feature,
            count({value_expr}) AS n_values,
            count(*) - count({value_expr}) AS n_missing,
            min({value_expr}) AS min_value,
            max({value_expr}) AS max_value,
            least(count({value_expr}), theta_sketch_estimate(theta_sketch_agg({value_expr}, {HLL_PRECISION_BITS}))) AS n_distinct,
            percentile_approx({value_expr}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS quartiles)"""

    profiles_df = aggregate_by(
        df, keys, {"profiles": f"array({', '.join(map(build_profile_expr, columns))})"}
    )
    return profiles_df.selectExpr(*map(quoted, keys), "inline(profiles)").selectExpr(
        "* EXCEPT (quartiles)",
        "get(quartiles, 0) AS p25",
        "get(quartiles, 1) AS p50",
        "get(quartiles, 2) AS p75",
    )


def _estimate_ks(summary_df: DataFrame) -> DataFrame:
    """Estimate the KS statistic by computing it exactly on evenly spaced quantiles of the two samples."""
    quantiles_df = summary_df.selectExpr(
        "feature", "is_current", "explode(quantiles) AS value"
    )
    cumulative_df = drift.compute_cumulative_counts(
        drift.count_values(quantiles_df, ["feature"]), ["feature"], bounded=True
    )
    return aggregate_by(
        cumulative_df, ["feature"], {"ks_statistic": drift.KS_STATISTIC}
    )


def _estimate_wasserstein(values_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Estimate the Wasserstein score by computing it exactly on histograms of the two samples.

    Quantiles would miss the extreme tails, which can dominate this distance. Bins are ``HISTOGRAM_BIN_WIDTH``
    baseline standard deviations wide at the baseline mean and widen in proportion to their distance from it, so the
    bin count is bounded for any input.
    """
    # Safe to broadcast: there is one row per feature column, so the size does not depend on the input row count.
    baseline_df = broadcast(
        summary_df.filter("NOT is_current").select("feature", "center", "scale")
    )
    bin_expr = f"floor(asinh((value - center) / scale) / {HISTOGRAM_BIN_WIDTH}) AS cell"
    binned_df = values_df.join(baseline_df, "feature").selectExpr("*", bin_expr)
    histogram_df = aggregate_by(
        binned_df,
        ["feature", "scale", "cell"],
        drift.COUNT_AGGREGATES | {"value": "min(value) / 2 + max(value) / 2"},
    )
    cumulative_df = drift.compute_cumulative_counts(
        histogram_df, ["feature"], bounded=True
    )
    score_expr = f"{drift.WASSERSTEIN_DISTANCE} / scale"
    return aggregate_by(
        cumulative_df,
        ["feature", "scale", *drift.SAMPLE_SIZE_COLUMNS],
        {"wasserstein_score": score_expr},
    )


def estimate_drift_distances(samples_df: DataFrame) -> DataFrame:
    """Estimate each feature's KS statistic to within 0.005 and its Wasserstein score to within 0.006 plus 0.2%."""
    values_df = samples_df.filter("value IS NOT NULL")
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / KS_NUM_QUANTILES}D" for i in range(KS_NUM_QUANTILES)
    )
    agg_exprs = {
        "center": "avg(value)",
        "scale": f"greatest(stddev_pop(value), {literal(drift.MIN_STDDEV)})",
        "quantiles": f"percentile_approx(value, array({probabilities_sql}), {QUANTILE_ACCURACY})",
    }
    summary_df = materialize(
        aggregate_by(values_df, ["feature", "is_current"], agg_exprs)
    )
    estimates_df = _estimate_wasserstein(values_df, summary_df).join(
        _estimate_ks(summary_df), "feature"
    )
    drifted_expr = (
        f"wasserstein_score >= {literal(drift.DISTANCE_THRESHOLD)} AS drifted"
    )
    return estimates_df.selectExpr(
        "feature",
        *drift.SAMPLE_SIZE_COLUMNS,
        "ks_statistic",
        "wasserstein_score",
        drifted_expr,
    )
