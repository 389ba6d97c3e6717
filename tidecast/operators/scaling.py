"""Standard scaling for long-format ``(feature, value)`` tables, fitted per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidecast.functions.numeric import finite_or_null, is_finite, stable_mean
from tidecast.functions.sql import aggregate_by


def fit_scaler(
    values_df: DataFrame,
    keys: Sequence[str] = (),
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the mean and population standard deviation of each feature's finite values, scaling constants by 1."""
    stddev_expr = (
        "IF(min(value) < max(value) AND stddev_pop(value) > 0, stddev_pop(value), 1D)"
    )
    finite_df = values_df.filter(is_finite("value"))
    agg_exprs = {
        "mean": stable_mean("value"),
        "deviation": stddev_expr,
        **(counts or {}),
    }
    return aggregate_by(finite_df, [*keys, "feature"], agg_exprs)


def apply_scaler(
    values_df: DataFrame, scaler_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``scaled_value``, which is null for non-finite values and for features the scaler was not fitted on."""
    joined_df = values_df.join(
        scaler_df.select(*keys, "feature", "mean", "deviation"),
        [*keys, "feature"],
        "left",
    )
    return joined_df.selectExpr(
        *values_df.columns,
        f"({finite_or_null('value')} - mean) / deviation AS scaled_value",
    )
