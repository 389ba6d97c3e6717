"""Synthetic monthly data with a known signal: the label is ``3 * x0 - 2 * x1`` plus a small noise term."""

import numpy as np

from tests.support import INF, parse_date, create_df
from tidecast.functions.periods import ONE_DAY, first_of_month

FEATURES = ("flat", "void", "x0", "x1", "x2", "x3")
SCHEMA = "series_id bigint, trade_date date, split_name string, y double, " + ", ".join(
    f"{name} double" for name in FEATURES
)
MONTHS = [
    first_of_month(parse_date("2021-01-01"), offset + 1) - ONE_DAY
    for offset in range(40)
]
TRAIN_MONTHS = 37


def create_synthetic_df(spark, n_series=12):
    """Create a dataset where ``flat`` is constant, ``void`` is never finite, and ``x2`` is occasionally infinite."""
    rng, rows = np.random.default_rng(0), []
    for series_id in range(n_series):
        for month_index, month in enumerate(MONTHS):
            x0, x1, x2, x3, noise = rng.random(5).tolist()
            split = "train" if month_index < TRAIN_MONTHS else "test"
            rows.append(
                (
                    series_id,
                    month,
                    split,
                    3 * x0 - 2 * x1 + noise / 10,
                    0.1,
                    -INF,
                    x0,
                    x1,
                    INF if x2 > 0.9 else x2,
                    x3,
                )
            )
    return create_df(spark, SCHEMA, rows)


def assert_beats_mean_baseline(predictions, splits=("train", "test")):
    train_mean = predictions.y_true[predictions.split_name == "train"].mean()
    assert np.isfinite(predictions.y_pred).all()
    for split in splits:
        split_pdf = predictions[predictions.split_name == split]
        assert ((split_pdf.y_true - split_pdf.y_pred) ** 2).mean() < (
            (split_pdf.y_true - train_mean) ** 2
        ).mean()
