"""End-to-end tests for feature selection, training and their warehouse outputs."""

import json
from dataclasses import replace

import numpy as np
import pytest
from tests.support import (
    parse_date,
    collect_as_pandas,
    run_duckdb_statement,
    collect_sorted_rows,
)
from tidecast.operators.features import LABEL, TARGET, with_lag_names
from tidecast.plans import records
from tidecast.plans.notify import read_published_samples
from tidecast.queries import models, runs
from tidecast.queries.monthly import monthly_feature_table
from tidecast.sources.inputs import InputReader


def reference_stage_correlations(base_features, stage_one_features):
    """Yield each selection stage's absolute correlations with the label, computed in pandas."""
    base_features = base_features.sort_values(["series_id", "trade_date"])
    labelled_months = base_features.assign(
        **{LABEL: base_features.groupby("series_id")[TARGET].shift(-1)}
    ).dropna()
    lags = {
        f"{name}_lag_{n}": labelled_months.groupby("series_id")[name].shift(n)
        for name in stage_one_features
        for n in (6, 12)
    }
    for rows in (labelled_months, labelled_months.assign(**lags).dropna()):
        rows_in_range = rows[
            rows.trade_date.between(parse_date("2021-10-01"), parse_date("2025-01-31"))
        ].drop(columns="trade_date")
        yield rows_in_range.replace([np.inf, -np.inf], np.nan).corr()[LABEL].abs()


def assert_selection_matches_reference(selected, base_features):
    stage_one_features = selected.feature[selected.stage == 1].tolist()
    assert set(selected.feature[selected.stage == 2]) <= set(
        with_lag_names(stage_one_features)
    )
    assert (selected.abs_corr > 0.05).all() and (selected.importance >= 0.001).all()
    assert selected.groupby("stage").size().max() <= 20
    for stage, expected in enumerate(
        reference_stage_correlations(base_features, stage_one_features), start=1
    ):
        stage_rows = selected[selected.stage == stage]
        np.testing.assert_allclose(
            stage_rows.abs_corr, expected[stage_rows.feature], rtol=1e-7
        )


@pytest.fixture
def sets(spark, data_dir, warehouse):
    return records.load_current_feature_sets(InputReader(spark, data_dir), warehouse)


def test_selection_queries_match_reference_with_default_settings(spark, data_dir):
    base_features = run_duckdb_statement(data_dir, "monthly_base_features")
    assert_selection_matches_reference(
        collect_as_pandas(models.two_stage_selection(spark, data_dir)), base_features
    )
    for series_id, selected in collect_as_pandas(
        models.per_series_selection(spark, data_dir)
    ).groupby("series_id"):
        assert_selection_matches_reference(
            selected, base_features[base_features.series_id == series_id]
        )
