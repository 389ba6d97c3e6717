import json
from pathlib import Path

import numpy as np
import pytest

from tests.planted import (
    FEATURES,
    MONTHS,
    assert_beats_mean_baseline,
    create_synthetic_df,
)
from tests.support import collect_as_pandas, collect_sorted_rows
from tidecast.functions.sql import with_columns
from tidecast.models import pooled
from tidecast.models.pooled import (
    DesignMatrix,
    Forecaster,
    fit_bagged_models,
    average_importances,
)
from tidecast.models.settings import BaggingConfig, BoostingConfig

SMALL_MODEL = BoostingConfig(trees=3)
FAMILIES = [
    SMALL_MODEL,
    BoostingConfig("sampled", trees=3, bootstrap="bernoulli", row_fraction=0.8),
    BoostingConfig("sampled", trees=3, bootstrap="bayesian"),
    BoostingConfig(
        "subspace", trees=3, depth=9, leaves=12, row_fraction=0.8, feature_fraction=0.7
    ),
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_synthetic_df(spark)


def prepare(rows):
    return DesignMatrix.prepare(rows.where("split_name = 'train'"), FEATURES, "y")


@pytest.fixture(scope="module")
def design(rows):
    return prepare(rows)


@pytest.fixture(scope="module")
def bag(design):
    return fit_bagged_models(design, SMALL_MODEL, BaggingConfig(members=3))


def collect_predictions(forecaster, rows):
    predictions_df = forecaster.predict(
        rows, ["series_id", "trade_date", "split_name", "y"]
    ).withColumnRenamed("y", "y_true")
    return collect_as_pandas(predictions_df).sort_values(
        ["series_id", "trade_date"], ignore_index=True
    )


def test_model_families_beat_baseline_with_distinct_predictions(rows, design):
    ensembles = [fit_bagged_models(design, config) for config in FAMILIES]
    results = [
        collect_predictions(Forecaster.of(design, members), rows)
        for members in ensembles
    ]
    for result in results:
        assert_beats_mean_baseline(result)
    assert len({tuple(result.y_pred) for result in results}) == len(FAMILIES)
    assert all((tree.numNodes + 1) // 2 <= 12 for tree in ensembles[-1][0].model.trees)


def test_fit_is_independent_of_row_order_partitioning_and_test_rows(rows, monkeypatch):
    monkeypatch.setattr(pooled, "_LARGE_PARTITION_CELLS", 700)
    perturbed_df = with_columns(
        rows, {name: f"IF(split_name = 'test', 99, {name})" for name in ("y", "x0")}
    ).repartition(7)
    designs = [prepare(rows), prepare(perturbed_df)]
    original_preds, perturbed_preds = (
        collect_predictions(
            Forecaster.of(matrix, fit_bagged_models(matrix, FAMILIES[-1])), rows
        )
        for matrix in designs
    )
    assert designs[0].vectors.rdd.getNumPartitions() == 4
    np.testing.assert_allclose(
        original_preds.y_pred, perturbed_preds.y_pred, rtol=1e-12
    )


def test_bagged_prediction_is_mean_of_distinct_members(rows, design, bag):
    result = collect_predictions(Forecaster.of(design, bag), rows)
    member_preds = np.stack(result.member_preds)
    np.testing.assert_allclose(result.y_pred, member_preds.mean(axis=1))
    assert len({tuple(member) for member in member_preds.T}) == 3
    (single_member,), unsampled_model = fit_bagged_models(
        design, SMALL_MODEL
    ), pooled.Booster.fit(design.vectors, SMALL_MODEL)
    assert (
        single_member.importances().tolist() == unsampled_model.importances().tolist()
    )


def test_importances_identify_informative_features(design, bag):
    importances = dict(collect_sorted_rows(average_importances(design, bag)))
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["x0"] > importances["x1"] > 0.2
    assert importances["flat"] == importances["void"] == 0


@pytest.mark.parametrize(
    "kept", ["true", "series_id = 0 AND trade_date < DATE'2021-02-01'"]
)
def test_constant_label_yields_constant_predictions_and_zero_importances(rows, kept):
    constant_label_df = with_columns(rows.where(kept), {"y": "0.3D"})
    design = prepare(constant_label_df)
    members = fit_bagged_models(
        design, SMALL_MODEL, BaggingConfig(members=2, fraction=0.1)
    )
    assert set(
        collect_sorted_rows(average_importances(design, members), "importance")
    ) == {(0,)}
    np.testing.assert_allclose(
        collect_predictions(Forecaster.of(design, members), constant_label_df).y_pred,
        0.3,
    )


def test_training_requires_labelled_rows(rows):
    with pytest.raises(ValueError, match="no labelled rows"):
        prepare(with_columns(rows, {"y": "double('inf')"}))


def test_loaded_model_reproduces_predictions_and_validates_input_schema(
    spark, rows, design, bag, tmp_path
):
    model_dir = str(tmp_path / "model")
    fitted = Forecaster.of(design, bag)
    with pytest.raises(FileNotFoundError, match="no trained model"):
        Forecaster.load(spark, model_dir)
    fitted.save(model_dir, rows)
    loaded = Forecaster.load(spark, model_dir)

    reordered_df = (
        rows.select(*reversed(rows.columns))
        .selectExpr("*", "1 AS scaled_0")
        .where("series_id = 0")
    )
    assert (
        collect_predictions(loaded, reordered_df).y_pred.tolist()
        == collect_predictions(fitted, rows).y_pred[: len(MONTHS)].tolist()
    )
    assert (
        tuple(json.loads(Path(model_dir, "signature.json").read_text())["example"])
        == FEATURES
    )
    with pytest.raises(ValueError, match="x1"):
        loaded.predict(rows.drop("x1"))
    with pytest.raises(TypeError, match="x1 is string, not double"):
        loaded.predict(with_columns(rows, {"x1": "string(x1)"}))


def test_bootstrap_sample_depends_on_keys_not_partitioning(design):
    partitioned_dfs = (design.vectors, design.vectors.repartition(3))
    sample, repartitioned_sample = (
        collect_sorted_rows(pooled.bootstrap_sample(vectors_df, 1.0, 42, 0), "lot")
        for vectors_df in partitioned_dfs
    )
    assert sample == repartitioned_sample and len(sample) == pytest.approx(
        design.n_rows, rel=0.15
    )
    assert len(set(sample)) == pytest.approx(0.632 * design.n_rows, rel=0.15)
