from dataclasses import replace

import pytest
from tidecast.models.settings import (
    FAMILY_OPTIONS,
    BaggingConfig,
    BoostingConfig,
    TuningConfig,
)
from tidecast.queries import defaults

RANDOM_SEARCH = TuningConfig(families=tuple(FAMILY_OPTIONS), trials=60, wave_size=None)
GUIDED_DEFAULTS = [
    defaults.ADAPTIVE_SEARCH,
    defaults.POOLED_TRAINING.tuning,
    defaults.SERIES_TRAINING.tuning,
]


def evaluate_convex_objective(trials):
    def compute_loss(config):
        return (
            abs(config.learning_rate - 0.07) * 10
            + abs(config.depth - 4) / 4
            + (config.family != "sampled")
        )

    return {trial_id: [compute_loss(config)] for trial_id, config in trials.items()}


@pytest.mark.parametrize(
    "settings",
    [
        {"family": "svr"},
        {"trees": 0},
        {"depth": 31},
        {"learning_rate": float("nan")},
        {"leaves": 8},
        {"family": "sampled", "bootstrap": "mvs"},
        {"family": "sampled", "bootstrap": "bayesian", "row_fraction": 0.5},
        {"family": "subspace", "feature_fraction": 0},
        {"family": "subspace", "leaves": 1},
    ],
)
def test_rejects_invalid_boosting_config(settings):
    with pytest.raises(ValueError):
        BoostingConfig(**settings)


def test_rejects_invalid_tuning_and_bagging_config_before_fitting():
    for build_config in (
        lambda: TuningConfig(("basic", "svr")),
        lambda: TuningConfig(trials=0),
        lambda: BaggingConfig(0),
        lambda: TuningConfig().held_out(4),
    ):
        with pytest.raises(ValueError):
            build_config()


def test_tree_depth_respects_leaf_limit():
    assert [
        BoostingConfig("subspace", depth=6, leaves=leaves).levels
        for leaves in (2, 31, 32, 150)
    ] == [1, 4, 5, 6]


@pytest.mark.parametrize(
    "params",
    [None, "", "[1]", "{", '{"trees": -1, "depth": "3", "learning_rate": true}'],
)
def test_invalid_logged_params_fall_back_to_defaults(params):
    assert BoostingConfig.from_logged(params) == BoostingConfig(
        trees=50, depth=3, learning_rate=0.1
    )


def test_logged_params_are_validated_independently():
    assert BoostingConfig.from_logged(
        '{"trees": 200, "depth": 0, "learning_rate": 0.2}'
    ) == BoostingConfig(trees=200, learning_rate=0.2)
