"""Model families, hyperparameters and tuning budgets for a training run."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

SEED = 42
MAX_DEPTH = 30
MIN_LEAF_ROWS = 5
BOOTSTRAP_TYPES = ("bayesian", "bernoulli")
VALIDATION_METHODS = ("expanding", "contiguous")
NUM_CONTIGUOUS_FOLDS = 5

# Hyperparameters each family supports in addition to trees, depth and learning rate.
FAMILY_OPTIONS = {
    "basic": (),
    "sampled": ("bootstrap", "row_fraction"),
    "subspace": ("leaves", "feature_fraction", "row_fraction"),
}


def _check(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _validate_family(family: str) -> None:
    _check(
        family in FAMILY_OPTIONS,
        f"unknown model family {family!r}; choose from {', '.join(FAMILY_OPTIONS)}",
    )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for boosted regression trees with squared error loss.

    Options that the model family does not support are rejected.
    """

    family: str = "basic"
    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.1
    bootstrap: str | None = None
    row_fraction: float | None = None
    feature_fraction: float | None = None
    leaves: int | None = None

    def __post_init__(self):
        _validate_family(self.family)
        _check(
            type(self.trees) is int and self.trees >= 1,
            "trees must be a positive whole number",
        )
        _check(
            type(self.depth) is int and 1 <= self.depth <= MAX_DEPTH,
            f"depth must be from 1 to {MAX_DEPTH}",
        )
        _check(
            type(self.learning_rate) in (int, float), "learning_rate must be a number"
        )
        _check(0 < self.learning_rate <= 1, "learning_rate must be in (0, 1]")
        for option in ("bootstrap", "row_fraction", "feature_fraction", "leaves"):
            is_unset = getattr(self, option) is None
            _check(
                is_unset or option in FAMILY_OPTIONS[self.family],
                f"the {self.family} family has no {option}",
            )
        for fraction in (self.row_fraction, self.feature_fraction):
            _check(fraction is None or 0 < fraction <= 1, "fractions must be in (0, 1]")
        _check(
            self.leaves is None or self.leaves >= 2, "a tree needs at least two leaves"
        )
        if self.family == "sampled":
            _check(
                self.bootstrap in BOOTSTRAP_TYPES,
                f"bootstrap must be one of {', '.join(BOOTSTRAP_TYPES)}",
            )
            is_bernoulli = self.bootstrap == "bernoulli"
            _check(
                is_bernoulli == (self.row_fraction is not None),
                "row_fraction goes with the bernoulli bootstrap",
            )

    @property
    def levels(self) -> int:
        """The effective tree depth. Trees grow level-wise, so a leaf limit also caps the depth."""
        return (
            min(self.depth, self.leaves.bit_length() - 1) if self.leaves else self.depth
        )

    def to_json(self) -> str:
        return json.dumps(
            {name: value for name, value in asdict(self).items() if value is not None}
        )

    @classmethod
    def from_logged(cls, params: str | None) -> BoostingConfig:
        """Build a basic-family config from the trees, depth and learning rate in logged JSON.

        Missing or invalid values fall back to the defaults.
        """
        config = cls()
        for name in ("trees", "depth", "learning_rate"):
            try:
                config = replace(config, **{name: json.loads(params)[name]})
            except (KeyError, TypeError, ValueError):
                continue
        return config


# Config of the model whose feature importances drive feature selection.
FEATURE_SELECTION_CONFIG = BoostingConfig(trees=100, depth=5)


@dataclass(frozen=True)
class BaggingConfig:
    """Ensemble size and bootstrap sample fraction per member. A single-member ensemble trains on all rows."""

    members: int = 1
    fraction: float = 1.0

    def __post_init__(self):
        _check(self.members >= 1, "a bag needs at least one member")
        _check(0 < self.fraction <= 1, "the sample share of a bag must be in (0, 1]")


@dataclass(frozen=True)
class TuningConfig:
    """Budget and strategy for a hyperparameter search.

    The first ``random_trials`` are sampled at random. The rest run in waves (batches) that end at multiples of
    ``wave_size``, and each wave uses the scores of all earlier trials. Without a wave size, this is a pure random
    search. ``tree_counts`` overrides each family's default tree counts.
    """

    families: tuple[str, ...] = ("basic",)
    trials: int = 100
    wave_size: int | None = 50
    validation: str = "expanding"
    folds: int = 4
    tree_counts: tuple[int, ...] = ()
    seed: int = SEED
    random_trials: int = 10

    def __post_init__(self):
        _check(len(self.families) > 0, "name at least one model family")
        for family in self.families:
            _validate_family(family)
        _check(
            self.validation in VALIDATION_METHODS,
            f"validation must be one of {', '.join(VALIDATION_METHODS)}",
        )
        for name in ("trials", "wave_size", "folds", "random_trials"):
            _check(
                getattr(self, name) is None or getattr(self, name) >= 1,
                f"{name} must be at least 1",
            )

    def waves(self) -> list[range]:
        """Return the trial numbers in each wave. Start positions do not depend on the total number of trials."""
        starts = (
            {self.random_trials, *range(0, self.trials, self.wave_size)}
            if self.wave_size
            else {0}
        )
        bounds = sorted({min(start, self.trials) for start in starts} | {self.trials})
        return [range(start, end) for start, end in pairwise(bounds)]

    def held_out(self, num_periods: int) -> list[range]:
        """Return the indices of the consecutive validation periods for each fold.

        Expanding folds train on the preceding periods; contiguous folds train on all other periods.
        """
        min_periods = (
            self.folds + 1 if self.validation == "expanding" else NUM_CONTIGUOUS_FOLDS
        )
        _check(
            num_periods >= min_periods,
            f"{self.validation} folds need {min_periods} training months, but there are {num_periods}",
        )
        if self.validation == "expanding":
            return [
                range(period, period + 1)
                for period in range(num_periods - self.folds, num_periods)
            ]
        fold_size, remainder = divmod(num_periods, NUM_CONTIGUOUS_FOLDS)
        starts = [
            fold * fold_size + min(fold, remainder)
            for fold in range(NUM_CONTIGUOUS_FOLDS + 1)
        ]
        return [range(start, stop) for start, stop in zip(starts, starts[1:])]
