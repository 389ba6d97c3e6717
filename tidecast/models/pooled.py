"""Train a single model for all series with distributed gradient boosting.

Models with fixed hyperparameters are fitted by MLlib. Hyperparameter searches, and the bagged ensembles they tune, use
``LockstepBoosting``. Either way the data stays on the executors, and the result is an MLlib pipeline.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, count

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidecast.functions.numeric import finite_or_null, is_finite
from tidecast.functions.sql import (
    column_list,
    literal,
    literal_list,
    create_local_df,
    quoted,
    require_columns,
)
from tidecast.models.ensemble import TreeEnsemble, PackedTrees
from tidecast.models.lockstep import LockstepBoosting, uniform
from tidecast.models.settings import MIN_LEAF_ROWS, SEED, BaggingConfig, BoostingConfig
from tidecast.operators.importance import IMPORTANCE_DECIMALS
from tidecast.operators.scaling import fit_scaler
from tidecast.operators.timeseries import to_long
from tidecast.schemas import DATE_COL, DAY_KEY, to_ddl
from tidecast.session import run_concurrently, materialize
from tidecast.sources.filesystem import Folder

MAX_CONCURRENT_FITS = 10
# Tuned ensembles with more nodes than this are packed, because MLlib needs kilobytes per node in a single process to
# load, score and save a model.
MAX_MLLIB_NODES = 5_000

_VECTOR_COL = "scaled_features"
_SMALL_PARTITION_CELLS = 100_000
_LARGE_PARTITION_CELLS = 16_000_000
# The probability of drawing more copies is below double precision.
_MAX_ROW_COPIES = 20


def _choose_num_partitions(cells: int) -> int:
    """Target about 128 MB per partition. Small inputs get few partitions, as every tree level runs a Spark job."""
    return max(
        math.isqrt(cells // _SMALL_PARTITION_CELLS),
        math.ceil(cells / _LARGE_PARTITION_CELLS),
        1,
    )


def _build_scaling_stages(
    scaler: dict[str, tuple[float, float]], features: Sequence[str]
) -> list:
    """Build stages that standardise raw features into a vector, imputing non-finite values with the training mean."""

    def build_scaling_expr(name: str) -> str:
        if name not in scaler:
            return "0D"
        # Round, because the last digits of a distributed mean depend on task completion order.
        mean, stddev = (literal(float(f"{value:.12g}")) for value in scaler[name])
        standardised = f"({quoted(name)} - {mean}) / {stddev}"
        return f"coalesce({finite_or_null(standardised)}, 0D)"

    columns = ", ".join(
        f"{build_scaling_expr(name)} AS scaled_{i}" for i, name in enumerate(features)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"scaled_{i}" for i in range(len(features))],
            outputCol=_VECTOR_COL,
        ),
    ]


@dataclass(frozen=True)
class DesignMatrix:
    """Labelled training vectors, with the fitted stages that convert raw rows to feature vectors.

    ``inputs`` maps feature names to types. ``digest`` is a checksum of every key, label and raw value.
    """

    inputs: Mapping[str, str]
    stages: list
    vectors: DataFrame
    n_rows: int
    label_mean: float
    digest: int

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.inputs)

    @classmethod
    def prepare(
        cls, df: DataFrame, features: Sequence[str], label: str
    ) -> DesignMatrix:
        """Build a design matrix from the rows with a finite label. ``df`` is read twice, so materialize it first.

        Each vector gets a ``lot``, a hash of its key that determines its random weights and bootstrap counts. MLlib
        samples by row position, so the vectors are also partitioned and sorted by key, which makes the result
        independent of the input's order and partitioning.
        """
        labelled_df = df.filter(is_finite(quoted(label)))
        agg_exprs = {
            "n_values": "count(*)",
            "digest": f"bit_xor(xxhash64({column_list(DAY_KEY)}, feature, value))",
        }
        scaler = fit_scaler(
            to_long(labelled_df, DAY_KEY, [*features, label]), counts=agg_exprs
        )
        statistics = {row.feature: row for row in scaler.collect()}
        if label not in statistics:
            raise ValueError("there are no labelled rows to train on")

        n_rows = statistics[label].n_values
        label_mean = statistics[label].mean
        stages = _build_scaling_stages(
            {name: (row.mean, row.deviation) for name, row in statistics.items()},
            features,
        )
        vectors = (
            PipelineModel(stages)
            .transform(labelled_df)
            .repartition(_choose_num_partitions(n_rows * len(features)), *DAY_KEY)
            .sortWithinPartitions(*DAY_KEY)
            .selectExpr(
                DATE_COL,
                f"xxhash64({column_list(DAY_KEY)}) AS lot",
                f"double({quoted(label)}) AS label",
                _VECTOR_COL,
            )
        )
        dtypes = dict(df.dtypes)
        digest = sum(row.digest for row in statistics.values())
        return cls(
            {name: dtypes[name] for name in features},
            stages,
            materialize(vectors),
            n_rows,
            label_mean,
            digest,
        )


@dataclass(frozen=True)
class Booster:
    """A fitted tree model and a callable that computes its feature importances."""

    model: GBTRegressionModel | PackedTrees
    importances: Callable[[], np.ndarray]

    @classmethod
    def fit(
        cls, vectors: DataFrame, boosting: BoostingConfig, seed: int = SEED
    ) -> Booster:
        estimator = GBTRegressor(
            featuresCol=_VECTOR_COL,
            maxIter=boosting.trees,
            maxDepth=boosting.levels,
            # MLlib fits the gradient of the squared error, which is twice the residual.
            stepSize=boosting.learning_rate / 2,
            subsamplingRate=boosting.row_fraction or 1.0,
            featureSubsetStrategy=str(float(boosting.feature_fraction or 1)),
            minInstancesPerNode=MIN_LEAF_ROWS,
            seed=seed,
        )
        if boosting.bootstrap == "bayesian":
            vectors = vectors.selectExpr("*", f"-ln({uniform(seed)}) AS weight")
            estimator.setWeightCol("weight")
        model = estimator.fit(vectors)
        return cls(model, partial(_compute_feature_importances, model, vectors))


def _compute_feature_importances(
    model: GBTRegressionModel, vectors: DataFrame
) -> np.ndarray:
    """Return each feature's share of the reduction in training error, or all zeros if there are no splits.

    MLlib's built-in importances sum raw split gains, which overweights later trees: they fit doubled residuals and
    are then shrunk. Here each tree is weighted by its actual error reduction.
    """
    label_variance = vectors.selectExpr("var_pop(label)").first()[0]
    errors = np.minimum.accumulate(
        [label_variance, *model.evaluateEachIteration(vectors, "squared")]
    )
    error_reductions = errors[:-1] - errors[1:]
    totals = error_reductions @ np.array(
        [tree.featureImportances.toArray() for tree in model.trees]
    )
    return totals / totals.sum() if totals.any() else totals


def _poisson_copies_sql(fraction: float, *salts: int) -> str:
    """Return SQL for an array of Poisson-distributed length, with one element per bootstrap copy of the row."""
    pmf = (
        math.exp(-fraction) * fraction**k / math.factorial(k)
        for k in range(_MAX_ROW_COPIES)
    )
    return f"filter(array({literal_list(accumulate(pmf))}), step -> step < {uniform(*salts)})"


def bootstrap_sample(
    vectors: DataFrame, fraction: float, seed: int, member_idx: int
) -> DataFrame:
    """Sample the vectors with replacement, retrying if the sample is empty."""
    for attempt in count():
        sample_df = vectors.selectExpr(
            "*",
            f"explode({_poisson_copies_sql(fraction, seed, member_idx, attempt)}) AS copy",
        ).drop("copy")
        if not sample_df.isEmpty():
            return sample_df


def fit_bagged_models(
    design: DesignMatrix,
    boosting: BoostingConfig,
    bagging: BaggingConfig = BaggingConfig(),
    seed: int = SEED,
) -> list[Booster]:
    """Fit the members of a bagged ensemble concurrently, each on its own bootstrap sample."""
    if bagging.members == 1:
        return [Booster.fit(design.vectors, boosting, seed)]

    def fit_member(member_idx: int, member_seed: int) -> Booster:
        return Booster.fit(
            bootstrap_sample(design.vectors, bagging.fraction, seed, member_idx),
            boosting,
            member_seed,
        )

    # MLlib adds the tree and partition indices to the seed, so consecutive seeds would share random streams.
    seeds = (
        np.random.default_rng(seed).integers(2**31 - 1, size=bagging.members).tolist()
    )
    fit_tasks = [
        partial(fit_member, *idx_and_seed) for idx_and_seed in enumerate(seeds)
    ]
    return run_concurrently(design.vectors.sparkSession, fit_tasks, MAX_CONCURRENT_FITS)


def build_lockstep_estimator(
    seed: int = SEED, keep_trees: bool = True
) -> LockstepBoosting:
    """Build the estimator used for hyperparameter search, configured for the vectors of a ``DesignMatrix``."""
    return LockstepBoosting(featuresCol=_VECTOR_COL, seed=seed, keepTrees=keep_trees)


def fit_tuned_bagged_models(
    design: DesignMatrix,
    boosting: BoostingConfig,
    bagging: BaggingConfig,
    seed: int = SEED,
) -> list[Booster]:
    """Like ``fit_bagged_models``, but use the estimator that scored the trials and fit all members in shared passes."""
    spark = design.vectors.sparkSession
    estimator = build_lockstep_estimator(seed)
    weight_exprs = [
        f"size({_poisson_copies_sql(bagging.fraction, seed, member_idx)})"
        for member_idx in range(bagging.members)
    ]
    param_maps = [
        {
            estimator.boosting: boosting,
            estimator.weight: expr if bagging.members > 1 else "1",
        }
        for expr in weight_exprs
    ]

    def to_booster(ensemble: TreeEnsemble) -> Booster:
        return Booster(ensemble.to_mllib(spark), ensemble.importances)

    remaining = (
        ensemble for _, ensemble in estimator.fitMultiple(design.vectors, param_maps)
    )
    fitted = []
    for ensemble in remaining:
        fitted.append(ensemble)
        if sum(len(member.nodes) for member in fitted) > MAX_MLLIB_NODES:
            # Pack the remaining members as they complete, so they are never all held in memory unpacked.
            return [
                Booster(member.packed(), member.importances().copy)
                for member in chain(fitted, remaining)
            ]
    return run_concurrently(
        spark,
        [partial(to_booster, ensemble) for ensemble in fitted],
        MAX_CONCURRENT_FITS,
    )


def average_importances(design: DesignMatrix, members: Sequence[Booster]) -> DataFrame:
    """Return each ``feature`` with its ``importance``, averaged over the ensemble members."""
    spark = design.vectors.sparkSession
    mean_importances = np.mean(
        run_concurrently(spark, [member.importances for member in members]), axis=0
    )
    rows = zip(design.features, mean_importances.round(IMPORTANCE_DECIMALS).tolist())
    return create_local_df(spark, {"feature": "string", "importance": "double"}, rows)


@dataclass(frozen=True)
class Forecaster:
    """Imputation, scaling and trees combined in one standard ``PipelineModel`` that scores raw feature rows."""

    inputs: Mapping[str, str]
    pipeline: PipelineModel

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.inputs)

    @classmethod
    def of(cls, design: DesignMatrix, members: Sequence[Booster]) -> Forecaster:
        pred_cols = [f"member_{i}" for i in range(len(members))]
        models = [
            member.model.setPredictionCol(pred_col)
            for member, pred_col in zip(members, pred_cols)
        ]
        outputs = f"({' + '.join(pred_cols)}) / {len(pred_cols)} AS y_pred, array({', '.join(pred_cols)}) AS member_preds"
        averaging_stage = SQLTransformer(statement=f"SELECT *, {outputs} FROM __THIS__")
        return cls(
            design.inputs, PipelineModel([*design.stages, *models, averaging_stage])
        )

    def predict(self, df: DataFrame, keep: Sequence[str] = DAY_KEY) -> DataFrame:
        """Return the ``keep`` columns, the per-member predictions ``member_preds`` and their mean ``y_pred``.

        Raises an error naming any feature that is missing or whose type differs from the training schema.
        """
        require_columns(df, self.features, "the input of the model")
        dtypes = dict(df.dtypes)
        mismatches = [
            f"{name} is {dtypes[name]}, not {expected}"
            for name, expected in self.inputs.items()
            if dtypes[name] != expected
        ]
        if mismatches:
            raise TypeError(
                f"the input does not fit the model: {'; '.join(mismatches)}"
            )
        input_df = df.selectExpr(*map(quoted, dict.fromkeys([*keep, *self.features])))
        return self.pipeline.transform(input_df).selectExpr(
            *map(quoted, keep), "y_pred", "member_preds"
        )

    def save(self, folder: str, df: DataFrame) -> None:
        """Save the model to a new folder, with its input and output schemas and an example row from ``df``."""
        input_df = df.selectExpr(*map(quoted, self.features))
        self.pipeline.save(f"{folder}/stages")
        signature = {
            "input_schema": StructType.fromDDL(to_ddl(self.inputs)).jsonValue(),
            "output_schema": self.predict(input_df, keep=()).schema.jsonValue(),
            "example": input_df.first().asDict(),
        }
        Folder(df.sparkSession, folder).publish_text(
            "signature.json", json.dumps(signature, indent=2)
        )

    @staticmethod
    def saved_inputs(spark: SparkSession, folder: str) -> dict[str, str]:
        """Read the names and types of a saved model's features without loading its trees."""
        model_dir = Folder(spark, folder)
        if not model_dir.has("signature.json"):
            raise FileNotFoundError(f"there is no trained model in {folder}")
        schema = StructType.fromJson(
            json.loads(model_dir.read_text("signature.json"))["input_schema"]
        )
        return {field.name: field.dataType.simpleString() for field in schema}

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        return cls(
            cls.saved_inputs(spark, folder),
            PipelineModel.read().session(spark).load(f"{folder}/stages"),
        )
