"""Fit many boosted models in shared passes over a distributed dataset.

MLlib runs one job per level, tree and model: about 300,000 jobs for a search of 100 trials on four folds. Here all
models share their passes, and tree growth is pipelined. A pass adds one level to every unfinished tree, which completes
each model's oldest tree, so hundreds of models need only ``trees + depth`` passes.

Every split and leaf is computed from aggregates over all rows. Upper splits are chosen on residuals that are stale by a
few trees, but leaves always fit the current residuals. As in extremely randomised trees (Geurts et al. 2006), each
level evaluates a few random thresholds per feature. A model does not depend on which others are fitted with it.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.sql import DataFrame

from tidecast.functions.sql import literal, quoted
from tidecast.models.ensemble import LEAF, NODE_DTYPE, TreeEnsemble
from tidecast.models.passes import ROW_WEIGHT, Passes
from tidecast.models.settings import MIN_LEAF_ROWS, SEED, BoostingConfig

NUM_THRESHOLDS = 127
NUM_CANDIDATE_SPLITS = 96
LEAF_PENALTY = 1
# Limits the aggregates of one pass to about 100 MB. Models that exceed the limit are fitted in later batches.
MAX_NODES = 60_000

_NO_SPLIT = 255
_STEPS_PER_STDDEV = 128
_SMALL_PARTITION_ROWS = 400
_LARGE_PARTITION_CELLS = 32_000_000


def uniform(*salts: int) -> str:
    """Return SQL for a uniform value between 0 and 1 that depends only on the row hash ``lot`` and the salts."""
    return f"(shiftrightunsigned(xxhash64(lot, {', '.join(map(str, salts))}), 12) + 0.5D) / pow(2, 52)"


class _TreeGrower:
    """Tracks the unfinished trees of all models and builds each pass's step from the previous pass's aggregates.

    Per-tree arrays are prefixed with ``_tree``. Arrays of frontier nodes are prefixed with ``_node`` and are ordered
    by tree.
    """

    def __init__(
        self,
        configs: Sequence[BoostingConfig],
        cuts: np.ndarray,
        seed: int,
        keep_trees: bool,
    ):
        self._cuts = cuts
        self._seed = seed
        self._keeps_trees = keep_trees
        self.passes = 0
        self.trees, self.levels = np.array(
            [(config.trees, config.levels) for config in configs]
        ).T
        hyperparams = [
            (
                config.learning_rate,
                config.row_fraction or 1,
                config.feature_fraction or 1,
            )
            for config in configs
        ]
        self._rates, self._row_shares, self._feature_shares = np.array(
            hyperparams, float
        ).T
        rngs = [
            np.random.default_rng([seed, 0, tree_idx])
            for tree_idx in range(self.trees.max())
        ]
        self._salts = np.array([rng.integers(2**64, dtype=np.uint64) for rng in rngs])
        self._feature_ranks = np.array(
            [rng.permutation(len(cuts)) for rng in rngs]
        ) / len(cuts)
        self._tree_model = self._tree_number = self._node_tree = self._node_id = (
            np.zeros(0, int)
        )
        self._node_open = np.zeros(0, bool)
        self.nodes = [[np.zeros(0, NODE_DTYPE)] for _ in configs]

    def first_step(self) -> SimpleNamespace:
        empty = np.zeros(0, np.int32)
        routing = dict.fromkeys(
            ("features", "cuts", "children", "leaves", "completed_models"), empty
        )
        return self._planted(routing | {"completed": empty > 0})

    def next_step(self, step: SimpleNamespace, splits: np.ndarray) -> SimpleNamespace:
        """Split each open node whose best split has positive gain. ``splits`` holds the best split per slot."""
        node_tree = self._node_tree
        best = np.zeros(len(step.slots), splits.dtype)
        best[step.slots >= 0] = splits
        is_split = self._node_open & (best["gain"] > 0)
        choice = np.where(is_split, best["choice"], -1)
        features = step.tried_features[choice]
        cuts = step.tried_cuts[choice]
        thresholds = self._cuts[features[is_split], cuts[is_split]]
        self._keep(
            node_tree[is_split],
            self._node_id[is_split],
            features[is_split],
            thresholds,
            best["gain"][is_split],
        )

        parent = np.repeat(np.arange(len(node_tree)), 1 + is_split)
        is_right = np.diff(parent, prepend=-1) == 0
        ids = np.where(
            is_split[parent],
            2 * self._node_id[parent] + is_right,
            self._node_id[parent],
        )

        def get_child_sums(sums: np.ndarray) -> np.ndarray:
            left, total = sums[parent].astype(float).T
            return np.where(
                is_right, total - left, np.where(is_split[parent], left, total)
            )

        weight_sums = get_child_sums(best["weights"])
        residual_sums = get_child_sums(best["pulls"])
        completed = self._at_last_level()
        values = (
            self._rates[self._tree_model[node_tree[parent]]]
            * residual_sums
            / (weight_sums + LEAF_PENALTY * ROW_WEIGHT)
        )
        is_leaf = completed[node_tree[parent]]
        self._keep(node_tree[parent][is_leaf], ids[is_leaf], LEAF, values[is_leaf], 0)
        routing = {
            "features": features,
            "cuts": cuts,
            "children": (np.where(is_leaf, is_leaf.cumsum(), (~is_leaf).cumsum()) - 1)[
                ~is_right
            ].astype(np.int32),
            "leaves": values[is_leaf],
            "completed": completed,
            "completed_models": self._tree_model[completed],
        }
        self._node_tree, self._node_id = ((~completed).cumsum() - 1)[
            node_tree[parent][~is_leaf]
        ], ids[~is_leaf]
        self._node_open = (
            is_split[parent] & (weight_sums >= 2 * MIN_LEAF_ROWS * ROW_WEIGHT)
        )[~is_leaf]
        self._tree_model, self._tree_number = (
            self._tree_model[~completed],
            self._tree_number[~completed],
        )
        self.passes += 1
        return self._planted(routing)

    def _at_last_level(self) -> np.ndarray:
        return self._tree_number + self.levels[self._tree_model] - 1 == self.passes

    def _planted(self, routing: dict) -> SimpleNamespace:
        """Start a tree in every model that needs one, and build a step that aggregates the open and last-level nodes."""
        active_models = np.flatnonzero(self.trees > self.passes)
        roots = np.arange(len(active_models), dtype=np.int32) + len(self._node_tree)
        self._node_tree = np.append(
            self._node_tree, np.arange(len(active_models)) + len(self._tree_model)
        )
        self._node_id = np.append(self._node_id, np.ones_like(active_models))
        self._node_open = np.append(self._node_open, np.ones(len(active_models), bool))
        self._tree_model = np.append(self._tree_model, active_models)
        self._tree_number = np.append(
            self._tree_number, np.full_like(active_models, self.passes)
        )

        needs_stats = self._node_open | self._at_last_level()[self._node_tree]
        n_features = len(self._cuts)
        rng = np.random.default_rng([self._seed, 1, self.passes])
        cuts_per_feature = max(NUM_CANDIDATE_SPLITS // n_features, 1)
        candidate_cuts = (
            (np.arange(cuts_per_feature) + rng.random((n_features, cuts_per_feature)))
            / cuts_per_feature
            * self._cuts.shape[1]
        )
        features = np.append(np.arange(n_features).repeat(cuts_per_feature), 0).astype(
            np.int32
        )
        ranks = self._feature_ranks[self._tree_number][:, features]
        # Steps are retained until the next checkpoint, so downcast their indices to the smallest possible dtype.
        max_values = {
            "features": n_features,
            "children": max(len(self._node_tree), len(routing["leaves"])),
        }
        return SimpleNamespace(
            **routing
            | {
                name: routing[name].astype(np.min_scalar_type(max_value))
                for name, max_value in max_values.items()
            },
            roots=roots,
            models=self._tree_model,
            row_shares=self._row_shares[self._tree_model],
            salts=self._salts[self._tree_number],
            slots=np.where(needs_stats, needs_stats.cumsum() - 1, -1).astype(np.int32),
            first_slots=self._node_tree[needs_stats]
            .searchsorted(np.arange(len(self._tree_model) + 1))
            .astype(np.int32),
            tried_features=features,
            tried_cuts=np.append(candidate_cuts, _NO_SPLIT).astype(np.uint8),
            allowed=ranks < self._feature_shares[self._tree_model, None],
            penalty=LEAF_PENALTY * ROW_WEIGHT,
            least_weight=MIN_LEAF_ROWS * ROW_WEIGHT,
        )

    def _keep(self, trees: np.ndarray, *fields) -> None:
        """Append finalised nodes to their models' node lists."""
        if not self._keeps_trees:
            return
        nodes = np.zeros(len(trees), NODE_DTYPE)
        order = np.argsort(self._tree_model[trees], kind="stable")
        for name, values in zip(
            NODE_DTYPE.names, (self._tree_number[trees], *fields), strict=True
        ):
            nodes[name] = values
        models, starts = np.unique(self._tree_model[trees[order]], return_index=True)
        for model_idx, model_nodes in zip(models, np.split(nodes[order], starts[1:])):
            self.nodes[model_idx].append(model_nodes)


class LockstepBoosting(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """Boosted regression trees whose ``fitMultiple`` fits all its models at once.

    The input needs finite features and labels, and a ``lot`` column: a hash of the row key that determines all row
    sampling. Split thresholds are the feature values of the rows with the lowest hashes. A param map may set
    ``boosting``, ``weight`` and ``heldOut``.
    """

    boosting = Param(
        Params._dummy(), "boosting", "the family and its parameters, as a Boosting"
    )
    weight = Param(Params._dummy(), "weight", "SQL for how often the model sees a row")
    heldOut = Param(
        Params._dummy(),
        "heldOut",
        "SQL for whether a row counts in the model's held-out error",
    )
    keepTrees = Param(
        Params._dummy(), "keepTrees", "false if only the held-out errors are wanted"
    )

    def __init__(
        self,
        featuresCol: str,
        labelCol: str = "label",
        seed: int = SEED,
        keepTrees: bool = True,
    ):
        super().__init__()
        self._setDefault(boosting=BoostingConfig(), weight="1", heldOut="false")
        self._set(
            featuresCol=featuresCol, labelCol=labelCol, seed=seed, keepTrees=keepTrees
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, TreeEnsemble]]:
        """Return a thread-safe iterator that yields ``(param map index, model)`` as soon as each model is complete."""
        models = self._fit_together(
            dataset, [self.extractParamMap(params) for params in paramMaps]
        )
        lock = threading.Lock()

        def get_next_model() -> tuple[int, TreeEnsemble] | None:
            with lock:
                return next(models, None)

        return iter(get_next_model, None)

    def _fit(self, dataset: DataFrame) -> TreeEnsemble:
        [(_, model)] = self.fitMultiple(dataset, [{}])
        return model

    def _fit_together(
        self, dataset: DataFrame, param_maps: Sequence[dict]
    ) -> Iterator[tuple[int, TreeEnsemble]]:
        if not param_maps:
            return
        configs = [params[self.boosting] for params in param_maps]
        label = quoted(self.getLabelCol())
        seed = self.getSeed()
        bootstrap_weights = {"bayesian": f"-ln({uniform(seed)})"}
        sample_specs = [
            (
                f"double({params[self.weight]}) * {bootstrap_weights.get(config.bootstrap, 1)}",
                params[self.heldOut],
            )
            for params, config in zip(param_maps, configs)
        ]
        distinct_specs = list(dict.fromkeys(sample_specs))
        spec_indices = np.array([distinct_specs.index(spec) for spec in sample_specs])
        df = dataset.withColumn("values", vector_to_array(self.getFeaturesCol()))

        means = ", ".join(
            f"coalesce(try_divide(sum({w} * {label}), sum({w})), avg({label}))"
            for w, _ in distinct_specs
        )
        held_out_counts = ", ".join(
            f"count_if({held_out})" for _, held_out in distinct_specs
        )
        summary_df = df.selectExpr(
            "count(*)",
            f"stddev_pop({label})",
            f"array({means})",
            f"array({held_out_counts})",
        )
        n_rows, stddev, means, held_out_counts = summary_df.first()
        if not n_rows:
            raise ValueError("there are no rows to train on")
        # Scaling labels by a power of two is lossless. Rounding removes the dependence on task completion order.
        label_scale = 2.0 ** round(math.log2(stddev or 1)) / _STEPS_PER_STDDEV
        intercepts = np.round(np.array(means)[spec_indices] / label_scale, 6)
        threshold_sample = (
            df.orderBy("lot", "values").select("values").take(NUM_THRESHOLDS)
        )
        cuts = np.sort([values for (values,) in threshold_sample], axis=0).T

        weights_sql, held_out_sql = (
            f"array({', '.join(exprs)})" for exprs in zip(*distinct_specs)
        )
        train_df = df.selectExpr(
            "values",
            f"{label} / {literal(label_scale)}",
            "lot",
            weights_sql,
            held_out_sql,
        )
        for batch in _batch_models(configs, n_rows):
            grower = _TreeGrower(
                [configs[model_idx] for model_idx in batch],
                cuts,
                seed,
                self.getOrDefault(self.keepTrees),
            )
            partitioned_df = train_df.repartition(
                _choose_num_partitions(dataset, n_rows, int(grower.levels.sum())), "lot"
            )
            with Passes(
                partitioned_df.sortWithinPartitions("lot"),
                cuts,
                spec_indices[batch],
                intercepts[batch],
            ) as passes:
                for position, squared_error in _iter_completed_models(grower, passes):
                    model_idx, nodes = batch[position], np.concatenate(
                        grower.nodes[position]
                    )
                    grower.nodes[position].clear()
                    nodes["value"][nodes["feature"] == LEAF] *= label_scale
                    n_held_out = held_out_counts[spec_indices[model_idx]]
                    rmse = (
                        float(
                            f"{label_scale * math.sqrt(squared_error / n_held_out):.10g}"
                        )
                        if n_held_out
                        else None
                    )
                    yield model_idx, TreeEnsemble(
                        nodes,
                        label_scale * intercepts[model_idx],
                        len(cuts),
                        self.getFeaturesCol(),
                        rmse,
                    )


def _batch_models(configs: Sequence[BoostingConfig], n_rows: int) -> list[list[int]]:
    """Group model indices into batches that stay within ``MAX_NODES``, in ascending order of tree count."""
    batches, capacity = [], 0
    for model_idx in sorted(range(len(configs)), key=lambda i: configs[i].trees):
        n_nodes = sum(
            min(2**level, n_rows // MIN_LEAF_ROWS + 1)
            for level in range(configs[model_idx].levels)
        )
        if n_nodes > capacity:
            batches.append([])
            capacity = MAX_NODES
        batches[-1].append(model_idx)
        capacity -= n_nodes
    return batches


def _iter_completed_models(
    grower: _TreeGrower, passes: Passes
) -> Iterator[tuple[int, float]]:
    """Run the passes, yielding each model's index and squared held-out error once its last tree has been applied."""
    step = grower.first_step()
    final_pass = grower.trees + grower.levels - 1
    while True:
        splits, errors = passes.run(step)
        yield from (
            (model_idx, errors[model_idx])
            for model_idx in np.flatnonzero(final_pass == grower.passes)
        )
        if grower.passes == final_pass.max():
            return
        step = grower.next_step(step, splits)


def _choose_num_partitions(df: DataFrame, n_rows: int, n_active_trees: int) -> int:
    """Target about 128 MB per partition. Small inputs get few partitions, as each emits a full set of aggregates."""
    parallelism = min(
        n_rows // _SMALL_PARTITION_ROWS, df.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        math.ceil(n_rows * n_active_trees / _LARGE_PARTITION_CELLS), parallelism, 2
    )
