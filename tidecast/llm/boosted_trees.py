"""Histogram-based gradient boosting for binary classification, with the trees stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 5.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. Values above its threshold go to the latter.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        tree_ids = np.arange(len(self.features))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - n_internal].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimise logistic loss with Newton steps and quantile splits. With no samples, the model always predicts 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_trees = params.trees if len(samples) else 0
    n_internal = 2**params.depth - 1
    forest = Forest(
        bias,
        np.zeros((n_trees, n_internal), np.int64),
        np.zeros((n_trees, n_internal)),
        np.zeros((n_trees, n_internal + 1)),
    )
    if not n_trees:
        return forest

    # The last bin edge is infinite, so a node with no split gain can send all its samples to the left child.
    bin_edges = np.quantile(
        samples, np.arange(1, params.bins + 1) / params.bins, axis=0
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), bias)
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        gradients = labels - probs
        hessians = probs * (1 - probs)
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            features, bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, params
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > bins[nodes]
            )
        steps = np.bincount(nodes, gradients, n_internal + 1) / (
            np.bincount(nodes, hessians, n_internal + 1) + params.l2
        )
        forest.leaves[tree] = params.learning_rate * steps
        margins += forest.leaves[tree, nodes]
    return forest


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin for each node in a level. Ties go to the lowest index."""
    histogram_idx = binned + nodes * params.bins

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(column, weights, n_nodes * params.bins).reshape(n_nodes, -1)
            for column in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    grad_left = compute_left_sums(gradients)
    hess_left = compute_left_sums(hessians)
    gains = grad_left**2 / (hess_left + params.l2) + (
        grad_left[..., -1:] - grad_left
    ) ** 2 / (hess_left[..., -1:] - hess_left + params.l2)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), params.bins)
