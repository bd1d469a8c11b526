"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Hyperparameters. `ridge` is the L2 penalty on leaves, and `least_gain` the minimum loss reduction to split."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    least_gain: float = 2.0


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per row, where node i has children 2i + 1 and 2i + 2.

    A sample goes right if its `feature` value exceeds the `threshold`. Unsplit nodes have an infinite threshold.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's positive-class probability. Each tree level is vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.bias + self.leaf_value[tree, node - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge, halfway between a quantile and the next larger value. The last is infinite."""
    distinct = np.append(np.unique(values).astype(float), np.inf)
    lower_idx = np.searchsorted(
        distinct,
        np.quantile(values, np.arange(1, num_bins + 1) / num_bins, method="lower"),
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in one tree level."""
    node_offset = node * params.bins
    hist_size = num_nodes * params.bins
    histograms = np.empty((2, len(binned), hist_size))
    for feature, bins in enumerate(binned):
        hist_idx = node_offset + bins
        histograms[:, feature] = np.bincount(
            hist_idx, gradients, hist_size
        ), np.bincount(hist_idx, hessians, hist_size)
    left = histograms.reshape(2, len(binned), num_nodes, params.bins).cumsum(axis=3)
    total = left[..., -1:]

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge) / 2

    gains = (
        (leaf_gain(left) + leaf_gain(total - left) - leaf_gain(total))
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(
        gains.max(axis=1) > params.least_gain, split_bin, params.bins - 1
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit the ensemble by minimizing logistic loss on labels in [0, 1]. With no samples, it always predicts 0.5."""
    num_trees = params.trees if len(samples) else 0
    num_leaves = 1 << params.depth
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    splits_shape = (num_trees, num_leaves - 1)
    forest = Forest(
        bias,
        np.zeros(splits_shape, np.intp),
        np.zeros(splits_shape),
        np.zeros((num_trees, num_leaves)),
    )
    if not num_trees:
        return forest
    bin_edges = np.array(
        [_compute_bin_edges(values, params.bins) for values in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)],
        np.uint16,
    )
    margins = np.full(len(samples), bias)
    sample_indices = np.arange(len(samples))
    for tree in range(num_trees):
        probabilities = _sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        node = np.zeros(len(samples), np.intp)
        for num_nodes in (1 << level for level in range(params.depth)):
            feature, split_bin = _find_best_splits(
                binned, node, num_nodes, gradients, hessians, params
            )
            forest.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        newton_steps = -np.bincount(node, gradients, num_leaves) / (
            np.bincount(node, hessians, num_leaves) + params.ridge
        )
        forest.leaf_value[tree] = params.learning_rate * newton_steps
        margins += forest.leaf_value[tree, node]
    return forest
