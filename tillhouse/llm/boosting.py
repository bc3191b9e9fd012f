"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTreesModel:
    """An ensemble of complete binary trees of equal depth. Each array has one row per tree.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A node with insufficient split gain has an
    infinite threshold and routes every row left, so all root-to-leaf paths have the same length.

    Attributes:
        features: The split feature index of each internal node.
        thresholds: The split threshold of each internal node. Greater values go right.
        leaves: Each leaf's contribution to the log odds.
        prior: The initial log odds, before any tree is applied.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class GradientBoostingTrainer:
    """Trains a boosted tree ensemble using Newton steps on the logistic loss.

    Attributes:
        trees: The number of trees.
        depth: The number of splits from root to leaf.
        bins: The maximum number of quantile bins per feature.
        learning_rate: The shrinkage factor applied to each step.
        ridge: The L2 penalty on leaf values.
        min_gain: The minimum reduction in regularized loss required to split a node.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 5.0
    min_gain: float = 2.0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTreesModel:
        """Fit a model to a feature matrix. With no samples, the model always predicts 0.5."""
        edges = self._edges(samples)
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        log_odds = np.full(len(samples), prior)
        fitted_trees = []
        for _ in range(self.trees):
            predicted = _sigmoid(log_odds)
            gradient = predicted - labels
            hessian = predicted * (1 - predicted)
            features, split_bins, leaves, leaf_indices = self._grow(
                binned, gradient, hessian
            )
            log_odds += leaves[leaf_indices]
            fitted_trees.append((features, edges[features, split_bins], leaves))
        return BoostedTreesModel(*map(np.array, zip(*fitted_trees, strict=True)), prior)

    def _edges(self, samples: np.ndarray) -> np.ndarray:
        """Compute the upper bin edges for each feature. The last bin is unbounded."""
        edges = np.full((samples.shape[1], self.bins), np.inf)
        if len(samples):
            edges[:, :-1] = np.quantile(
                samples, np.arange(1, self.bins) / self.bins, axis=0
            ).T
        return edges

    def _grow(
        self, binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow a tree level-wise; return its features, split bins, leaves and each row's leaf."""
        row_indices = np.arange(len(gradient))
        nodes = np.zeros(len(gradient), np.int64)
        features, split_bins = [], []
        for level in range(self.depth):
            left_g, left_h = (
                self._histograms(binned, nodes, 1 << level, weights).cumsum(axis=2)
                for weights in (gradient, hessian)
            )
            total_g = left_g[:, :, -1:]
            total_h = left_h[:, :, -1:]
            gains = self._drop(left_g, left_h) + self._drop(
                total_g - left_g, total_h - left_h
            )
            gains = (gains - self._drop(total_g, total_h)).reshape(1 << level, -1)
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
            split_bin[gains.max(axis=1) < self.min_gain] = self.bins - 1
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
            features.append(feature)
            split_bins.append(split_bin)
        leaf_g, leaf_h = (
            np.bincount(nodes, w, 1 << self.depth) for w in (gradient, hessian)
        )
        leaves = -self.learning_rate * leaf_g / (leaf_h + self.ridge)
        return np.concatenate(features), np.concatenate(split_bins), leaves, nodes

    def _histograms(
        self, binned: np.ndarray, nodes: np.ndarray, n_nodes: int, weights: np.ndarray
    ) -> np.ndarray:
        """Sum ``weights`` by node, feature and bin."""
        bin_offsets = nodes * self.bins
        sums = [
            np.bincount(bin_offsets + bins, weights, n_nodes * self.bins)
            for bins in binned
        ]
        return np.reshape(sums, (len(binned), n_nodes, self.bins)).swapaxes(0, 1)

    def _drop(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return the loss reduction at the optimal leaf value, given gradient and Hessian sums."""
        return gradient**2 / (2 * (hessian + self.ridge))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
