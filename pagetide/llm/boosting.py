"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row, where node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its value for ``features[tree, node]`` exceeds the
    threshold. Nodes with no useful split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, vectorized over samples and trees."""
        trees = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - num_splits].sum(axis=1))


@dataclass(frozen=True)
class GradientBoosting:
    """Hyperparameters for fitting a ``TreeEnsemble`` with Newton boosting on the logistic loss."""

    trees: int = 48
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.25
    l2: float = 1.0
    min_leaf_rows: int = 2
    # Subsample features per tree so the model learns several signals even from few labels.
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit to finite features and labels in [0, 1]. With no samples, the model predicts 0.5."""
        prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        shape = (self.trees if len(samples) else 0, 2**self.depth - 1)
        leaves = np.zeros((shape[0], 2**self.depth))
        ensemble = TreeEnsemble(
            prior, np.zeros(shape, np.intp), np.full(shape, np.inf), leaves
        )
        if not len(samples):
            return ensemble

        edges = np.stack([self._edges(column) for column in samples.T])
        binned = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        logits = np.full(len(samples), prior)
        rng = np.random.default_rng(self.seed)
        for tree in range(self.trees):
            probs = sigmoid(logits)
            gradients, hessians = probs - labels, probs * (1 - probs)
            subset = rng.permutation(len(edges))[
                : int(np.ceil(self.feature_share * len(edges)))
            ]
            nodes = np.zeros(len(samples), np.intp)
            for level in range(self.depth):
                best, bins = self._best_splits(
                    binned[subset], nodes, 2**level, gradients, hessians
                )
                features = subset[best]
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                ensemble.features[tree, level_slice] = features
                ensemble.thresholds[tree, level_slice] = edges[features, bins]
                nodes = 2 * nodes + (
                    binned[features[nodes], np.arange(len(samples))] > bins[nodes]
                )
            grad, hess = (
                np.bincount(nodes, w, 2**self.depth) for w in (gradients, hessians)
            )
            leaves[tree] = -self.learning_rate * grad / (hess + self.l2)
            logits += leaves[tree, nodes]
        return ensemble

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Return upper bin edges: the midpoint of each quantile and the next distinct value."""
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (
            quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
        ) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level."""
        bin_ids = binned + nodes * self.bins

        def cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
            sums = np.stack(
                [np.bincount(ids, weights, num_nodes * self.bins) for ids in bin_ids]
            )
            return (
                sums.reshape(len(bin_ids), num_nodes, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        left = np.stack(
            [cumulative_histogram(weights) for weights in (gradients, hessians, None)]
        )
        total = left[..., -1:]
        right = total - left
        scores = [grad**2 / (hess + self.l2) for grad, hess, _ in (left, right, total)]
        is_allowed = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(is_allowed, scores[0] + scores[1] - scores[2], 0).reshape(
            num_nodes, -1
        )
        features, bins = np.divmod(gains.argmax(axis=1), self.bins)
        return features, np.where(gains.max(axis=1) > 1e-9, bins, self.bins - 1)
