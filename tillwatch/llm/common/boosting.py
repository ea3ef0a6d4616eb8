"""Gradient-boosted trees for binary classification, grown level-wise on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: distinct values for a low-cardinality column, otherwise quantiles."""
    values = np.unique(column)
    if len(values) >= _MAX_BINS:
        values = np.quantile(
            column, np.arange(1, _MAX_BINS) / _MAX_BINS, method="lower"
        )
    return np.append(values, np.full(_MAX_BINS - len(values), np.inf))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node i has children 2i and 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2: float = 1.0,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016)."""
        edges = np.array([_bin_edges(column) for column in examples.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, examples.T)])
        n_leaves = 2**depth
        row_indices = np.arange(len(labels))
        shape = (n_trees, n_leaves)
        model = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(len(labels))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            derivatives = (probs - labels, probs * (1 - probs))
            # Each example's node index within the current level.
            nodes = np.zeros(len(labels), np.int64)
            for width in (2**level for level in range(depth)):
                hist_indices = binned + nodes * _MAX_BINS
                histograms = [
                    [np.bincount(row, d, width * _MAX_BINS) for row in hist_indices]
                    for d in derivatives
                ]
                left = np.reshape(histograms, (2, -1, width, _MAX_BINS)).cumsum(axis=-1)
                right = left[..., -1:] - left
                gains = left[0] ** 2 / (left[1] + l2) + right[0] ** 2 / (right[1] + l2)
                feature, split_bin = np.divmod(
                    gains.swapaxes(0, 1).reshape(width, -1).argmax(1), _MAX_BINS
                )
                model.features[tree, width : 2 * width] = feature
                model.thresholds[tree, width : 2 * width] = edges[feature, split_bin]
                nodes = 2 * nodes + (
                    binned[feature[nodes], row_indices] > split_bin[nodes]
                )
            gradient, hessian = (np.bincount(nodes, d, n_leaves) for d in derivatives)
            model.leaves[tree] = -learning_rate * gradient / (hessian + l2)
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each example."""
        n_trees, n_leaves = self.leaves.shape
        tree_indices = np.arange(n_trees)
        row_indices = np.arange(len(examples))[:, None]
        nodes = np.ones((len(examples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = examples[row_indices, self.features[tree_indices, nodes]]
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - n_leaves].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Weakly regularize towards the identity mapping, for entity types with few examples.
    prior, params = np.array([1.0, 0.0]), np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (probs - targets) + (params - prior)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.eye(2)
        params -= np.linalg.solve(hessian, gradient)
    return params
