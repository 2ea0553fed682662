"""Gradient-boosted trees for binary classification, with probability calibration.

Trees are grown level by level on histograms with Newton steps (Friedman, 2001; Chen and Guestrin,
2016). They are complete binary trees stored as arrays, so prediction is vectorised across rows
and trees.
"""

from dataclasses import dataclass

import numpy as np

from tripyard.llm.arrays import sigmoid

_BINS = 32
_L2_PENALTY = 1.0
_BATCH_ROWS = 1 << 13


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble with one row per tree. The root is node 1; node i has children 2i and 2i + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the model to a feature matrix and binary labels by minimising logistic loss."""
        edges = np.stack([_bin_edges(column) for column in samples.T])
        bins = np.stack([*map(np.searchsorted, edges, samples.T)], axis=1)
        shape = (trees, 1 << depth)
        model = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(len(samples))
        for tree in range(trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for num_nodes in 1 << np.arange(depth):
                features, split_bins = _find_best_splits(
                    bins, nodes, num_nodes, residuals, hessians
                )
                model.features[tree, num_nodes : 2 * num_nodes] = features
                model.cuts[tree, num_nodes : 2 * num_nodes] = edges[
                    features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[np.arange(len(samples)), features[nodes]] > split_bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, weights, 1 << depth)
                for weights in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            )
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated log odds for each sample."""
        tree_ids = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        margins = np.zeros(len(samples))
        for start in range(0, len(samples), _BATCH_ROWS):
            batch = samples[start : start + _BATCH_ROWS]
            nodes = np.ones((len(batch), len(tree_ids)), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                values = np.take_along_axis(
                    batch, self.features[tree_ids, nodes], axis=1
                )
                nodes = 2 * nodes + (values > self.cuts[tree_ids, nodes])
            margins[start : start + len(batch)] = self.leaves[
                tree_ids, nodes - num_leaves
            ].sum(1)
        return margins


def _bin_edges(column: np.ndarray) -> np.ndarray:
    inner_edges = np.quantile(np.unique(column), np.linspace(0, 1, _BINS + 1)[1:-1])
    return np.append(inner_edges, np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    num_features = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()

    def compute_split_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * _BINS,
        )
        left_sums = histogram.reshape(num_nodes, num_features, _BINS).cumsum(2)
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    gains = (
        compute_split_sums(residuals) ** 2
        / (compute_split_sums(hessians) + _L2_PENALTY)
    ).sum(0)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(1), _BINS)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return float(coefficients[0]), float(coefficients[1])


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the decision threshold that minimises misclassification cost on held-out data.

    A false positive costs 1 and a false negative costs `false_negative_cost`. Ties go to the
    threshold closest to the theoretical optimum for calibrated probabilities.
    """
    thresholds = np.arange(5, 96) / 100
    thresholds = thresholds[
        np.argsort(abs(thresholds - 1 / (1 + false_negative_cost)), stable=True)
    ]
    predictions = probabilities >= thresholds[:, None]
    return float(
        thresholds[
            (
                (predictions & ~labels).sum(1)
                + false_negative_cost * (~predictions & labels).sum(1)
            ).argmin()
        ]
    )
