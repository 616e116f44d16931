"""Gradient-boosted trees for binary classification, with probability calibration.

Models are trained in memory on a bounded set of examples. Unlike an MLlib model, they can be applied inside
the task that generates the candidates, which avoids shuffling the text to join it with its scores.
"""

from dataclasses import dataclass

import numpy as np

from milepost.llm.arrays import sigmoid

_BINS = 32
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of a feature matrix."""
        tree_ids = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from histograms of quantile bins."""
    edges = np.quantile(samples, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    edges[:, -1] = np.inf
    bins = np.column_stack(
        [
            column_edges.searchsorted(column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    flat_bins = bins + _BINS * np.arange(samples.shape[1])

    margins = np.zeros(len(samples))
    splits = []
    leaves = []
    for _ in range(trees):
        predicted = sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.int64)
        for level in range(depth):
            best_splits = _find_best_splits(
                flat_bins, nodes, 2**level, gradients, hessians
            )
            splits.extend(best_splits)
            nodes = 2 * nodes + (
                flat_bins[np.arange(len(samples)), best_splits[nodes] // _BINS]
                > best_splits[nodes]
            )
        sums = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        leaves.append(-rate * next(sums) / (next(sums) + _RIDGE))
        margins += leaves[-1][nodes]
    splits = np.reshape(splits, (trees, -1))
    return BoostedTrees(splits // _BINS, edges.ravel()[splits], np.array(leaves))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (predicted * (1 - predicted))[:, None]
        ) + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


def precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision``, or infinity if none does."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return each node's best split as ``feature * _BINS + bin``, where ``bin`` is the left child's last bin."""
    width = flat_bins.shape[1]
    indices = (flat_bins + (nodes * width * _BINS)[:, None]).ravel()
    left_gradient, left_hessian = (
        np.bincount(indices, values.repeat(width), node_count * width * _BINS)
        .reshape(-1, width, _BINS)
        .cumsum(axis=2)
        for values in (gradients, hessians)
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_gradient**2 / (left_hessian + _RIDGE) + right_gradient**2 / (
        right_hessian + _RIDGE
    )
    return gains.reshape(node_count, -1).argmax(axis=1)
