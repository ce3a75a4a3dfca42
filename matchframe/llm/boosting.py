"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Training hyperparameters. ``l2`` regularizes leaf values; ``bins`` must be at most 256."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array. Node i has children 2i + 1 and 2i + 2.

    A sample goes to the right child when its feature value exceeds the threshold. Nodes that do
    not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, traversing all trees for all samples by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> TreeEnsemble:
    """Fit trees that minimize log loss by Newton boosting. With no samples, always predict 0.5."""
    n_trees = settings.trees if len(samples) else 0
    n_internal = 2**settings.depth - 1
    ensemble = TreeEnsemble(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((n_trees, n_internal), np.intp),
        thresholds=np.zeros((n_trees, n_internal)),
        leaves=np.zeros((n_trees, n_internal + 1)),
    )
    if not n_trees:
        return ensemble
    edges = np.stack(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.stack([*map(np.searchsorted, edges, samples.T)]).astype(np.uint8)
    margins = np.full(len(samples), ensemble.bias)
    sample_indices = np.arange(len(samples))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(settings.depth):
            features, bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, settings
            )
            ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (gradients, hessians)
        )
        ensemble.leaves[tree] = (
            -settings.learning_rate * grad_sums / (hess_sums + settings.l2)
        )
        margins += ensemble.leaves[tree, nodes]
    return ensemble


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between distinct values; the last is infinite."""
    sorted_values = np.append(np.sort(values).astype(np.float64), np.inf)
    quantiles = sorted_values[np.arange(1, n_bins + 1) * (len(values) - 1) // n_bins]
    return (
        quantiles
        + sorted_values[np.searchsorted(sorted_values, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histograms = np.empty((3, n_nodes, len(binned), settings.bins))
    for feature, column in enumerate(binned):
        flat_indices = nodes * settings.bins + column
        for stat_index, weights in enumerate((gradients, hessians, None)):
            sums = np.bincount(flat_indices, weights, n_nodes * settings.bins)
            histograms[stat_index, :, feature] = sums.reshape(n_nodes, settings.bins)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def node_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.l2)

    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid, node_score(left) + node_score(right) - node_score(parent), 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, bins, settings.bins - 1)
