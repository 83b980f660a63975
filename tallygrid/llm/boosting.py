"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from tallygrid.llm.training import sigmoid

_BINS = 64
_L2_PENALTY = 1.0
_MIN_CHILD_WEIGHT = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its feature value exceeds the threshold, which is infinite for unsplit nodes.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's positive-class probability. Each tree level is vectorised over all samples and trees."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.prior + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Fit the trees by minimising log loss with Newton steps. With no samples, the model always predicts 0.5."""
        n_trees = n_trees if len(samples) else 0
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        features = np.zeros((n_trees, 2**depth - 1), np.intp)
        thresholds = np.zeros(features.shape)
        leaves = np.zeros((n_trees, 2**depth))
        if n_trees:
            bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
            bins = np.array(
                [
                    np.searchsorted(edges, column)
                    for edges, column in zip(bin_edges, samples.T)
                ]
            )
        log_odds = np.full(len(samples), prior)
        for tree in range(n_trees):
            probabilities = sigmoid(log_odds)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.intp)
            for width in 2 ** np.arange(depth):
                feature, last_left_bin = _find_best_splits(
                    bins, nodes, width, residuals, hessians
                )
                features[tree, width - 1 : 2 * width - 1] = feature
                thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                    feature, last_left_bin
                ]
                nodes = 2 * nodes + (
                    bins[feature[nodes], np.arange(len(samples))] > last_left_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
            )
            leaves[tree] = rate * residual_sum / (hessian_sum + _L2_PENALTY)
            log_odds += leaves[tree, nodes]
        return cls(prior, features, thresholds, leaves)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of equal-frequency bins, each midway between a quantile and the next distinct value."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, _BINS + 1) / _BINS, method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles) + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    histogram_indices = bins + nodes * _BINS

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = compute_left_sums(residuals)
    left_hessian = compute_left_sums(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_residual**2 / (left_hessian + _L2_PENALTY) + right_residual**2 / (
        right_hessian + _L2_PENALTY
    )
    is_valid_split = np.minimum(left_hessian, right_hessian) >= _MIN_CHILD_WEIGHT
    gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(n_nodes, -1)
    feature, last_left_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > 0, last_left_bin, _BINS - 1)
