"""Histogram gradient-boosted trees for binary classification, stored as flat arrays for vectorized NumPy inference."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    max_bins: int = 64
    l2: float = 2.0
    min_gain: float = 4.0


@dataclass(frozen=True)
class FlatForest:
    """An ensemble of complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2; leaves come last.

    A sample goes to the right child if its `feature` value exceeds `threshold`, which is infinite for unsplit nodes.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        settings: ForestSettings = ForestSettings(),
    ) -> "FlatForest":
        """Fit the trees by gradient boosting on log loss. With no samples, every predicted probability is close to 1."""
        edges = np.array(
            [_bin_edges(column, settings.max_bins) for column in samples.T]
        )
        bins = np.column_stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, samples.T, strict=True)
            ]
        )
        positive_rate = np.clip(labels.mean() if len(labels) else 1.0, 0.001, 0.999)
        bias = float(np.log(positive_rate / (1 - positive_rate)))
        margins, trees = np.full(len(labels), bias), []
        for _ in range(settings.n_trees):
            probs = _sigmoid(margins)
            feature, split_bin, leaf_values, leaf_indices = _grow_tree(
                bins, labels - probs, probs * (1 - probs), settings
            )
            margins += leaf_values[leaf_indices]
            trees.append((feature, edges[feature, split_bin], leaf_values))
        return cls(bias, *map(np.array, zip(*trees)))

    def probability(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                np.take_along_axis(samples, self.feature[tree, node], axis=1)
                > self.threshold[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(
            self.bias + self.leaf_value[tree, node - n_internal].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the upper edges of roughly equal-frequency bins: midpoints between quantiles, padded with infinity."""
    edges = np.full(max_bins, np.inf)
    if len(values):
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, max_bins), method="nearest")
        )
        edges[: len(quantiles) - 1] = (quantiles[:-1] + quantiles[1:]) / 2
    return edges


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: ForestSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Returns each internal node's split feature and split bin (the last bin that goes left), the leaf values, and
    each sample's leaf index.
    """
    (n_samples, n_features), n_bins = bins.shape, settings.max_bins
    flat_bins = bins + np.arange(n_features) * n_bins
    weights = [np.repeat(values, n_features) for values in (residuals, hessians)]
    node, splits = np.zeros(n_samples, np.intp), []
    for level in range(settings.depth):
        shape = (1 << level, n_features, n_bins)
        hist_indices = (flat_bins + node[:, None] * (n_features * n_bins)).ravel()
        left_residual, left_hessian = (
            np.bincount(hist_indices, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in weights
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        scores = left_residual**2 / (
            left_hessian + settings.l2
        ) + right_residual**2 / (right_hessian + settings.l2)
        gains = (scores - scores[..., -1:]).reshape(1 << level, -1)
        best_split = np.where(
            gains.max(axis=1) > settings.min_gain, gains.argmax(axis=1), n_bins - 1
        )
        feature, split_bin = np.divmod(best_split, n_bins)
        node = 2 * node + (bins[np.arange(n_samples), feature[node]] > split_bin[node])
        splits.append((feature, split_bin))
    leaf_residual, leaf_hessian = (
        np.bincount(node, values, 1 << settings.depth)
        for values in (residuals, hessians)
    )
    return (
        *map(np.concatenate, zip(*splits)),
        settings.learning_rate * leaf_residual / (leaf_hessian + settings.l2),
        node,
    )
