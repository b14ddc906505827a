"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise.

Feature matrices have shape (n_features, n_samples). Trees are complete and stored in heap order, so traversal
is vectorised across all samples.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_LEARNING_RATE = 0.25
_LEAF_L2_PENALTY = 10.0
_EXAMPLES_PER_TREE = 10_000
_FEATURE_FRACTION = 0.3


class Tree(NamedTuple):
    """Node ``n`` (1-based) routes a sample to ``2n + 1`` if its feature exceeds the threshold, else to ``2n``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        n_samples = matrix.shape[1]
        values = matrix.ravel()
        feature_offsets = self.features * n_samples
        sample_indices = np.arange(n_samples)
        nodes = np.ones(n_samples, np.intp)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes += nodes + (
                values.take(feature_offsets.take(nodes) + sample_indices)
                > self.thresholds.take(nodes)
            )
        return self.leaves.take(nodes - len(self.leaves))


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def logits(self, matrix: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(matrix) for tree in self.trees), np.zeros(matrix.shape[1])
        )


def fit_trees(
    matrix: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, with feature subsampling and residual-based sampling."""
    rng = np.random.default_rng(0)
    edges = np.array([_bin_edges(values) for values in matrix])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, matrix)], np.uint8)
    logits, trees = np.zeros(len(labels)), []
    for _ in range(count):
        probs = (1 + np.tanh(logits / 2)) / 2
        residuals = labels - probs
        importance = np.abs(residuals) + np.abs(residuals).mean() / 2 + 1e-12
        sample_probs = np.minimum(1, _EXAMPLES_PER_TREE * importance / importance.sum())
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = np.sort(
            rng.permutation(len(matrix))[
                : max(2, round(_FEATURE_FRACTION * len(matrix)))
            ]
        )
        neg_grads, hessians = (
            values[sampled] / sample_probs[sampled]
            for values in (residuals, probs * (1 - probs))
        )
        features, bins, leaves = _grow_tree(
            binned[:, sampled][feature_subset], neg_grads, hessians, depth
        )
        trees.append(
            Tree(
                feature_subset[features],
                edges[feature_subset[features], bins],
                _LEARNING_RATE * leaves,
            )
        )
        logits += trees[-1].predict(matrix)
    return BoostedTrees(tuple(trees))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's inclusive upper edge. The last is infinite, so splitting on it sends all samples left."""
    edges = np.unique(values)
    if len(edges) >= _NUM_BINS:
        edges = np.unique(
            np.quantile(values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
        )
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, neg_grads: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the split feature and last left-side bin of each internal node, and the Newton step of each leaf."""
    n_features, n_samples = binned.shape
    feature_bins = binned + _NUM_BINS * np.arange(n_features)[:, None]
    weights = [np.tile(values, n_features) for values in (neg_grads, hessians)]
    splits = np.zeros(2**depth, np.intp)
    nodes = np.zeros(n_samples, np.intp)
    for width in 2 ** np.arange(depth):
        indices, shape = (feature_bins + nodes * n_features * _NUM_BINS).ravel(), (
            width,
            n_features,
            _NUM_BINS,
        )
        cum_grad, cum_hess = (
            np.bincount(indices, w, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for w in weights
        )
        gains = cum_grad**2 / (cum_hess + _LEAF_L2_PENALTY)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + _LEAF_L2_PENALTY
        )
        # Favour the last bin (no split) to enforce a minimum split gain.
        gains[..., -1] += 1e-3
        splits[width : 2 * width] = gains.reshape(width, -1).argmax(axis=1)
        features, bins = np.divmod(splits[width + nodes], _NUM_BINS)
        nodes = 2 * nodes + (binned[features, np.arange(n_samples)] > bins)
    leaves = np.bincount(nodes, neg_grads, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _LEAF_L2_PENALTY
    )
    return *np.divmod(splits, _NUM_BINS), leaves.clip(-8, 8)
