"""Gradient-boosted trees for binary span classification, with probability calibration.

The trees are oblivious: all nodes at a level share the same split. The split outcomes form the bits
of the leaf index, so a few vectorized operations score any number of spans with all trees at once.
"""

from dataclasses import dataclass, replace

import numpy as np

_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble where level `d` of tree `t` splits on `features[t, d]` at `thresholds[t, d]`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, depth = self.features.shape
        leaf_ids = (samples[:, self.features] > self.thresholds) @ (
            1 << np.arange(depth)
        )
        return self.leaves[np.arange(n_trees), leaf_ids].sum(axis=1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated with Platt scaling. `samples` must be held out from training."""
        n_pos = labels.sum()
        targets = np.where(
            labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )
        design = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ coefs)
            hessian = (design.T * (probs * (1 - probs))) @ design + 1e-3 * np.eye(2)
            coefs -= np.linalg.solve(hessian, design.T @ (probs - targets))
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss.

    Features are counts and flags, so every value is evaluated as a split threshold.
    """
    columns = np.ascontiguousarray(samples.T, dtype=np.intp)
    features, thresholds = np.zeros((2, n_trees, depth), np.intp)
    leaves = np.zeros((n_trees, 1 << depth))
    margins = np.zeros(len(labels))
    for tree in range(n_trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        leaf_ids = np.zeros(len(labels), np.intp)
        for level in range(depth):
            gains = [
                _split_gains(column, leaf_ids, 1 << level, residuals, hessians)
                for column in columns
            ]
            best_feature = np.argmax([feature_gains.max() for feature_gains in gains])
            features[tree, level], thresholds[tree, level] = (
                best_feature,
                gains[best_feature].argmax(),
            )
            leaf_ids |= (columns[best_feature] > thresholds[tree, level]) << level
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 1 << depth)
            for values in (residuals, hessians)
        )
        leaves[tree] = (
            _LEARNING_RATE * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        margins += leaves[tree, leaf_ids]
    return BoostedTrees(features, thresholds, leaves)


def _split_gains(
    column: np.ndarray,
    leaf_ids: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the split gain, summed over all leaves, for each candidate threshold of a feature."""
    bin_ids = column * n_leaves + leaf_ids
    n_bins = (column.max(initial=0) + 1) * n_leaves
    residual_sums, hessian_sums = (
        np.bincount(bin_ids, values, n_bins).reshape(-1, n_leaves).cumsum(axis=0)
        for values in (residuals, hessians)
    )
    left_gain = residual_sums**2 / (hessian_sums + _L2_REGULARIZATION)
    right_gain = (residual_sums[-1] - residual_sums) ** 2 / (
        hessian_sums[-1] - hessian_sums + _L2_REGULARIZATION
    )
    return (left_gain + right_gain).sum(axis=1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
