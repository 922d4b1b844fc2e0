"""Gradient-boosted oblivious trees over small integer features, with Platt scaling.

All nodes at one level of an oblivious tree share the same split, so a batch of candidates can be
scored with a few array operations in the task that generated it, avoiding a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

NUM_TREES = 120
TREE_DEPTH = 5
LEARNING_RATE = 0.3

_NUM_FEATURE_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees for binary classification.

    ``features`` and ``cuts`` hold the split (feature > threshold) for each tree and level.
    ``leaves`` holds each tree's leaf values in log-odds.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the ensemble with one Newton step on the logistic loss per tree."""
        binned_features = np.minimum(samples, _NUM_FEATURE_BINS - 1).T.copy()
        logits, trees = np.zeros(len(samples)), []
        for _ in range(NUM_TREES):
            probs = _sigmoid(logits)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids, splits = np.zeros(len(samples), np.intp), []
            for level in range(TREE_DEPTH):
                feature, threshold = _find_best_split(
                    binned_features, leaf_ids, 1 << level, residuals, hessians
                )
                leaf_ids += (binned_features[feature] > threshold) << level
                splits.append((feature, threshold))
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, weights, 1 << TREE_DEPTH)
                for weights in (residuals, hessians)
            )
            leaf_values = (
                LEARNING_RATE * residual_sums / (hessian_sums + _L2_REGULARIZATION)
            )
            logits += leaf_values[leaf_ids]
            trees.append((*zip(*splits), leaf_values))
        return cls(*map(np.array, zip(*trees)))

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with Platt scaling fitted on held-out samples, regularized by a prior."""
        inputs = np.column_stack([self._odds(samples), np.ones(len(samples))])
        prior = coefs = np.array([1.0, 0.0])
        for _ in range(50):
            probs = _sigmoid(inputs @ coefs)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
            step = np.linalg.solve(
                hessian, inputs.T @ (labels - probs) - (coefs - prior)
            )
            coefs = coefs + np.clip(step, -0.2, 0.2)
        return replace(self, slope=coefs[0], intercept=coefs[1])

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._odds(samples) + self.intercept)

    def _odds(self, samples: np.ndarray) -> np.ndarray:
        binned = np.minimum(samples, _NUM_FEATURE_BINS - 1).astype(np.uint8)
        leaf_ids = np.packbits(
            binned[:, self.features] > self.cuts, axis=2, bitorder="little"
        )[:, :, 0]
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


def _find_best_split(
    binned_features: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    bin_indices = binned_features + leaf_ids * _NUM_FEATURE_BINS

    def sum_left_and_right(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, num_leaves * _NUM_FEATURE_BINS)
                for indices in bin_indices
            ]
        )
        left_sums = histograms.reshape(
            len(binned_features), num_leaves, _NUM_FEATURE_BINS
        ).cumsum(axis=2)
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    gains = sum_left_and_right(residuals) ** 2 / (
        sum_left_and_right(hessians) + _L2_REGULARIZATION
    )
    return divmod(int(gains.sum(axis=(0, 2)).argmax()), _NUM_FEATURE_BINS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
