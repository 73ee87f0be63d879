"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. At each node, a row goes to ``upper`` if ``feature`` exceeds ``threshold``, else to ``lower``.

    Leaves point to themselves, so traversal can be vectorized as ``depth`` steps over all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(goes_right, self.upper[nodes], self.lower[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting with logistic loss. ``smoothing`` is the L2 penalty on leaf weights."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    smoothing: float = 1.0
    min_gain: float = 0.01

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a forest with per-feature monotonic ``constraints``: 1 for non-decreasing, -1 for non-increasing.

        With no training rows, the model always predicts 0.5.
        """
        prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        builder = _TreeBuilder(self, features, labels, np.array(constraints), prior)
        roots = np.array([builder.add_tree() for _ in range(self.trees)])
        return Forest(
            *map(np.array, zip(*builder.nodes, strict=True)), roots, self.depth, prior
        )


class _TreeBuilder:
    """Grow trees on binned features, tracking each row's log-odds under the current ensemble."""

    def __init__(
        self,
        config: BoostingConfig,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        prior: float,
    ) -> None:
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._settings = config
        self._labels = labels
        self._directions = constraints
        self._edges = [_bin_edges(column) for column in features.T]
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._edges, features.T)
            ]
        )
        self._log_odds = np.full(len(labels), prior)

    def add_tree(self) -> int:
        """Add a tree to the ensemble and return the index of its root node."""
        probabilities = _sigmoid(self._log_odds)
        grad_hess = np.array(
            [probabilities - self._labels, probabilities * (1 - probabilities)]
        )
        return self._grow(
            np.arange(len(probabilities)),
            grad_hess,
            self._settings.depth,
            -math.inf,
            math.inf,
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        depth: int,
        min_weight: float,
        max_weight: float,
    ) -> int:
        """Build the subtree for ``rows``, with leaf weights between ``min_weight`` and ``max_weight``.

        ``grad_hess`` holds the gradient and Hessian of the loss for each row.
        """
        totals = grad_hess.sum(axis=1)
        weight, parent_gain = self._best_step(totals, min_weight, max_weight)
        if depth:
            binned = self._bins[:, rows]
            left_sums = np.cumsum(
                [
                    [np.bincount(bins, derivative, _BINS) for bins in binned]
                    for derivative in grad_hess
                ],
                axis=2,
            )
            left_weight, left_gain = self._best_step(left_sums, min_weight, max_weight)
            right_weight, right_gain = self._best_step(
                totals[:, None, None] - left_sums, min_weight, max_weight
            )
            is_valid_split = (
                self._directions[:, None] * (right_weight - left_weight) >= 0
            )
            gains = np.where(is_valid_split, left_gain + right_gain - parent_gain, 0)
            feature, split_bin = best_split = np.unravel_index(
                gains.argmax(), gains.shape
            )
            if gains[best_split] > self._settings.min_gain:
                # Bound both subtrees at the midpoint of their weights so that deeper splits preserve monotonicity.
                midpoint = (left_weight[best_split] + right_weight[best_split]) / 2
                constraint = self._directions[feature]
                bounds = (
                    [(min_weight, midpoint), (midpoint, max_weight)][::constraint]
                    if constraint
                    else [(min_weight, max_weight)] * 2
                )
                goes_right = self._bins[feature, rows] > split_bin
                left_child = self._grow(
                    rows[~goes_right], grad_hess[:, ~goes_right], depth - 1, *bounds[0]
                )
                right_child = self._grow(
                    rows[goes_right], grad_hess[:, goes_right], depth - 1, *bounds[1]
                )
                self.nodes.append(
                    (
                        feature,
                        self._edges[feature][split_bin],
                        left_child,
                        right_child,
                        0.0,
                    )
                )
                return len(self.nodes) - 1
        leaf = len(self.nodes)
        value = self._settings.learning_rate * weight
        self._log_odds[rows] += value
        self.nodes.append((0, 0.0, leaf, leaf, value))
        return leaf

    def _best_step(
        self, sums: np.ndarray, min_weight: float, max_weight: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf weight (log-odds update) within the bounds, and its loss reduction."""
        gradient = sums[0]
        hessian = sums[1] + self._settings.smoothing
        weight = np.clip(-gradient / hessian, min_weight, max_weight)
        return weight, -weight * (gradient + weight * hessian / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges sampled evenly from the midpoints between consecutive distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    return midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
