"""Sparse logistic regression with features scaled by their log-count ratio.

The scaling (Wang and Manning, 2012) lets a discriminative word gain weight from only a few
examples. Features with similar frequencies in both classes are dropped before fitting.

Samples are weighted by the inverse square root of their class frequency. This boosts minority
class probabilities but, unlike full balancing, keeps them below 0.5 when no feature is informative.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_PRIOR_ROWS = 8.0
_MIN_LOG_RATIO = 1.0
_L2_PENALTY = 1.0
_NEWTON_STEPS = 30
_TOLERANCE = 1e-2
_ENTRIES_PER_CHUNK = 1 << 18


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product in chunks to keep temporary arrays small."""
        product = np.zeros(self.n_rows)
        for start in range(0, len(self.row), _ENTRIES_PER_CHUNK):
            row, column, value = (
                array[start : start + _ENTRIES_PER_CHUNK] for array in self[:3]
            )
            product += np.bincount(row, value * weights[column], self.n_rows)
        return product

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(
            self.column, self.row, self.value, self.n_columns, self.n_rows
        )


class LinearModel(NamedTuple):
    """Weights for sparse features and a few dense ones. The first dense weight is the intercept."""

    sparse: np.ndarray
    dense: np.ndarray

    def probabilities(self, features: SparseRows, dense: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return _sigmoid(features.times(self.sparse) + dense @ self.dense)


def fit_logistic(
    features: SparseRows, dense: np.ndarray, target: np.ndarray, train_mask: np.ndarray
) -> LinearModel:
    """Fit a binary classifier on the rows in ``train_mask``. With no rows, it predicts 0.5."""
    positive_rate = (target[train_mask].sum() + 0.5) / (train_mask.sum() + 1)
    pos_counts, neg_counts = (
        np.bincount(
            features.column[(train_mask & class_mask)[features.row]],
            minlength=features.n_columns,
        )
        for class_mask in (target, ~target)
    )
    log_ratio = np.log(
        (pos_counts / positive_rate + _PRIOR_ROWS)
        / (neg_counts / (1 - positive_rate) + _PRIOR_ROWS)
    )
    is_selected = np.abs(log_ratio) >= _MIN_LOG_RATIO
    entries = np.flatnonzero(train_mask[features.row] & is_selected[features.column])
    column = features.column[entries]
    n_selected = int(is_selected.sum())
    scaled = SparseRows(
        features.row[entries],
        (np.cumsum(is_selected) - 1)[column],
        features.value[entries] * log_ratio[column],
        features.n_rows,
        n_selected,
    )
    weights = _minimize(
        lambda vector: scaled.times(vector[:n_selected]) + dense @ vector[n_selected:],
        lambda errors: np.concatenate(
            [scaled.transposed().times(errors), errors @ dense]
        ),
        target,
        train_mask / np.sqrt(np.where(target, positive_rate, 1 - positive_rate)),
    )
    sparse_weights = np.zeros(features.n_columns)
    sparse_weights[is_selected] = weights[:n_selected] * log_ratio[is_selected]
    return LinearModel(sparse_weights, weights[n_selected:])


def _minimize(
    matvec: Callable, rmatvec: Callable, target: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized log loss with Newton's method.

    ``matvec`` and ``rmatvec`` multiply a vector by the feature matrix and its transpose.
    """

    def loss(weights: np.ndarray) -> float:
        logits = matvec(weights)
        return (
            np.logaddexp(0, logits) - target * logits
        ) @ sample_weight + _L2_PENALTY * weights @ weights / 2

    weights = rmatvec(np.zeros(len(target)))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(matvec(weights))
        gradient = rmatvec((predicted - target) * sample_weight) + _L2_PENALTY * weights
        if np.abs(gradient).max() < _TOLERANCE:
            break
        curvature = predicted * (1 - predicted) * sample_weight
        step = _solve_conjugate_gradient(
            lambda v: rmatvec(curvature * matvec(v)) + _L2_PENALTY * v, gradient
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _solve_conjugate_gradient(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system, stopping at 10% of the initial residual norm."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 0.01 * rhs @ rhs:
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
