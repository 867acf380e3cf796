"""Cumulative-link ordinal regression on sparse features.

The model is from McCullagh, "Regression Models for Ordinal Data" (1980). All grades share one
weight vector w and differ in their ordered thresholds: P(grade > k) = sigmoid(w.x - threshold[k]).
"""

from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.2


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that maximize the log-likelihood minus ``penalty * |w|**2 / 2``.

    ``labels`` must cover a contiguous range of integers from 0. The gaps between thresholds are
    fitted in log space, which keeps the thresholds ordered. Uses full-batch Adam because it copes
    well with features of very different frequencies.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    init_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    params = np.r_[
        np.zeros(features.n_columns),
        init_thresholds[:1],
        np.log(np.diff(init_thresholds)),
    ]
    if not len(init_thresholds):
        return params, init_thresholds

    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = _gradient(params, features, labels, penalty)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
    return _unpack_params(params, features.n_columns)


def _unpack_params(params: np.ndarray, n_weights: int) -> tuple[np.ndarray, np.ndarray]:
    return params[:n_weights], np.cumsum(
        np.r_[params[n_weights], np.exp(params[n_weights + 1 :])]
    )


def _gradient(
    params: np.ndarray, features: SparseMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    rows, columns, values, _, n_weights = features
    weights, thresholds = _unpack_params(params, n_weights)
    scores = features.times(weights)

    # This factorization is numerically stable in log space:
    # sigmoid(b) - sigmoid(a) = sigmoid(b) * sigmoid(-a) * (1 - exp(a - b))
    bounds = np.r_[-np.inf, thresholds, np.inf]
    gap_term = (1 / np.expm1(np.diff(bounds)))[labels]
    grad_upper = -sigmoid(scores - bounds[labels + 1]) - gap_term
    grad_lower = sigmoid(bounds[labels] - scores) + gap_term

    grad_weights = np.bincount(
        columns, values * -(grad_upper + grad_lower)[rows], n_weights
    )
    grad_thresholds = (
        np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
    )
    grad_log_gaps = (
        np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, np.diff(thresholds)]
    )
    return np.r_[grad_weights + penalty * weights, grad_log_gaps]
