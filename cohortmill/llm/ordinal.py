"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

P(grade > k) = sigmoid(score - threshold k). All grades share the same weights and the thresholds are increasing, so
the grade probabilities are never negative.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 2000
_LBFGS_HISTORY_SIZE = 20
_TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.row, self.value * weights[self.column], self.shape[0]
        ).astype(np.float64)

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.column, self.row, self.value, self.shape[::-1])


def fit_cumulative_logit(
    features: SparseRows, levels: np.ndarray, l2_penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the log-likelihood minus ``l2_penalty @ weights**2 / 2``.

    ``levels`` must be zero-based class labels with no gaps and at least two distinct values.
    """
    n_features = features.shape[1]
    n_thresholds = levels.max()

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Thresholds after the first are parameterized as log gaps, which keeps them ordered without a constraint.
        gaps = np.exp(parameters[n_features + 1 :].clip(-30, 30))
        return (
            parameters[:n_features],
            parameters[n_features] + np.cumsum([0, *gaps]),
            gaps,
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack(parameters)
        score = features.times(weights)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        # Use sigmoid(b) - sigmoid(a) = sigmoid(b) * sigmoid(-a) * (1 - exp(a - b)) to avoid catastrophic cancellation.
        lower_loss = np.logaddexp(0, bounds[levels] - score)
        upper_loss = np.logaddexp(0, score - bounds[levels + 1])
        inner_counts = np.bincount(levels)[1:-1]
        gap_factors = -np.expm1(-gaps)
        loss = (
            lower_loss.sum()
            + upper_loss.sum()
            - inner_counts @ np.log(gap_factors)
            + l2_penalty @ weights**2 / 2
        )
        prob_below = -np.expm1(-lower_loss)
        prob_above = -np.expm1(-upper_loss)
        threshold_grad = (
            np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = (
            grad_suffix_sums[1:] - inner_counts * np.exp(-gaps) / gap_factors
        ) * gaps
        weight_grad = (
            features.transposed().times(prob_above - prob_below) + l2_penalty * weights
        )
        return loss, np.concatenate([weight_grad, grad_suffix_sums[:1], log_gap_grad])

    return unpack(_minimise(loss_and_gradient, np.zeros(n_features + n_thresholds)))[:2]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` from the starting point ``x`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
        if -gradient @ step <= _TOLERANCE * loss:
            return x
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    raise ArithmeticError(
        f"the ordinal regression did not converge in {_MAX_ITERATIONS} steps"
    )
