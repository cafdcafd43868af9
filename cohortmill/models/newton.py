"""Newton's method for concave log-likelihoods, batching multiple searches into each pass over the data.

A search is a generator that yields candidate coefficients and receives the likelihood evaluated at them.
"""

import math
import warnings
from collections.abc import Callable, Generator, Hashable, Mapping
from dataclasses import astuple, dataclass, replace
from typing import Any

import numpy as np

from cohortmill.functions.distributions import CHI_SQUARE_95
from cohortmill.models.terms import Fit, Term

_MAX_PASSES = 100

# Convergence threshold for the gain: the squared size of the next step, measured in standard errors.
_GAIN_TOLERANCE = 1e-15

# A column is collinear with the preceding columns if its unexplained fraction of information is below this.
_COLLINEARITY_TOLERANCE = 1e-11


class ConvergenceWarning(RuntimeWarning):
    """A search reached the iteration limit without converging. Its result is reported as null."""


@dataclass(frozen=True)
class Likelihood:
    """A log-likelihood with its gradient and information matrix, additive over disjoint sets of rows."""

    value: float
    gradient: np.ndarray
    information: np.ndarray
    n: float
    events: float = 0.0

    def __add__(self, other: "Likelihood") -> "Likelihood":
        return Likelihood(
            *(a + b for a, b in zip(vars(self).values(), vars(other).values()))
        )

    def is_finite(self) -> bool:
        """Return whether all components are finite. Extreme coefficients can cause overflow."""
        return all(np.isfinite(component).all() for component in astuple(self))

    def noise(self) -> float:
        """Return the tolerance below which changes in ``value`` are indistinguishable from floating-point error."""
        return 1e-10 + 1e-13 * abs(self.value)


Search = Generator[np.ndarray, Likelihood | None, Any]


def run_searches(
    searches: Mapping[Hashable, Search], evaluate: Callable[[dict], dict]
) -> dict:
    """Run all searches to completion in lockstep. ``evaluate`` handles all pending requests in a single pass."""
    requests = {key: next(search) for key, search in searches.items()}
    results = {}
    while requests:
        likelihoods = evaluate(requests)
        next_requests = {}
        for key in requests:
            try:
                next_requests[key] = searches[key].send(likelihoods.get(key))
            except StopIteration as stop:
                results[key] = stop.value
        requests = next_requests
    return {key: results[key] for key in searches}


def independent_columns(information: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that have nonzero information and are linearly independent of earlier ones."""
    residual = information.astype(float)
    is_independent = np.zeros(len(residual), dtype=bool)
    for j in range(len(residual)):
        if (
            information[j, j] > 0
            and residual[j, j] > _COLLINEARITY_TOLERANCE * information[j, j]
        ):
            is_independent[j] = True
            residual = residual - np.outer(residual[j], residual[j] / residual[j, j])
    return is_independent


def invert(information: np.ndarray, free_mask: np.ndarray) -> np.ndarray:
    """Invert the information submatrix of the free coefficients, leaving all other entries zero."""
    block = np.ix_(free_mask, free_mask)
    scale = 1 / np.sqrt(np.maximum(np.diag(information)[free_mask], 1e-150))
    eigenvalues, eigenvectors = np.linalg.eigh(
        information[block] * np.outer(scale, scale)
    )
    inverse = np.zeros(information.shape)
    inverse[block] = (
        (eigenvectors / np.maximum(eigenvalues, 1e-15))
        @ eigenvectors.T
        * np.outer(scale, scale)
    )
    return inverse


def empty_fit(terms: tuple[Term, ...]) -> Fit:
    """Return a placeholder fit for a model with no rows."""
    n_terms = len(terms)
    return Fit(
        terms,
        np.zeros(n_terms),
        np.zeros((n_terms, n_terms)),
        np.zeros(n_terms, dtype=bool),
        math.nan,
        0,
    )


def maximise(terms: tuple[Term, ...], start: np.ndarray) -> Search:
    """Maximise the log-likelihood using Newton's method with step halving.

    Returns the ``Fit``. If the iteration limit is reached, it is marked as not converged and has no estimates.
    """
    beta = start
    current = yield beta
    if current is None or not current.is_finite():
        return empty_fit(terms)
    free_mask = independent_columns(current.information)
    previous_gain, step_size = math.inf, 1.0
    for _ in range(_MAX_PASSES):
        covariance = invert(current.information, free_mask)
        step = covariance @ current.gradient
        gain = abs(current.gradient @ step)
        if gain < _GAIN_TOLERANCE or max(gain, previous_gain) < current.noise():
            break
        candidate = yield beta + step_size * step
        if candidate.is_finite() and candidate.value >= current.value - current.noise():
            beta = beta + step_size * step
            current = candidate
            previous_gain = gain
            step_size = 1.0
        else:
            step_size /= 2
    else:
        warnings.warn(
            f"the model of {', '.join(term.name for term in terms)} did not converge",
            ConvergenceWarning,
        )
        return replace(
            empty_fit(terms),
            n=int(current.n),
            events=int(current.events),
            converged=False,
        )
    estimable = free_mask & ~_is_diverging(beta, step, gain, covariance)
    return Fit(
        terms,
        beta,
        covariance,
        estimable,
        float(current.value),
        int(current.n),
        int(current.events),
    )


def _is_diverging(
    beta: np.ndarray, step: np.ndarray, gain: float, covariance: np.ndarray
) -> np.ndarray:
    """Flag coefficients that keep changing despite negligible gain. Near a finite maximum, steps tend to zero."""
    is_large_step = np.abs(step) > 1e-3 * np.abs(beta)
    exceeds_noise = step**2 > 1e-8 * gain * np.diag(covariance)
    return is_large_step & exceeds_noise & (gain >= _GAIN_TOLERANCE)


def profile_bound(fit: Fit, index: int, sign: int) -> Search:
    """Find the lower (sign -1) or upper (sign +1) bound of a coefficient's 95% profile-likelihood interval.

    Following Venzon and Moolgavkar (1988), each step moves all coefficients to the bound of the local quadratic
    approximation. This takes a few passes, whereas refitting over a grid would take dozens. Returns NaN if no bound
    is found.
    """
    target = fit.log_likelihood - CHI_SQUARE_95 / 2
    free_mask = np.diag(fit.covariance) > 0
    std_error = math.sqrt(fit.covariance[index, index])
    beta = fit.coefficients
    step = sign * math.sqrt(CHI_SQUARE_95) / std_error * fit.covariance[index]
    for _ in range(_MAX_PASSES):
        current = yield beta + step
        if not current.is_finite() or current.value < target - CHI_SQUARE_95:
            step = step / 2
            continue
        beta = beta + step
        covariance = invert(current.information, free_mask)
        newton_step = covariance @ current.gradient
        target_gap = max(
            current.value + current.gradient @ newton_step / 2 - target, 0.0
        )
        step = (
            newton_step
            + sign
            * math.sqrt(2 * target_gap / covariance[index, index])
            * covariance[index]
        )
        if abs(step @ current.information @ step) < 100 * current.noise():
            return float(beta[index] + step[index])
    warnings.warn(
        f"the profile interval of {fit.terms[index].name} did not converge",
        ConvergenceWarning,
    )
    return math.nan
