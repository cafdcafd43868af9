"""Exact inference on a 2x2 contingency table with cells n11, n10, n01 and n00, conditional on its margins.

Only counts in a window around the distribution's centre are evaluated. The probability mass outside the window is
negligible at double precision, and the cost grows with the square root of the table's total.
"""

import math

import numpy as np

from cohortmill.functions.distributions import MIN_P_VALUE, bisect_decreasing

_WINDOW_STD_DEVS = 13
_WINDOW_COUNTS = 80

# Tables whose probabilities differ by less than this factor are treated as equally likely.
_LIKELIHOOD_TOLERANCE_FACTOR = 1 + 1e-7

Cells = tuple[int, int, int, int]


def exact_p_values(cells: Cells) -> tuple[float, float]:
    """Return the two-sided p-values of Fisher's exact test and the mid-p test."""
    n11, n10, n01, _ = cells
    total = max(sum(cells), 1)
    expected = (n11 + n10) * (n11 + n01) / total
    variance = expected * (1 - (n11 + n10) / total) * (1 - (n11 + n01) / total)
    offsets, log_weights = _log_weights(
        cells, round(expected) - n11, math.sqrt(variance)
    )
    pmf = _normalise_log_weights(log_weights)
    observed_prob = pmf[offsets == 0].sum()
    fisher_p = pmf[pmf <= observed_prob * _LIKELIHOOD_TOLERANCE_FACTOR].sum()
    mid_p = 2 * min(pmf[offsets < 0].sum(), pmf[offsets > 0].sum()) + observed_prob
    return tuple(
        0.0 if p < MIN_P_VALUE else min(float(p), 1.0) for p in (fisher_p, mid_p)
    )


def median_unbiased_odds_ratio(cells: Cells) -> tuple[float, float, float]:
    """Return the median-unbiased odds ratio and its 95% mid-p confidence interval, or NaNs if any cell is zero."""
    if min(cells) == 0:
        return math.nan, math.nan, math.nan
    n11, n10, n01, n00 = cells
    sample_log_odds_ratio = math.log(n11 * n00 / (n10 * n01))
    std_error = math.sqrt(sum(1 / cell for cell in cells))
    offsets, log_weights = _log_weights(cells, 0, 1.25 / std_error)
    lower_tail_weights = (offsets < 0) + 0.5 * (offsets == 0)

    def compute_mid_p(log_odds_ratio: float) -> float:
        return (
            _normalise_log_weights(log_weights + offsets * log_odds_ratio)
            @ lower_tail_weights
        )

    bounds = (
        sample_log_odds_ratio - 10 * std_error,
        sample_log_odds_ratio + 10 * std_error,
    )
    return tuple(
        math.exp(bisect_decreasing(compute_mid_p, level, *bounds))
        for level in (0.5, 0.975, 0.025)
    )


def _log_weights(
    cells: Cells, centre: int, std_dev: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feasible n11 offsets around ``centre`` and their unnormalised log-probabilities at odds ratio 1."""
    n11, n10, n01, n00 = cells
    half_width = int(_WINDOW_STD_DEVS * std_dev) + _WINDOW_COUNTS
    offsets = np.arange(
        max(-n11, -n00, centre - half_width), min(n10, n01, centre + half_width) + 1
    )
    k = offsets[:-1].astype(float)
    ratios = (n10 - k) * (n01 - k) / ((n11 + k + 1) * (n00 + k + 1))
    return offsets, np.concatenate([[0.0], np.cumsum(np.log(ratios))])


def _normalise_log_weights(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()
