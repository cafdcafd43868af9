"""Efron's partial likelihood, computed from aggregates per day of follow-up.

Each task pre-aggregates its subjects by day, so the size of the merged result is bounded by the length of follow-up.

A subject's risk is its weight times exp(x'beta). Consider a day with d deaths whose risks sum to D, while the
survivors' risks sum to S. Efron's method gives that day d terms, with denominators v = S + D * m/d for m = 1 .. d.
In each term, the risk-weighted mean of x (or of xx') can be written as

    death_mean + excess / v,

where ``death_mean`` is that mean among the deaths, and ``excess`` is the survivors' sum minus S times ``death_mean``.
Only v differs between the terms. A day's contribution to the likelihood, score and information therefore follows from
the sums of log v, 1/v and 1/v^2, at a cost independent of the number of tied deaths.
"""

from dataclasses import dataclass

import numpy as np

from cohortmill.models.newton import Likelihood

# Number of terms per day that are summed exactly. The rest are smooth enough for the Euler-Maclaurin formula.
_EXACT_TERMS = 32

# A variance below this fraction of the mean square is treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class DailySums:
    """Sums over subjects, grouped by exit day and status (encoded as 2 * day + status).

    With z = (1, x), each row holds the subject count, then weight * z, then the upper triangle of risk * zz'.
    """

    exits: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, outcome: np.ndarray, x: np.ndarray, beta: np.ndarray) -> "DailySums":
        """Aggregate (time, status, count, total weight) rows and their covariates. Rows must be sorted by time and status."""
        time, status, count, weight = outcome.T
        z = np.vstack([np.ones(len(x)), x.T])
        row_idx, col_idx = np.triu_indices(len(z))
        products = (z * (weight * np.exp(x @ beta)))[row_idx] * z[col_idx]
        return cls(
            *_sum_runs(2 * time + status, np.vstack([count, z * weight, products]).T)
        )

    def __add__(self, other: "DailySums") -> "DailySums":
        exits = np.concatenate([self.exits, other.exits])
        order = np.argsort(exits, kind="stable")
        return DailySums(
            *_sum_runs(exits[order], np.concatenate([self.sums, other.sums])[order])
        )


def efron_sums(
    surviving_risk: np.ndarray, dying_risk: np.ndarray, deaths: np.ndarray
) -> np.ndarray:
    """Sum log v, 1/v and 1/v^2 per day, where v = surviving_risk + dying_risk * m/deaths for m = 1 .. deaths."""
    step = dying_risk / deaths
    m = np.arange(1, _EXACT_TERMS + 1)[:, None]
    v = surviving_risk + m * step
    exact_sums = np.where(m <= deaths, [np.log(v), 1 / v, v**-2], 0).sum(axis=1)

    n_remaining = np.maximum(deaths - _EXACT_TERMS, 0)
    low = surviving_risk + (_EXACT_TERMS + 0.5) * step
    high = low + n_remaining * step
    inverse_integral = np.log1p(n_remaining * step / low) / step
    integrals = np.array(
        [
            n_remaining * (np.log(high) - 1) + low * inverse_integral,
            inverse_integral,
            n_remaining / low / high,
        ]
    )

    def compute_correction(endpoint: np.ndarray) -> np.ndarray:
        r = step / endpoint
        first_derivatives = np.array([r, -r / endpoint, -2 * r / endpoint**2])
        third_derivatives = np.array(
            [2 * r**3, -6 * r**3 / endpoint, -24 * r**3 / endpoint**2]
        )
        return 7 / 5760 * third_derivatives - first_derivatives / 24

    return exact_sums + integrals + (compute_correction(high) - compute_correction(low))


class RiskSets:
    """Likelihood contributions of each day with deaths, and the derived quantities for tests and residuals."""

    def __init__(self, daily: DailySums, beta: np.ndarray):
        # Sort deaths first within each day, because subjects censored that day are still in the risk set.
        order = np.lexsort((-daily.exits, daily.exits // 2))
        self.beta = beta
        self.days = daily.exits[order] // 2
        self.is_death = daily.exits[order] % 2 == 1
        exit_sums = daily.sums[order]
        at_risk_sums = np.cumsum(exit_sums[::-1], axis=0)[::-1]
        remaining_sums = np.pad(at_risk_sums[1:], ((0, 1), (0, 0)))
        self.n = at_risk_sums[0, 0]

        # All arrays below have one entry per day with deaths.
        self.deaths, weighted_sums, death_moments = _unpack_daily_sums(
            exit_sums[self.is_death], len(beta) + 1
        )
        n_survivors, _, survivor_moments = _unpack_daily_sums(
            remaining_sums[self.is_death], len(beta) + 1
        )
        self.at_risk = self.deaths + n_survivors
        self.mean_weight = weighted_sums[:, 0] / self.deaths
        self.weighted_x = weighted_sums[:, 1:]
        self.dying_risk = death_moments[:, 0, 0]
        self.surviving_risk = survivor_moments[:, 0, 0]
        self.logs, self.inverses, inverse_squares = efron_sums(
            self.surviving_risk, self.dying_risk, self.deaths
        )

        death_mean = _scale_by_day(death_moments, 1 / self.dying_risk)
        excess = survivor_moments - _scale_by_day(death_mean, self.surviving_risk)
        death_mean_x = death_mean[:, 0, 1:]
        excess_x = excess[:, 0, 1:]
        summed_means = _scale_by_day(death_mean, self.deaths) + _scale_by_day(
            excess, self.inverses
        )
        # Sums over each day's terms of the mean of x, the mean of xx', and the mean of x divided by v.
        self.means = summed_means[:, 0, 1:]
        self.mean_squares = summed_means[:, 1:, 1:]
        self.drifts = _scale_by_day(death_mean_x, self.inverses) + _scale_by_day(
            excess_x, inverse_squares
        )

        variances = (
            self.mean_squares
            - _outer(death_mean_x, self.means)
            - _outer(excess_x, self.drifts)
        )
        self.scores = self.weighted_x - _scale_by_day(self.means, self.mean_weight)
        self.information = _scale_by_day(variances, self.mean_weight)

    def likelihood(self) -> Likelihood:
        """Return the partial likelihood. A covariate that is constant in every risk set gets exactly zero information."""
        information = self.information.sum(axis=0)
        tolerance = _VARIANCE_TOLERANCE * _scale_by_day(
            self.mean_squares, self.mean_weight
        ).sum(axis=0)
        has_variance = np.diag(information) > np.diag(tolerance)
        gradient = self.scores.sum(axis=0) * has_variance
        information = information * np.outer(has_variance, has_variance)
        return Likelihood(
            self._value(), gradient, information, self.n, self.deaths.sum()
        )

    def with_time_trends(self) -> Likelihood:
        """Return the likelihood with a time interaction added for each covariate, at coefficient 0.

        Time is transformed to 1 - S(t-), where S is the Kaplan-Meier estimate.
        """
        factors = np.stack([np.ones(len(self.deaths)), self._km_time()])
        gradient = (factors @ self.scores).ravel()
        information = np.einsum("at,bt,tij->aibj", factors, factors, self.information)
        return Likelihood(
            self._value(), gradient, information.reshape(len(gradient), -1), self.n
        )

    def residual_table(self) -> dict[str, np.ndarray]:
        """Return a lookup table, keyed by time and status, for computing residuals from a subject's covariates.

        ``hazard`` is the cumulative baseline hazard, ``drift<j>`` is the same sum weighted by the risk-set means of
        covariate j, and ``mean<j>`` is that covariate's expected value for a death on that day. ``km_time`` is
        1 - S(t-) at a death.
        """
        table = {
            "time": self.days.astype("int64"),
            "status": self.is_death.astype("int64"),
        }
        table["hazard"] = self._borne(self.inverses, self.deaths)
        table["km_time"] = self._per_exit(self._km_time())
        for j, (drifts, means) in enumerate(zip(self.drifts.T, self.means.T)):
            table |= {
                f"drift{j}": self._borne(drifts, means),
                f"mean{j}": self._per_exit(means / self.deaths),
            }
        return table

    def _km_time(self) -> np.ndarray:
        return 1 - np.cumprod(np.append(1.0, 1 - self.deaths / self.at_risk))[:-1]

    def _value(self) -> float:
        return self.weighted_x.sum(axis=0) @ self.beta - self.mean_weight @ self.logs

    def _borne(self, sums_over_v: np.ndarray, raw_sums: np.ndarray) -> np.ndarray:
        """Accumulate a quantity over a subject's time at risk, given its daily sums with and without the 1/v factor."""
        # On the day of death, a subject is at risk for only a fraction (v - S)/D of each term.
        death_day_sums = (
            raw_sums - self.surviving_risk * sums_over_v
        ) / self.dying_risk
        cumulative_sums = np.cumsum(self._per_exit(self.mean_weight * sums_over_v))
        return cumulative_sums + self._per_exit(
            self.mean_weight * (death_day_sums - sums_over_v)
        )

    def _per_exit(self, per_death_day: np.ndarray) -> np.ndarray:
        values = np.zeros(len(self.days))
        values[self.is_death] = per_death_day
        return values


def _sum_runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of ``values`` within each run of consecutive equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=np.nan))
    return keys[starts], np.add.reduceat(values, starts)


def _unpack_daily_sums(
    sums: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ``DailySums`` rows into counts, weighted sums and full symmetric risk * zz' matrices."""
    packed_idx = np.zeros((size, size), dtype=int)
    packed_idx[np.triu_indices(size)] = np.arange(1 + size, sums.shape[1])
    return (
        sums[:, 0],
        sums[:, 1 : 1 + size],
        sums[:, np.maximum(packed_idx, packed_idx.T)],
    )


def _scale_by_day(daily_values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each day's vector or matrix by that day's factor."""
    return (daily_values.T * factors).T


def _outer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, :, None] * right[:, None, :]
