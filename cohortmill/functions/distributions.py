"""Tail probabilities of test statistics. An undefined statistic (None or NaN) returns NaN."""

import math
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import count, islice

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from cohortmill.functions.values import as_column

# Critical values for 95% confidence intervals: standard normal, and chi-square with one degree of freedom.
Z_95 = 1.959964
CHI_SQUARE_95 = 3.841459

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-15

_PRECISION = 1e-15
_MAX_TERMS = 1_000_000


def apply_distribution_function(
    func: Callable[..., float], *columns: Column | str
) -> Column:
    """Apply a function from this module to a small table of test statistics as a pandas UDF. NaN becomes null."""

    def apply(*series: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(func, *(values.tolist() for values in series))), dtype="float64"
        )

    return pandas_udf(apply, "double")(
        *[as_column(column).cast("double") for column in columns]
    )


def _make_p_value_function(tail: Callable[..., float]) -> Callable[..., float]:
    @wraps(tail)
    def wrapper(statistic: float | None, *degrees_of_freedom: float | None) -> float:
        if (
            statistic is None
            or math.isnan(statistic)
            or not all(df and df > 0 for df in degrees_of_freedom)
        ):
            return math.nan
        p = tail(statistic, *degrees_of_freedom)
        return 0.0 if p < MIN_P_VALUE else min(p, 1.0)

    return wrapper


@_make_p_value_function
def normal_two_sided(z: float) -> float:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2))


@_make_p_value_function
def chi_square_upper(statistic: float, df: float) -> float:
    """Return the upper-tail probability of the chi-square distribution."""
    return _gamma_tail(df / 2, statistic / 2)


@_make_p_value_function
def f_upper(statistic: float, df_between: float, df_within: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    return _f_tail(statistic, df_between, df_within)


@_make_p_value_function
def t_two_sided(t: float, df: float) -> float:
    """Return P(|T| >= |t|) for Student's t distribution."""
    return _f_tail(t * t, 1, df)


@_make_p_value_function
def t_upper(t: float, df: float) -> float:
    """Return P(T >= t) for Student's t distribution."""
    one_sided_p = _f_tail(t * t, 1, df) / 2
    return one_sided_p if t > 0 else 1 - one_sided_p


@_make_p_value_function
def kolmogorov_upper(x: float) -> float:
    """Return the upper tail of the limiting Kolmogorov distribution, using the series that converges faster at x."""
    if x <= 0:
        return 1.0
    if x < 1:
        terms = (math.exp(-((k * math.pi / x) ** 2) / 8) for k in range(1, 12, 2))
        return 1 - math.sqrt(2 * math.pi) / x * sum(terms)
    return 2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 8))


def t_critical_95(df: float) -> float:
    """Return the critical t value for a two-sided 95% confidence interval."""
    return (
        bisect_decreasing(lambda t: t_two_sided(t, df), 0.05, 0.0, 1000.0)
        if df > 0
        else math.nan
    )


def bisect_decreasing(
    func: Callable[[float], float], target: float, low: float, high: float
) -> float:
    """Solve ``func(x) = target`` on [low, high] by bisection. The function must be decreasing."""
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) > target else (low, mid)
    return (low + high) / 2


def _gamma_tail(a: float, x: float) -> float:
    """Compute the regularised upper incomplete gamma function."""
    if x <= 0 or math.isinf(x):
        return float(x <= 0)
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        return prefactor / _continued_fraction(
            x + 1 - a, ((k * (a - k), x + 2 * k + 1 - a) for k in count(1))
        )
    term = total = 1 / a
    for k in count(1):
        term *= x / (a + k)
        total += term
        if term < total * _PRECISION:
            break
    return 1 - prefactor * total


def _f_tail(statistic: float, df_between: float, df_within: float) -> float:
    """Compute the upper tail of the F distribution using the regularised incomplete beta function."""
    if statistic <= 0 or math.isinf(statistic):
        return float(statistic <= 0)
    a, b = df_within / 2, df_between / 2
    odds = statistic * b / a
    if a > 1e6 * b:
        # The continued fraction loses precision here, while Bartlett's chi-square limit is accurate to full precision.
        return _gamma_tail(b, (a + (b - 1) / 2) * math.log1p(odds))
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if 1 / (1 + odds) < (a + 1) / (a + b + 2):
        return (
            prefactor / a / _continued_fraction(1.0, _beta_terms(a, b, 1 / (1 + odds)))
        )
    return 1 - prefactor / b / _continued_fraction(
        1.0, _beta_terms(b, a, odds / (1 + odds))
    )


def _log_beta(a: float, b: float) -> float:
    """Compute log B(a, b), using Stirling's series for large arguments to avoid cancellation between log-gammas."""
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    log_gamma_ratio = (
        small * math.log(large)
        + (large + small - 0.5) * math.log1p(small / large)
        - small
    )
    return math.lgamma(small) - log_gamma_ratio + small / (12 * large * (large + small))


def _beta_terms(a: float, b: float, x: float) -> Iterator[tuple[float, float]]:
    """Yield the terms of the incomplete beta function's continued fraction (Abramowitz and Stegun, 26.5.8)."""
    for m in count():
        yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
        yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate b0 + a1/(b1 + a2/(b2 + ...)) for terms (a, b) using Lentz's method."""
    tiny = 1e-300
    value, c, d = b0, b0, 0.0
    converged_steps = 0
    for a, b in islice(terms, _MAX_TERMS):
        c = b + a / c or tiny
        d = 1 / (b + a * d or tiny)
        value *= c * d
        converged_steps = converged_steps + 1 if abs(c * d - 1) < _PRECISION else 0
        if converged_steps == 2:
            break
    return value
