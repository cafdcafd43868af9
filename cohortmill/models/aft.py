"""Accelerated failure time (AFT) models: ln(time) = linear predictor + scale * error, with right censoring.

Spark ML has only the Weibull model, and no standard errors. All four error distributions here are log-concave,
so the log-likelihood is concave in (coefficients/scale, 1/scale). The optimiser uses that parameterisation.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import log

from cohortmill.functions.normal import log_normal_survival
from cohortmill.models.blocks import cached_blocks
from cohortmill.models.newton import Likelihood, maximise, run_searches
from cohortmill.models.terms import INTERCEPT, Fit, Term, Terms, as_terms

LOG_SCALE = Term("log_scale")

# The error's log density (log survival for a censored row), its first derivative, and its negated second derivative.
Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]


def _extreme_value(z: np.ndarray, died: np.ndarray) -> Derivatives:
    hazard = np.exp(z)
    return died * z - hazard, died - hazard, hazard


def _logistic(z: np.ndarray, died: np.ndarray) -> Derivatives:
    log_survival = -np.logaddexp(0, z)
    cdf = np.exp(z + log_survival)
    return (
        died * z + (1 + died) * log_survival,
        died - (1 + died) * cdf,
        (1 + died) * np.exp(z + 2 * log_survival),
    )


def _normal(z: np.ndarray, died: np.ndarray) -> Derivatives:
    value = -(z * z + math.log(2 * math.pi)) / 2
    slope = -z
    curvature = np.ones(len(z))
    censored = died == 0
    z_censored = z[censored]
    log_density = value[censored]
    log_survival = log_normal_survival(z_censored)
    hazard = np.exp(log_density - log_survival)
    value[censored], slope[censored], curvature[censored] = (
        log_survival,
        -hazard,
        hazard * (hazard - z_censored),
    )
    return value, slope, curvature


ERROR_DISTRIBUTIONS = {
    "exponential": _extreme_value,
    "weibull": _extreme_value,
    "loglogistic": _logistic,
    "lognormal": _normal,
}


def fit_aft_models(
    subjects: DataFrame,
    terms: Terms,
    distributions: Sequence[str] = tuple(ERROR_DISTRIBUTIONS),
) -> dict[str, Fit]:
    """Fit one model per distribution on the complete cases with a positive time, sharing passes over the data.

    The last term is the log scale, except in the exponential model, whose scale is fixed at 1. The
    likelihood is defined on time itself, not on log time.
    """
    terms = as_terms([INTERCEPT, *terms])
    feature_cols = [term.value().alias(f"x{i}") for i, term in enumerate(terms)]
    complete_cases = subjects.select(
        *feature_cols, log("time").alias("log_time"), "status"
    ).dropna()
    with cached_blocks(
        complete_cases.groupBy(*complete_cases.columns).count()
    ) as blocks:
        totals = blocks.summarise(_exposure)
        initial_params = np.zeros(len(terms))
        initial_params[0] = (
            math.log(totals["days"] / max(totals["deaths"], 1)) if totals else 0.0
        )
        fixed_scale = (terms, initial_params)
        free_scale = ((*terms, LOG_SCALE), np.append(initial_params, 1))
        searches = {
            name: maximise(*(fixed_scale if name == "exponential" else free_scale))
            for name in distributions
        }

        def evaluate(params_by_model: dict) -> dict:
            def summarise_block(block: np.ndarray) -> dict:
                return {
                    name: _likelihood(block, name, parameters)
                    for name, parameters in params_by_model.items()
                }

            return blocks.summarise(summarise_block, Likelihood)

        fits = run_searches(searches, evaluate)
    return {name: _to_time_scale(fit) for name, fit in fits.items()}


def _exposure(block: np.ndarray) -> dict[str, float]:
    log_time, died, count = block[:, -3:].T
    return {"days": count @ np.exp(log_time), "deaths": count @ died}


def _likelihood(
    block: np.ndarray, distribution: str, parameters: np.ndarray
) -> Likelihood:
    log_time, died, count = block[:, -3:].T
    design = np.column_stack([-block[:, :-3], log_time])
    n_free, deaths = len(parameters), count @ died
    parameters = parameters if n_free == design.shape[1] else np.append(parameters, 1.0)
    value, slope, curvature = ERROR_DISTRIBUTIONS[distribution](
        design @ parameters, died
    )
    gradient = (count * slope) @ design
    information = (design.T * (count * curvature)) @ design
    gradient[-1] += deaths / parameters[-1]
    information[-1, -1] += deaths / parameters[-1] ** 2
    log_likelihood = count @ (value - died * log_time) + deaths * np.log(parameters[-1])
    return Likelihood(
        log_likelihood,
        gradient[:n_free],
        information[:n_free, :n_free],
        count.sum(),
        deaths,
    )


def _to_time_scale(fit: Fit) -> Fit:
    """Convert (coefficients/scale, 1/scale) to (coefficients, log scale). The delta method is exact at a maximum."""
    if LOG_SCALE not in fit.terms or not fit.is_usable:
        return fit
    inverse_scale = fit.coefficients[-1]
    jacobian = np.eye(len(fit.terms)) / inverse_scale
    jacobian[:, -1] = -fit.coefficients / inverse_scale**2
    return replace(
        fit,
        coefficients=np.append(
            fit.coefficients[:-1] / inverse_scale, -math.log(inverse_scale)
        ),
        covariance=jacobian @ fit.covariance @ jacobian.T,
        estimable=fit.estimable & fit.estimable[-1],
    )
