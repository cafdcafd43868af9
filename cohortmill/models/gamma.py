"""Gamma regression with the inverse link, for positive responses whose variance increases with the mean."""

import math
from collections.abc import Callable, Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from cohortmill.models.blocks import cached_blocks
from cohortmill.models.newton import Likelihood, maximise, run_searches
from cohortmill.models.terms import INTERCEPT, Fit, Terms, as_terms


def fit_gamma_models(
    df: DataFrame, response: str, models: Mapping[str, Terms]
) -> dict[str, Fit]:
    """Fit multiple gamma models with an intercept, each on the rows with a positive response and no missing terms."""
    terms = {name: as_terms([INTERCEPT, *model]) for name, model in models.items()}
    all_terms = as_terms(term for model in terms.values() for term in model)
    y = col(response)
    aggregated_df = (
        df.filter(y > 0)
        .groupBy(*[term.value().alias(f"x{i}") for i, term in enumerate(all_terms)])
        .agg(count("*"), F.sum(y), F.sum(y**2), F.sum(log(y)))
    )
    columns = {
        name: [all_terms.index(term) for term in model] for name, model in terms.items()
    }

    with cached_blocks(
        aggregated_df.toDF(*[f"c{i}" for i in range(len(aggregated_df.columns))])
    ) as blocks:

        def evaluate(
            summary_fn: Callable,
            requests: Mapping[str, np.ndarray],
            result_type: type | None = None,
        ) -> dict:
            def summarise_block(block: np.ndarray) -> dict:
                complete_rows = {
                    name: block[~np.isnan(block[:, columns[name]]).any(axis=1)]
                    for name in requests
                }
                return {
                    name: summary_fn(
                        rows[:, columns[name]], rows[:, -4:].T, requests[name]
                    )
                    for name, rows in complete_rows.items()
                    if len(rows)
                }

            return blocks.summarise(summarise_block, result_type)

        n, sum_y = blocks.summarise(
            lambda block: {"all": block[:, -4:-2].sum(axis=0)}
        ).get("all", (1, 1))
        searches = {
            name: maximise(model, np.eye(len(model))[0] * n / sum_y)
            for name, model in terms.items()
        }
        fits = run_searches(
            searches, lambda requests: evaluate(_likelihood, requests, Likelihood)
        )
        fit_stats = evaluate(
            _goodness_of_fit, {name: fit.coefficients for name, fit in fits.items()}
        )
    return {
        name: _with_dispersion(fit, *fit_stats[name]) if fit.is_usable else fit
        for name, fit in fits.items()
    }


def _likelihood(x: np.ndarray, sums: np.ndarray, beta: np.ndarray) -> Likelihood:
    """Compute the likelihood with unit dispersion. The maximising coefficients do not depend on the dispersion."""
    n, sum_y, *_ = sums
    rate = x @ beta
    return Likelihood(
        n @ np.log(rate) - sum_y @ rate,
        (n / rate - sum_y) @ x,
        (x.T * (n / rate**2)) @ x,
        n.sum(),
    )


def _goodness_of_fit(x: np.ndarray, sums: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Return the Pearson chi-square statistic, the deviance and the sum of the log responses."""
    n, sum_y, sum_y_squared, sum_log_y = sums
    rate = x @ beta
    pearson = sum_y_squared * rate**2 - 2 * sum_y * rate + n
    deviance = 2 * (sum_y * rate - n - sum_log_y - n * np.log(rate))
    return np.array([pearson.sum(), deviance.sum(), sum_log_y.sum()])


def _with_dispersion(
    fit: Fit, pearson: float, deviance: float, sum_log_y: float
) -> Fit:
    """Adjust the fit for dispersion: the Pearson estimate for standard errors, the mean deviance for the likelihood."""
    dof = fit.n - int(fit.estimable.sum())
    shape = fit.n / deviance if deviance > 0 else math.nan
    log_likelihood = (
        fit.n * (shape * math.log(shape) - shape - math.lgamma(shape) - 0.5) - sum_log_y
    )
    covariance = fit.covariance * (max(pearson, 0) / dof if dof else math.nan)
    return replace(
        fit,
        covariance=covariance,
        log_likelihood=float(log_likelihood),
        residual_df=dof,
    )
