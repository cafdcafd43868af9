"""Logistic regression by unpenalised maximum likelihood.

Spark ML fits one model at a time and has no profile-likelihood intervals. Model selection, cross-validation and
multiple imputation need dozens of fits on the same rows, so this module shares each pass over the data between them.
"""

import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, log1p, sqrt

from cohortmill.functions.values import flag
from cohortmill.models.blocks import Blocks, cached_blocks
from cohortmill.models.newton import (
    Likelihood,
    Search,
    maximise,
    profile_bound,
    run_searches,
)
from cohortmill.models.terms import INTERCEPT, Fit, Term, Terms, as_terms


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability (inverse logit)."""
    return 1 / (1 + exp(-log_odds))


def logistic_residuals(label: Column, log_odds: Column) -> dict[str, Column]:
    """Return the fitted probability and response, working and deviance residuals, numerically stable near 0 and 1."""
    sign = 2 * label - 1
    odds_against = exp(-sign * log_odds)
    return {
        "predicted": probability(log_odds),
        "residual": sign * probability(-sign * log_odds),
        "working_residual": sign * (1 + odds_against),
        "deviance_residual": sign * sqrt(2 * log1p(odds_against)),
    }


@dataclass(frozen=True)
class ModelSpec:
    """A model's terms (excluding the intercept), with an optional subset name and a similar fit to warm-start from."""

    terms: Terms
    subset: Hashable = None
    near: Fit | None = None


@dataclass(frozen=True)
class LogisticData:
    """Cached row and event counts, grouped by term values and subset membership."""

    blocks: Blocks
    position: Mapping[Hashable, int]

    def fit(self, models: Mapping[Hashable, ModelSpec]) -> dict[Hashable, Fit]:
        """Fit each model on the rows of its subset with no missing values in its terms."""
        searches, designs = {}, {}
        for key, model in models.items():
            terms = as_terms([INTERCEPT, *model.terms])
            warm_start = (
                dict(zip(model.near.terms, np.nan_to_num(model.near.estimates)))
                if model.near
                else {}
            )
            searches[key] = maximise(
                terms, np.array([warm_start.get(term, 0.0) for term in terms])
            )
            designs[key] = terms, model.subset
        return self._run(searches, designs)

    def profile_intervals(self, fit: Fit) -> dict[Term, tuple[float, float]]:
        """Return 95% profile-likelihood intervals for a model fitted on all rows, with NaN for non-estimable terms."""
        keys = [
            (index, sign)
            for index in np.flatnonzero(fit.estimable).tolist()
            for sign in (-1, 1)
        ]
        bounds = self._run(
            {key: profile_bound(fit, *key) for key in keys},
            dict.fromkeys(keys, (fit.terms, None)),
        )
        return {
            term: (bounds.get((index, -1), math.nan), bounds.get((index, 1), math.nan))
            for index, term in enumerate(fit.terms)
        }

    def _run(
        self, searches: Mapping[Hashable, Search], designs: Mapping[Hashable, tuple]
    ) -> dict:
        layout = {
            key: (
                [self.position[term] for term in terms],
                self.position[INTERCEPT if subset is None else subset],
            )
            for key, (terms, subset) in designs.items()
        }

        def evaluate(requests: dict) -> dict:
            def summarise_block(block: np.ndarray) -> dict:
                likelihoods = {
                    key: _likelihood(block, *layout[key], beta)
                    for key, beta in requests.items()
                }
                return {
                    key: likelihood
                    for key, likelihood in likelihoods.items()
                    if likelihood.n
                }

            return self.blocks.summarise(summarise_block, Likelihood)

        return run_searches(searches, evaluate)


def _likelihood(
    block: np.ndarray, term_indices: Sequence[int], subset_index: int, beta: np.ndarray
) -> Likelihood:
    values = block.T[[*term_indices, -2, -1]]
    row_mask = (block[:, subset_index] == 1) & ~np.isnan(values.sum(axis=0))
    values = values if row_mask.all() else values.compress(row_mask, axis=1)
    x, (trials, events) = values[:-2], values[-2:]
    log_odds = beta @ x
    log_normaliser = np.log1p(np.exp(-np.abs(log_odds)))
    log_p = np.minimum(log_odds, 0) - log_normaliser
    log_q = np.minimum(-log_odds, 0) - log_normaliser
    p, q = np.exp(log_p), np.exp(log_q)
    return Likelihood(
        value=events @ log_p + (trials - events) @ log_q,
        gradient=x @ (events * q - (trials - events) * p),
        information=(x * (trials * p * q)) @ x.T,
        n=trials.sum(),
        events=events.sum(),
    )


@contextmanager
def logistic_data(
    rows: DataFrame,
    label: str,
    terms: Terms,
    subsets: Mapping[Hashable, Column] | None = None,
) -> Iterator[LogisticData]:
    """Aggregate and cache rows with a 0/1 label for fitting models on the given terms and named subsets."""
    group_cols = {term: term.value() for term in as_terms([INTERCEPT, *terms])}
    group_cols |= {name: flag(condition) for name, condition in (subsets or {}).items()}
    aggregated_df = (
        rows.dropna(subset=[label])
        .groupBy(
            *[column.alias(f"x{i}") for i, column in enumerate(group_cols.values())]
        )
        .agg(count("*").alias("trials"), F.sum(label).alias("events"))
    )
    with cached_blocks(aggregated_df) as blocks:
        yield LogisticData(blocks, {key: i for i, key in enumerate(group_cols)})


def fit_logistic_models(
    rows: DataFrame, label: str, models: Mapping[Hashable, Terms]
) -> dict[Hashable, Fit]:
    """Fit multiple logistic models with an intercept, each on the rows with no missing values in its terms."""
    with logistic_data(
        rows, label, [term for terms in models.values() for term in terms]
    ) as data:
        return data.fit({name: ModelSpec(terms) for name, terms in models.items()})


def logistic_by_subset(
    rows: DataFrame, label: str, terms: Terms, subsets: Mapping[Hashable, Column]
) -> dict[Hashable, Fit]:
    """Fit the same logistic model on each named subset of the rows."""
    with logistic_data(rows, label, terms, subsets) as data:
        return data.fit({name: ModelSpec(terms, name) for name in subsets})


def logistic(rows: DataFrame, label: str, terms: Terms) -> Fit:
    """Fit a single logistic model with an intercept."""
    return fit_logistic_models(rows, label, {"model": terms})["model"]
