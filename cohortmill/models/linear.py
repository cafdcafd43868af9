"""Least-squares regression and PCA, based on means and cross-products computed in a single pass."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide

from cohortmill.models.blocks import Blocks
from cohortmill.models.newton import independent_columns, invert, empty_fit
from cohortmill.models.terms import INTERCEPT, Fit, Term, Terms, as_terms

# Loadings of smaller magnitude are floating-point noise, and are reported as 0.
_MIN_LOADING = 1e-9


@dataclass(frozen=True)
class Moments:
    """Row count, column means and centred cross-products. Moments of disjoint row sets can be merged with ``+``."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> "Moments":
        """Compute the moments of a non-empty block. A constant column has a scatter of exactly 0."""
        mean = block[0] + (block - block[0]).mean(axis=0)
        centred = block - mean
        return cls(len(block), mean, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )


def compute_moments(
    df: DataFrame, values: Sequence[Column], subsets: Mapping[str, Column]
) -> dict[str, Moments]:
    """Compute the moments of ``values`` for each named subset, excluding rows where any value is null."""
    n_values = len(values)
    subset_names = list(subsets)
    columns = [
        column.cast("double").alias(f"c{i}")
        for i, column in enumerate([*values, *subsets.values()])
    ]

    def summarise_block(block: np.ndarray) -> dict[str, Moments]:
        complete = block[~np.isnan(block[:, :n_values]).any(axis=1)]
        by_subset = {
            name: complete[complete[:, n_values + i] == 1, :n_values]
            for i, name in enumerate(subset_names)
        }
        return {name: Moments.of(rows) for name, rows in by_subset.items() if len(rows)}

    moments = Blocks(df.select(*columns)).summarise(summarise_block, Moments)
    return {
        name: moments.get(
            name, Moments(0, np.zeros(n_values), np.zeros((n_values, n_values)))
        )
        for name in subset_names
    }


@dataclass(frozen=True)
class LeastSquares:
    """A fitted linear model with an intercept, plus the statistics needed for regression diagnostics."""

    fit: Fit
    residual_squares: float
    r_squared: float
    term_means: np.ndarray
    inverse_scatter: np.ndarray

    @classmethod
    def solve(cls, terms: Sequence[Term], moments: Moments) -> "LeastSquares":
        """Fit the model from the joint moments of the terms and the response, which must be the last column."""
        means = moments.mean[:-1]
        sxx = moments.scatter[:-1, :-1]
        sxy = moments.scatter[-1, :-1]
        syy = moments.scatter[-1, -1]
        independent = independent_columns(sxx)
        inverse = invert(sxx, independent)
        if moments.n == 0:
            return cls(
                empty_fit((INTERCEPT, *terms)), math.nan, math.nan, means, inverse
            )
        slopes = inverse @ sxy
        rss = max(float(syy - slopes @ sxy), 0.0)
        dof = moments.n - 1 - int(independent.sum())
        uncentre = np.vstack([-means, np.eye(len(terms))])
        unscaled_cov = uncentre @ inverse @ uncentre.T
        unscaled_cov[0, 0] += 1 / moments.n
        fit = Fit(
            terms=(INTERCEPT, *terms),
            coefficients=np.append(moments.mean[-1] - slopes @ means, slopes),
            covariance=unscaled_cov * (rss / dof if dof > 0 else math.nan),
            estimable=np.append(True, independent),
            log_likelihood=(
                -moments.n / 2 * (math.log(2 * math.pi * rss / moments.n) + 1)
                if rss
                else math.nan
            ),
            n=moments.n,
            residual_df=dof,
        )
        return cls(fit, rss, float(1 - rss / syy) if syy else math.nan, means, inverse)

    def diagnostics(self, response: str) -> dict[str, Column]:
        """Return column expressions for the fitted value, residual, leverage and Cook's distance."""
        fit = self.fit
        centred = [
            term.value() - mean
            for term, mean in zip(fit.terms[1:], self.term_means.tolist())
        ]
        leverage = try_divide(lit(1.0), lit(fit.n))
        for x_i, weights in zip(centred, self.inverse_scatter.tolist()):
            leverage += x_i * sum(x_j * weight for x_j, weight in zip(centred, weights))
        residual = col(response) - fit.linear_predictor()
        variance = self.residual_squares / fit.residual_df if fit.residual_df else 0.0
        cooks_d = try_divide(
            residual**2 * leverage,
            int(fit.estimable.sum()) * variance * (1 - leverage) ** 2,
        )
        return {
            "predicted": fit.linear_predictor(),
            "residual": residual,
            "leverage": leverage,
            "cooks_d": cooks_d,
        }


def fit_least_squares_by_subset(
    df: DataFrame, response: str, terms: Terms, subsets: Mapping[str, Column]
) -> dict[str, LeastSquares]:
    """Fit the same linear model on the complete rows of each named subset in a single pass."""
    terms = as_terms(terms)
    moments_by_subset = compute_moments(
        df, [*(term.value() for term in terms), col(response)], subsets
    )
    return {
        name: LeastSquares.solve(terms, moments)
        for name, moments in moments_by_subset.items()
    }


def fit_least_squares(df: DataFrame, response: str, terms: Terms) -> LeastSquares:
    """Fit a linear model on the rows with no missing response or terms."""
    return fit_least_squares_by_subset(df, response, terms, {"all": lit(True)})["all"]


@dataclass(frozen=True)
class Component:
    """A principal component, with a column expression for its centred score."""

    loadings: dict[str, float]
    eigenvalue: float
    variance_share: float
    score: Column


def principal_components(
    df: DataFrame, columns: Sequence[str], n_components: int
) -> list[Component]:
    """Return the top components of the sample covariance, each signed so its largest absolute loading is positive."""
    moments = compute_moments(df, [col(name) for name in columns], {"all": lit(True)})[
        "all"
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter / max(moments.n - 1, 1))
    components = []
    for eigenvalue, vector in zip(
        eigenvalues[::-1][:n_components].tolist(), eigenvectors.T[::-1]
    ):
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        vector = np.where(np.abs(vector) < _MIN_LOADING, 0.0, vector)
        loadings = dict(zip(columns, vector.tolist()))
        score = sum(col(name) * loading for name, loading in loadings.items()) - float(
            vector @ moments.mean
        )
        variance_share = (
            eigenvalue / float(eigenvalues.sum()) if eigenvalues.sum() else math.nan
        )
        components.append(Component(loadings, eigenvalue, variance_share, score))
    return components
