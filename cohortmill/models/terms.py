"""Regression model terms and fitted coefficients."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, when

from cohortmill.functions.distributions import Z_95, normal_two_sided, t_two_sided
from cohortmill.operators.reshape import MAX_LEVELS, levels_of
from cohortmill.runtime import create_small_dataframe


@dataclass(frozen=True)
class Term:
    """A model term: a numeric column, an indicator for one level of a string column, or the intercept (no column)."""

    name: str
    column: str | None = None
    level: str | None = None

    def value(self) -> Column:
        """Return the term as a column expression, which is null where the source column is null."""
        if self.column is None:
            return lit(1.0)
        source = col(self.column)
        return (source if self.level is None else source == self.level).cast("double")


INTERCEPT = Term("intercept")

Terms = Sequence[Term | str]


def as_terms(terms: Iterable[Term | str]) -> tuple[Term, ...]:
    """Convert to deduplicated ``Term`` objects, treating strings as numeric column names."""
    return tuple(
        dict.fromkeys(
            term if isinstance(term, Term) else Term(term, term) for term in terms
        )
    )


def build_indicator_terms(
    df: DataFrame,
    column: str,
    baseline: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> list[Term]:
    """Dummy-encode the observed levels, omitting the baseline (the first level if unspecified or not in the data)."""
    levels = levels_of(df, column, max_levels)
    encoded_levels = (
        [level for level in levels if str(level) != baseline]
        if baseline in map(str, levels)
        else levels[1:]
    )
    return [Term(f"{column}_{level}", column, level) for level in encoded_levels]


def build_model_terms(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    baselines: Mapping[str, str],
) -> list[Term | str]:
    """Return the numeric variables plus indicator terms for the categorical levels observed in complete cases."""
    complete_df = df.dropna(subset=[*numeric, *categorical])
    return [
        *numeric,
        *(
            term
            for name in categorical
            for term in build_indicator_terms(complete_df, name, baselines.get(name))
        ),
    ]


def linear_predictor(coefficients: Iterable[tuple[Term, float]]) -> Column:
    """Build a native Spark expression for the sum of the terms multiplied by their coefficients."""
    return sum(
        (term.value() * float(coefficient) for term, coefficient in coefficients),
        lit(0.0),
    )


@dataclass(frozen=True)
class Fit:
    """A fitted model.

    A term is not ``estimable`` if it is collinear with earlier terms, or if its coefficient diverges to infinity
    (monotone likelihood). Its coefficient still gives correct predictions, but is reported as null.
    """

    terms: tuple[Term, ...]
    coefficients: np.ndarray
    covariance: np.ndarray
    estimable: np.ndarray
    log_likelihood: float
    n: int
    events: int = 0
    residual_df: int | None = None
    converged: bool = True

    @property
    def is_usable(self) -> bool:
        """Whether the model was fitted on at least one row and converged."""
        return self.n > 0 and self.converged

    @property
    def deviance(self) -> float:
        """Minus twice the log-likelihood."""
        return -2 * self.log_likelihood

    @property
    def aic(self) -> float:
        """Akaike information criterion. If ``residual_df`` is set, the dispersion counts as an extra parameter."""
        return self.deviance + 2 * (len(self.terms) + (self.residual_df is not None))

    @property
    def estimates(self) -> np.ndarray:
        """Coefficient estimates, NaN where not estimable."""
        return np.where(self.estimable, self.coefficients, np.nan)

    @property
    def std_errors(self) -> np.ndarray:
        """Coefficient standard errors, NaN where not estimable."""
        return np.sqrt(np.where(self.estimable, np.diag(self.covariance), np.nan))

    def all_or_nothing(self) -> "Fit":
        """Return a copy with all terms marked as not estimable if any term is not estimable."""
        return replace(self, estimable=self.estimable & self.estimable.all())

    def linear_predictor(self) -> Column:
        """Return the model's linear predictor, which is null if the fit is not usable."""
        return when(
            lit(self.is_usable), linear_predictor(zip(self.terms, self.coefficients))
        )

    def records(self) -> list[dict]:
        """Return one record per term with its Wald test, 95% confidence interval, sample size and fit statistics."""
        records = []
        for term, estimate, std_error in zip(
            self.terms, self.estimates.tolist(), self.std_errors.tolist()
        ):
            statistic = estimate / std_error if std_error else math.nan
            dof = self.residual_df
            records.append(
                {
                    "term": term.name,
                    "estimate": estimate,
                    "std_error": std_error,
                    "statistic": statistic,
                    "p_value": (
                        normal_two_sided(statistic)
                        if dof is None
                        else t_two_sided(statistic, dof)
                    ),
                    "ci_low": estimate - Z_95 * std_error,
                    "ci_high": estimate + Z_95 * std_error,
                    "n": self.n,
                    "events": self.events,
                    "aic": self.aic,
                    "converged": self.converged,
                }
            )
        return records


def coefficient_table(spark: SparkSession, fits: Mapping[str, Fit]) -> DataFrame:
    """Combine the coefficient records of the named models into one DataFrame."""
    records = [
        {"model": model, **record}
        for model, fit in fits.items()
        for record in fit.records()
    ]
    schema = """model string, term string, estimate double, std_error double, statistic double, p_value double,
        ci_low double, ci_high double, n bigint, events bigint, aic double, converged boolean"""
    return create_small_dataframe(spark, records, schema)


def with_ratios(
    coefficients: DataFrame, ratio_col: str, low_col: str, high_col: str
) -> DataFrame:
    """Add odds or hazard ratios by exponentiating the estimates and their confidence bounds."""
    return coefficients.withColumns(
        {ratio_col: exp("estimate"), low_col: exp("ci_low"), high_col: exp("ci_high")}
    )


def predictor_table(spark: SparkSession, fit: Fit) -> DataFrame:
    """Export the terms and coefficients as a DataFrame that can be saved and used to score new rows."""
    coefficients = (
        fit.coefficients.tolist() if fit.is_usable else [None] * len(fit.terms)
    )
    records = [
        {"place": i, **vars(term), "coefficient": coefficients[i]}
        for i, term in enumerate(fit.terms)
    ]
    return create_small_dataframe(
        spark,
        records,
        "place int, name string, column string, level string, coefficient double",
    )


def predictor_from_table(predictor_df: DataFrame) -> Column:
    """Rebuild the linear predictor from the output of ``predictor_table``."""
    rows = sorted(predictor_df.collect())
    if any(row.coefficient is None for row in rows):
        return lit(None).cast("double")
    return linear_predictor(
        (Term(row.name, row.column, row.level), row.coefficient) for row in rows
    )
