"""Cox proportional-hazards regression with Efron tie handling, sample weights and robust standard errors.

Subjects have a ``time`` in whole days and a ``status`` of 1 (event) or 0 (censored).
"""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cohortmill.functions.distributions import chi_square_upper
from cohortmill.models.blocks import Blocks, cached_blocks
from cohortmill.models.linear import Moments, compute_moments
from cohortmill.models.newton import (
    Likelihood,
    independent_columns,
    invert,
    maximise,
    run_searches,
)
from cohortmill.models.risk_sets import DailySums, RiskSets
from cohortmill.models.terms import Fit, Term, Terms, as_terms, linear_predictor
from cohortmill.operators.association import count_concordance_pairs
from cohortmill.operators.joins import dimension_join
from cohortmill.operators.reshape import unpivot
from cohortmill.operators.survival import require_integer_time
from cohortmill.runtime import materialize, create_small_dataframe


@dataclass(frozen=True)
class CoxData:
    """Cached survival data shared across model fits. Terms are centred to avoid overflow in the risk scores."""

    subjects: DataFrame
    weight: Column
    blocks: Blocks
    centres: Mapping[Term, float]

    def fit(self, models: Mapping[Hashable, Terms]) -> dict[Hashable, Fit]:
        """Fit each model on the subjects with no missing values in its terms."""
        terms = {key: as_terms(model) for key, model in models.items()}

        def evaluate(requests: dict) -> dict:
            return self._evaluate(
                {key: (terms[key], beta) for key, beta in requests.items()},
                RiskSets.likelihood,
            )

        return run_searches(
            {
                key: maximise(model, np.zeros(len(model)))
                for key, model in terms.items()
            },
            evaluate,
        )

    def whole_model_tests(self, fits: Mapping[str, Fit]) -> DataFrame:
        """Return the global likelihood-ratio, Wald and score tests and Harrell's concordance for each model.

        The null hypothesis is that all coefficients are 0. Results are null for models without a unique finite maximum.
        """
        valid_fits = {name: fit for name, fit in fits.items() if fit.estimable.all()}
        null_requests = {
            name: (fit.terms, np.zeros(len(fit.terms)))
            for name, fit in valid_fits.items()
        }
        null_likelihoods = self._evaluate(null_requests, RiskSets.likelihood)
        records = {}
        for name, fit in fits.items():
            records[name] = {
                "model": name,
                "n": fit.n,
                "events": fit.events,
                "df": len(fit.terms),
            }
        for name, fit in valid_fits.items():
            null_model = null_likelihoods[name]
            beta = fit.coefficients
            statistics = {
                "lr": max(2 * (fit.log_likelihood - null_model.value), 0.0),
                "wald": beta @ invert(fit.covariance, fit.estimable) @ beta,
                "score": null_model.gradient
                @ invert(null_model.information, fit.estimable)
                @ null_model.gradient,
            }
            for test, statistic in statistics.items():
                records[name] |= {
                    f"{test}_statistic": statistic,
                    f"{test}_p": chi_square_upper(statistic, len(beta)),
                }
        test_fields = ", ".join(
            f"{test}_statistic double, {test}_p double"
            for test in ("lr", "wald", "score")
        )
        schema = f"model string, n bigint, events bigint, df int, {test_fields}"
        tests_df = create_small_dataframe(
            self.subjects.sparkSession, records.values(), schema
        )
        tests_df = tests_df.join(self._concordance(fits), "model", "left").fillna(
            0, ["n_pairs"]
        )
        return tests_df.withColumn(
            "concordance", when(col("model").isin(list(valid_fits)), col("concordance"))
        )

    def _concordance(self, fits: Mapping[str, Fit]) -> DataFrame:
        """Compute Harrell's C-index: the fraction of comparable pairs where the first to die has the higher hazard."""
        log_hazards = {
            name: linear_predictor(zip(fit.terms, fit.coefficients))
            for name, fit in fits.items()
        }
        counts_df = (
            unpivot(self.subjects, log_hazards, ["time", "status"], "model")
            .dropna()
            .groupBy("model", expr("2L * time - status AS x"), col("value").alias("y"))
            .agg(count("*").alias("count"), F.sum("status").alias("deaths"))
        )
        return count_concordance_pairs(
            materialize(counts_df), ["model"], as_lower="deaths"
        ).selectExpr(
            "model",
            "CAST(concordant + discordant + tied AS bigint) AS n_pairs",
            "try_divide(double(discordant) + double(tied) / 2, double(concordant + discordant + tied)) AS concordance",
        )

    def proportional_hazards_tests(self, fit: Fit) -> DataFrame:
        """Run Grambsch-Therneau score tests for time-varying effects, with one row per term plus a 'global' row."""
        n_terms = len(fit.terms)
        augmented = self._evaluate(
            {"fit": (fit.terms, fit.coefficients)}, RiskSets.with_time_trends
        ).get("fit")

        def compute_score_statistic(term_indices: Sequence[int]) -> float:
            if augmented is None or not fit.estimable[term_indices].all():
                return math.nan
            indices = [
                *np.flatnonzero(np.diag(fit.covariance)),
                *(n_terms + j for j in term_indices),
            ]
            information = augmented.information[np.ix_(indices, indices)]
            score = augmented.gradient[indices]
            independent = independent_columns(information)
            return (
                float(score @ invert(information, independent) @ score)
                if independent.all()
                else math.nan
            )

        records = []
        indices_by_test = {term.name: [j] for j, term in enumerate(fit.terms)} | {
            "global": list(range(n_terms))
        }
        for name, term_indices in indices_by_test.items():
            statistic = compute_score_statistic(term_indices)
            p_value = chi_square_upper(statistic, len(term_indices))
            records.append(
                {
                    "term": name,
                    "chi_square": statistic,
                    "df": len(term_indices),
                    "p_value": p_value,
                }
            )
        schema = "term string, chi_square double, df int, p_value double"
        return create_small_dataframe(self.subjects.sparkSession, records, schema)

    def schoenfeld_residuals(self, fit: Fit, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per event with ``keep_cols``, the time and each term's deviation from its risk-set mean."""
        residuals = [
            (x - col(f"mean{j}")).alias(fit.terms[j].name)
            for j, x in enumerate(self._centred(fit))
        ]
        return (
            self._with_baseline(fit, keep_cols)
            .filter(col("status") == 1)
            .select(*keep_cols, "time", *residuals)
        )

    def scaled_schoenfeld_residuals(
        self, fit: Fit, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per event and term. The scaled residual estimates the term's coefficient at the event time."""
        residuals = [x - col(f"mean{j}") for j, x in enumerate(self._centred(fit))]

        def to_struct(j: int) -> Column:
            weighted = (
                weight * resid
                for weight, resid in zip(
                    (fit.events * fit.covariance[j]).tolist(), residuals
                )
            )
            values = {
                "residual": residuals[j],
                "scaled_residual": float(fit.coefficients[j]) + sum(weighted),
            }
            fields = [
                when(lit(bool(fit.estimable[j])), value).alias(name)
                for name, value in values.items()
            ]
            return struct(lit(fit.terms[j].name).alias("term"), *fields)

        events = self._with_baseline(fit, keep_cols).filter(col("status") == 1)
        return events.select(
            *keep_cols,
            "time",
            "km_time",
            inline(array(*map(to_struct, range(len(fit.terms))))),
        )

    def with_robust_errors(self, fit: Fit, cluster: str | None = None) -> Fit:
        """Return the fit with the Lin-Wei sandwich covariance, from weighted score residuals summed per cluster."""
        centred = self._centred(fit)
        risk = exp(sum(x * beta for x, beta in zip(centred, fit.coefficients.tolist())))

        def build_score_residual(j: int, x: Column) -> Column:
            observed = col("status") * (x - col(f"mean{j}"))
            return col("_weight") * (
                observed - risk * (x * col("hazard") - col(f"drift{j}"))
            )

        scores = {
            f"score{j}": build_score_residual(j, x) for j, x in enumerate(centred)
        }
        scores_df = self._with_baseline(fit, [cluster] if cluster else []).withColumns(
            scores
        )
        if cluster:
            scores_df = scores_df.groupBy(cluster).agg(
                *[F.sum(name).alias(name) for name in scores]
            )
        moments = compute_moments(
            scores_df, [col(name) for name in scores], {"all": lit(True)}
        )["all"]
        meat = moments.scatter + moments.n * np.outer(moments.mean, moments.mean)
        return replace(fit, covariance=fit.covariance @ meat @ fit.covariance)

    def _centred(self, fit: Fit) -> list[Column]:
        return [term.value() - self.centres[term] for term in fit.terms]

    def _with_baseline(self, fit: Fit, keep_cols: Sequence[str]) -> DataFrame:
        """Join the subjects used in the fit to ``RiskSets.residual_table`` on time and status."""
        beta = fit.coefficients
        source_cols = [term.column for term in fit.terms]
        term_fields = "".join(
            f", drift{j} double, mean{j} double" for j in range(len(beta))
        )
        baseline_df = self.blocks.tabulate(
            self._daily_sums({"fit": (fit.terms, beta)}),
            DailySums,
            lambda _, daily_sums: RiskSets(daily_sums, beta).residual_table(),
            f"time bigint, status bigint, hazard double, km_time double{term_fields}",
        )
        columns = dict.fromkeys([*keep_cols, "time", "status", *source_cols])
        complete_df = self.subjects.dropna(subset=source_cols).select(
            *columns, self.weight.alias("_weight")
        )
        return dimension_join(complete_df, materialize(baseline_df), ["time", "status"])

    def _evaluate(
        self,
        requests: Mapping[Hashable, tuple],
        likelihood_fn: Callable[[RiskSets], Likelihood],
    ) -> dict:
        """Evaluate the likelihood of each (terms, coefficients) pair in a single pass over the data."""

        def finalise(key: Hashable, daily_sums: DailySums) -> Likelihood:
            return likelihood_fn(RiskSets(daily_sums, requests[key][1]))

        return self.blocks.conclude(
            self._daily_sums(requests), DailySums, finalise, Likelihood
        )

    def _daily_sums(
        self, requests: Mapping[Hashable, tuple]
    ) -> Callable[[np.ndarray], dict]:
        column_index = {term: i for i, term in enumerate(self.centres)}
        layout = {
            key: (
                [column_index[term] for term in terms],
                [self.centres[term] for term in terms],
                beta,
            )
            for key, (terms, beta) in requests.items()
        }

        def summarise_block(block: np.ndarray) -> dict:
            summaries = {}
            for key, (columns, centre, beta) in layout.items():
                x = block[:, columns] - centre
                is_complete = ~np.isnan(x).any(axis=1)
                if is_complete.any():
                    summaries[key] = DailySums.of(
                        block[is_complete, -4:], x[is_complete], beta
                    )
            return summaries

        return summarise_block


def _column_moments(block: np.ndarray) -> dict[int, Moments]:
    non_null_values = (column[~np.isnan(column), None] for column in block.T)
    return {
        i: Moments.of(values) for i, values in enumerate(non_null_values) if len(values)
    }


@contextmanager
def cox_data(
    subjects: DataFrame, terms: Terms, weight: str | None = None
) -> Iterator[CoxData]:
    """Aggregate and cache subjects for models on the given terms, excluding those without a positive weight."""
    require_integer_time(subjects)
    terms, weights = as_terms(terms), col(weight) if weight else lit(1.0)
    subjects = subjects.dropna(subset=["time", "status"]).filter(weights > 0)
    aggregated_df = (
        subjects.groupBy(
            *[term.value().alias(f"x{i}") for i, term in enumerate(terms)],
            "time",
            "status",
        )
        .agg(count("*").alias("count"), F.sum(weights).alias("weight"))
        .sortWithinPartitions("time", "status")
    )
    with cached_blocks(aggregated_df) as blocks:
        moments = blocks.summarise(_column_moments, Moments)
        centres = {
            term: float(moments[i].mean[0]) if i in moments else 0.0
            for i, term in enumerate(terms)
        }
        yield CoxData(subjects, weights, blocks, centres)


def fit_cox_models(
    subjects: DataFrame, models: Mapping[Hashable, Terms]
) -> dict[Hashable, Fit]:
    """Fit multiple unweighted Cox models, sharing each pass over the data."""
    with cox_data(
        subjects, [term for terms in models.values() for term in terms]
    ) as data:
        return data.fit(models)


def fit_weighted_cox(
    subjects: DataFrame, terms: Terms, weight: str, cluster: str | None = None
) -> Fit:
    """Fit a Cox model on a weighted or matched sample, with standard errors robust to weighting and clustering."""
    with cox_data(subjects, terms, weight) as data:
        return data.with_robust_errors(data.fit({"model": terms})["model"], cluster)
