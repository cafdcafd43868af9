"""Variable selection for logistic regression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, log, struct

from cohortmill.functions.distributions import (
    chi_square_upper,
    apply_distribution_function,
    normal_two_sided,
)
from cohortmill.models.logistic import ModelSpec, logistic_data, fit_logistic_models
from cohortmill.models.terms import INTERCEPT, Fit, Terms, coefficient_table
from cohortmill.operators.association import with_odds_ratio
from cohortmill.operators.reshape import unpivot
from cohortmill.runtime import create_small_dataframe

# Moves allowed in each direction of stepwise selection.
_MOVES_BY_DIRECTION = {
    "forward": {"add"},
    "backward": {"drop"},
    "both": {"add", "drop"},
}


def sequential_tests(df: DataFrame, label: str, variables: Sequence[str]) -> DataFrame:
    """Run a likelihood-ratio test for adding each variable in turn, using only complete cases."""
    models = {step: variables[:step] for step in range(len(variables) + 1)}
    fits = fit_logistic_models(df.dropna(subset=list(variables)), label, models)
    records = []
    for step, fit in fits.items():
        lr_statistic = (
            max(fits[step - 1].deviance - fit.deviance, 0.0) if step else math.nan
        )
        test_result = {
            "lr_statistic": lr_statistic,
            "p_value": chi_square_upper(lr_statistic, 1),
        }
        fit_stats = {"n": fit.n, "deviance": fit.deviance, "aic": fit.aic}
        records.append(
            {"step": step, "added": fit.terms[-1].name, **fit_stats, **test_result}
        )
    schema = "step int, added string, n bigint, deviance double, aic double, lr_statistic double, p_value double"
    return create_small_dataframe(df.sparkSession, records, schema)


def screen_numeric(df: DataFrame, label: str, variables: Sequence[str]) -> DataFrame:
    """Return each variable's per-unit odds ratio and Wald test from a univariable logistic model."""
    fits = fit_logistic_models(df, label, {name: [name] for name in variables})
    slopes = coefficient_table(df.sparkSession, fits).filter(
        col("term") != INTERCEPT.name
    )
    odds_ratios = slopes.withColumns(
        {"variable": col("term"), "level": lit(""), "odds_ratio": exp("estimate")}
    )
    return odds_ratios.select("variable", "level", "n", "odds_ratio", "p_value")


def screen_categorical(
    df: DataFrame, label: str, variables: Sequence[str]
) -> DataFrame:
    """Return each level's odds ratio and Wald test, using its variable's first level as the reference.

    A logistic model with one categorical variable is saturated, so its estimates can be computed directly from counts.
    """
    variable_window = Window.partitionBy("variable")
    contingency_tables = (
        unpivot(df, variables, [label], kind="string")
        .dropna()
        .groupBy("variable", col("value").alias("level"))
        .agg(
            count_if(col(label) == 1).alias("n11"),
            count_if(col(label) == 0).alias("n10"),
        )
        .withColumn("n", F.sum(col("n11") + col("n10")).over(variable_window))
        .withColumn("first", F.min(struct("level", "n11", "n10")).over(variable_window))
        .filter(col("level") != col("first.level"))
        .withColumns({"n01": col("first.n11"), "n00": col("first.n10")})
    )
    p_value = apply_distribution_function(
        normal_two_sided, log("odds_ratio") / col("std_error")
    )
    return with_odds_ratio(contingency_tables).select(
        "variable", "level", "n", "odds_ratio", p_value.alias("p_value")
    )


@dataclass(frozen=True)
class Step:
    """One step of stepwise selection, with the resulting set of variables and its fitted model."""

    action: str
    variable: str | None
    chosen: frozenset[str]
    fit: Fit


def stepwise(
    df: DataFrame,
    label: str,
    candidates: Mapping[str, Terms],
    directions: Sequence[str] = tuple(_MOVES_BY_DIRECTION),
) -> dict[str, list[Step]]:
    """Run stepwise selection by AIC and return the steps taken in each direction. Ties go to the earlier candidate.

    A candidate's terms are added or dropped together, and rows must have no missing values in any candidate term. The
    directions run in lockstep: each round's models share the same passes over the data, and none is fitted twice.
    """

    def build_spec(subset: frozenset[str], warm_start: Fit | None = None) -> ModelSpec:
        return ModelSpec(
            [
                term
                for name, terms in candidates.items()
                if name in subset
                for term in terms
            ],
            near=warm_start,
        )

    def list_moves(
        direction: str, subset: frozenset[str]
    ) -> list[tuple[str, str, frozenset[str]]]:
        all_moves = [
            ("drop" if name in subset else "add", name, subset ^ {name})
            for name in candidates
        ]
        return [move for move in all_moves if move[0] in _MOVES_BY_DIRECTION[direction]]

    with logistic_data(df, label, build_spec(frozenset(candidates)).terms) as data:
        initial_subsets = {
            direction: frozenset(candidates if direction == "backward" else ())
            for direction in directions
        }
        next_subsets = [
            subset
            for direction, start in initial_subsets.items()
            for *_, subset in list_moves(direction, start)
        ]
        fits = data.fit(
            {
                subset: build_spec(subset)
                for subset in [*initial_subsets.values(), *next_subsets]
            }
        )
        paths = {
            direction: [Step("start", None, subset, fits[subset])]
            for direction, subset in initial_subsets.items()
        }
        active = {direction: path[-1] for direction, path in paths.items()}
        while active:
            moves = {
                direction: list_moves(direction, step.chosen)
                for direction, step in active.items()
            }
            warm_starts = {
                subset: active[direction].fit
                for direction in active
                for *_, subset in moves[direction]
            }
            fits |= data.fit(
                {
                    subset: build_spec(subset, fit)
                    for subset, fit in warm_starts.items()
                    if subset not in fits
                }
            )
            for direction, current in list(active.items()):
                steps = [Step(*move, fits[move[-1]]) for move in moves[direction]]
                active[direction] = min(
                    [current, *steps], key=lambda step: step.fit.aic
                )
                if active[direction] is current:
                    del active[direction]
                else:
                    paths[direction].append(active[direction])
    return paths
