"""Estimate riluzole's effect on mortality under confounding by indication: sicker patients are treated more often."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from cohortmill.models.cox import fit_cox_models, fit_weighted_cox
from cohortmill.models.logistic import logistic, probability
from cohortmill.models.terms import coefficient_table, with_ratios
from cohortmill.operators.baseline_table import baseline_table, strata_by_arm
from cohortmill.operators.propensity import (
    build_balance_table,
    full_matching,
    inverse_probability_weight,
)
from cohortmill.plans.analysis.variables import (
    AGE,
    BASELINE_CATEGORICAL,
    BASELINE_NUMERIC,
    TREATED,
    load_survival_cohort,
)
from cohortmill.plans.studies.als import impairment_flags
from cohortmill.runtime import run_concurrently
from cohortmill.sources.workspace import Workspace

__all__ = [
    "causal_effect_study",
    "propensity_weights",
    "propensity_full_matching",
    "covariate_balance",
    "matched_cox_effect",
]

CONFOUNDERS = ["sex_f", "cci_tot", "rgs_weak", "speech_abn", "nutr_supp"]

_NUMERIC = [*BASELINE_NUMERIC, "cci_tot"]
_CATEGORICAL = [*BASELINE_CATEGORICAL, "lgs_weak", "rgs_weak", "speech_abn"]


def causal_effect_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the crude, covariate-adjusted and propensity-weighted hazard ratios for riluzole.

    Writes the analysis set, its baseline table by treatment arm, and the coefficients of every model.
    """
    workspace = Workspace(spark, output)
    subjects = workspace.save("causal_analysis_set", _load_subjects(spark, source))
    models = {
        "crude": [TREATED],
        "adjusted": [
            TREATED,
            AGE,
            "bmi",
            "cci_tot",
            "rgs_weak",
            "speech_abn",
            "nutr_supp",
        ],
    }
    unweighted, weighted, _ = run_concurrently(
        spark,
        lambda: fit_cox_models(subjects, models),
        lambda: fit_weighted_cox(_with_ipw_weights(subjects), [TREATED, AGE], "weight"),
        lambda: workspace.save(
            "causal_baseline_table", _build_baseline_table(subjects)
        ),
    )
    coefs = with_ratios(
        coefficient_table(spark, unweighted | {"weighted": weighted}),
        "hazard_ratio",
        "hr_low",
        "hr_high",
    )
    effects = workspace.save("causal_coefficients", coefs).filter(
        col("term") == TREATED
    )
    return effects.select(
        col("model").alias("method"), "n", "hazard_ratio", "std_error"
    )


def propensity_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute each patient's riluzole propensity score and inverse-probability weight."""
    weighted = _with_ipw_weights(_load_subjects(spark, source))
    return weighted.select(
        "patid", TREATED, "sex_f", "rgs_weak", "speech_abn", "propensity", "weight"
    )


def propensity_full_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match all treated and untreated patients into small subclasses by propensity score and add matching weights."""
    scored = _with_propensity(_load_subjects(spark, source))
    return full_matching(
        scored.select("patid", TREATED, "propensity"), TREATED, "propensity"
    )


def covariate_balance(spark: SparkSession, source: str) -> DataFrame:
    """Measure confounder balance between treatment arms before adjustment, after weighting and after matching."""
    scored = _with_propensity(
        _load_subjects(spark, source).select("patid", TREATED, *CONFOUNDERS)
    )
    ipw = inverse_probability_weight(TREATED, "propensity")
    weights = {"before": lit(1.0), "weighted": ipw, "matched": col("weight")}
    return build_balance_table(
        full_matching(scored, TREATED, "propensity"), TREATED, CONFOUNDERS, weights
    )


def matched_cox_effect(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the age-adjusted hazard ratio in the matched sample, with standard errors clustered by subclass.

    Writes the baseline table of the matched sample, applying the matching weights to means and percentages.
    """
    columns = dict.fromkeys(
        ["patid", "time", "status", TREATED, *CONFOUNDERS, *_NUMERIC, *_CATEGORICAL]
    )
    matched = full_matching(
        _with_propensity(_load_subjects(spark, source).select(*columns)),
        TREATED,
        "propensity",
    )
    fit, _ = run_concurrently(
        spark,
        lambda: fit_weighted_cox(matched, [TREATED, AGE], "weight", cluster="subclass"),
        lambda: Workspace(spark, output).save(
            "matched_baseline_table", _build_baseline_table(matched, "weight")
        ),
    )
    coefs = coefficient_table(spark, {"matched": fit})
    return coefs.select(
        "term",
        "n",
        "events",
        "estimate",
        exp("estimate").alias("hazard_ratio"),
        "std_error",
    )


def _load_subjects(spark: SparkSession, source: str) -> DataFrame:
    return load_survival_cohort(spark, source).withColumns(impairment_flags())


def _with_propensity(subjects: DataFrame) -> DataFrame:
    return subjects.withColumn(
        "propensity",
        probability(logistic(subjects, TREATED, CONFOUNDERS).linear_predictor()),
    )


def _with_ipw_weights(subjects: DataFrame) -> DataFrame:
    return _with_propensity(subjects).withColumn(
        "weight", inverse_probability_weight(TREATED, "propensity")
    )


def _build_baseline_table(
    subjects: DataFrame, weight_col: str | None = None
) -> DataFrame:
    return baseline_table(
        subjects, _NUMERIC, _CATEGORICAL, strata_by_arm(TREATED), weight_col
    )
