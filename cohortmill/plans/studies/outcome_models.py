"""Baseline statistics and outcome regression models for study tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from cohortmill.models.linear import fit_least_squares
from cohortmill.models.logistic import logistic
from cohortmill.models.terms import coefficient_table, build_model_terms, with_ratios
from cohortmill.operators.baseline_table import (
    baseline_table,
    baseline_tests,
    strata_by_level,
)
from cohortmill.operators.reshape import union_all, union_labelled
from cohortmill.plans.analysis.variables import (
    load_source_table,
    parse_list_option,
    parse_key_value_option,
)
from cohortmill.plans.studies.batch import run_studies
from cohortmill.runtime import run_concurrently
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = ["study_outcome_models"]

_FITTERS = {
    "logistic": logistic,
    "linear": lambda df, outcome, terms: fit_least_squares(df, outcome, terms).fit,
}


@dataclass(frozen=True)
class Analysis:
    """Analysis configuration. The outcome, stratum, filter and derived variables are Spark SQL expressions."""

    table: str
    kind: str
    outcome: str
    stratum: str
    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    reference_levels: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    where: str = "true"
    also_described: Sequence[str] = ()


_DEMOGRAPHICS = ["sex", "race", "hispanic"]
_DEPRIVATION = {
    f"adi_{group}": f"int(nullif(adi_staterank_grp, 'NI') = '{group}')"
    for group in ("mid", "high")
}

ANALYSES = {
    "sepsis": Analysis(
        table="blood_culture_sepsis_study",
        kind="logistic",
        outcome="sepsis_48h_ind",
        stratum="sepsis_48h_ind",
        numeric=["tat_order_rslt_day", "age_at_enc"],
        also_described=[*_DEMOGRAPHICS, "bc_type"],
    ),
    "midlife": Analysis(
        table="midlife_biomarker_study",
        kind="logistic",
        outcome="premat_dth",
        stratum="premat_dth",
        numeric=["med_single", "med_multi", "index_age"],
        derived={
            "med_single": "int(med_cnt_grp = 'Single')",
            "med_multi": "int(med_cnt_grp = 'Multi')",
        },
        where="excluded = 0",
        also_described=["med_cnt_grp"],
    ),
    "delivery": Analysis(
        table="delivery_rurality_study",
        kind="logistic",
        outcome="deliv_method = 'c'",
        stratum="deliv_method",
        numeric=["rural_ruca", *_DEPRIVATION, "age_at_deliv", "bmi"],
        derived=_DEPRIVATION,
        also_described=["race", "hispanic", "adi_staterank_grp"],
    ),
    "diabetes": Analysis(
        table="diabetes_rurality_study",
        kind="linear",
        outcome="hba1c",
        stratum="rural_ruca",
        numeric=["rural_ruca", *_DEPRIVATION, "age_at_t2dm"],
        derived=_DEPRIVATION,
        also_described=[*_DEMOGRAPHICS, "adi_staterank_grp"],
    ),
}


def study_outcome_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "",
    kind: str = "logistic",
    outcome: str = "",
    stratum: str = "",
    numeric: str = "",
    categorical: str = "",
    reference_levels: str = "",
) -> DataFrame:
    """Summarise study tables and estimate adjusted effects, by default for the four non-ALS studies.

    The default studies are extracted and saved first. To analyse a table in the source folder instead, pass ``table``
    with a ``kind`` (logistic or linear), comma-separated variables, and reference levels such as race=05. Saves each
    study's baseline table, baseline tests, and coefficients with confidence intervals.
    """
    workspace = Workspace(spark, output)
    if table:
        if kind not in _FITTERS or not outcome or not (numeric or categorical):
            raise ValueError(
                f"an analysis needs an outcome, variables and a kind among {', '.join(_FITTERS)}"
            )
        variables = (
            parse_list_option(numeric),
            parse_list_option(categorical),
            parse_key_value_option(reference_levels),
        )
        analyses = {
            table: Analysis(table, kind, outcome, stratum or "string(null)", *variables)
        }
        tables = {table: load_source_table(spark, source, table)}
    else:
        analyses = ANALYSES
        tables = run_studies(
            Release(spark, source),
            workspace,
            [analysis.table for analysis in analyses.values()],
        )
    tasks = [
        partial(analyse, tables[analysis.table], analysis, workspace, study)
        for study, analysis in analyses.items()
    ]
    coefficients = union_all(run_concurrently(spark, *tasks))
    return coefficients.select(
        col("model").alias("study"), "term", "n", "estimate", "std_error", "p_value"
    )


def analyse(
    table: DataFrame, analysis: Analysis, workspace: Workspace, study: str
) -> DataFrame:
    """Fit the model and return its coefficients, saving them with the baseline table and tests against the first stratum.

    If the likelihood has no unique finite maximum, no term gets an estimate.
    """
    df = table.filter(analysis.where).withColumns(
        {name: expr(sql) for name, sql in analysis.derived.items()}
    )
    variables = analysis.numeric, [*analysis.categorical, *analysis.also_described]
    strata = strata_by_level(df, expr(analysis.stratum))
    reports = {f"{study}_baseline_table": baseline_table(df, *variables, strata)}
    if len(strata) > 2:
        _, reference, *comparisons = strata
        arms = {
            stratum: when(strata[reference], 0).when(strata[stratum], 1)
            for stratum in comparisons
        }
        tests = {
            stratum: baseline_tests(
                df.withColumn("_arm", arm).dropna(subset=["_arm"]), *variables, "_arm"
            )
            for stratum, arm in arms.items()
        }
        reports[f"{study}_baseline_tests"] = union_labelled(
            tests, "stratum"
        ).withColumn("against", lit(reference))

    model_input = df.withColumn(
        "_outcome", expr(analysis.outcome).cast("double")
    ).dropna(subset=["_outcome"])
    terms = build_model_terms(
        model_input, analysis.numeric, analysis.categorical, analysis.reference_levels
    )
    fit = _FITTERS[analysis.kind](model_input, "_outcome", terms).all_or_nothing()
    coefficients = coefficient_table(table.sparkSession, {study: fit})
    if analysis.kind == "logistic":
        coefficients = with_ratios(coefficients, "odds_ratio", "or_low", "or_high")
    return workspace.save_all({f"{study}_coefficients": coefficients, **reports})[0]
