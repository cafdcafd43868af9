"""Survival analysis of time from first diagnosis to death."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    row_number,
)

from cohortmill.functions.dates import DAYS_PER_YEAR, days_between
from cohortmill.models.aft import fit_aft_models
from cohortmill.models.cox import cox_data, fit_cox_models
from cohortmill.models.terms import coefficient_table, with_ratios
from cohortmill.operators import survival
from cohortmill.operators.joins import dimension_join
from cohortmill.operators.reshape import unpivot, union_labelled
from cohortmill.plans.analysis.variables import (
    AGE,
    ANALYTIC_SET,
    DURATION,
    TREATED,
    load_source_table,
    load_survival_cohort,
    parse_list_option,
    load_patients,
)
from cohortmill.runtime import run_concurrently, create_small_dataframe
from cohortmill.sources.workspace import Workspace

__all__ = [
    "kaplan_meier_curves",
    "survival_life_table",
    "median_survival",
    "log_rank_tests",
    "cox_hazard_ratios",
    "cox_whole_model_tests",
    "cox_proportional_hazards_test",
    "cox_scaled_schoenfeld_residuals",
    "aft_survival_models",
    "survival_model_report",
]

ADJUSTED = [AGE, TREATED, DURATION]
WITH_TIME_TERM = [*ADJUSTED, "riluzole_dur_time"]
COX_MODELS = {
    "riluzole": [TREATED],
    "sex": ["sex_f"],
    "adjusted": ADJUSTED,
    "time_term": WITH_TIME_TERM,
}

DAYS_TO_OUTCOME = "datediff(outcome_date, dx_date1)"


def kaplan_meier_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute Kaplan-Meier curves with numbers at risk and confidence bands: overall, by treatment and by sex."""
    labels = array(
        lit("all"), concat(lit("riluzole_"), TREATED), concat(lit("sex_f_"), "sex_f")
    )
    return survival.kaplan_meier(
        load_survival_cohort(spark, source).withColumn("curve", explode(labels)),
        ["curve"],
    )


def survival_life_table(spark: SparkSession, source: str, years: int = 5) -> DataFrame:
    """Return the survival estimate and number at risk for each curve at the end of each follow-up year."""
    table = survival.build_life_table(
        kaplan_meier_curves(spark, source), DAYS_PER_YEAR, years, ["curve"]
    )
    return table.withColumnRenamed("period", "year")


def median_survival(spark: SparkSession, source: str) -> DataFrame:
    """Return the median survival time and its confidence interval for each curve."""
    return survival.compute_median_survival(
        kaplan_meier_curves(spark, source), ["curve"]
    )


def log_rank_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run log-rank tests comparing treated with untreated patients, and women with all other patients."""
    groups = unpivot(
        load_survival_cohort(spark, source),
        [TREATED, "sex_f"],
        ["time", "status"],
        "factor",
    )
    return survival.log_rank(groups, col("value") == 1, ["factor"])


def cox_hazard_ratios(
    spark: SparkSession,
    source: str,
    table: str = ANALYTIC_SET,
    time: str = DAYS_TO_OUTCOME,
    status: str = "outcome_status",
    terms: str = "",
) -> DataFrame:
    """Estimate hazard ratios from four Cox models: treatment only, sex only, adjusted, and with a log-time term.

    If ``terms`` lists comma-separated numeric columns, fits that single model instead, on any table in the source
    directory. ``time`` (in days) and ``status`` (0/1) are Spark SQL expressions.
    """
    fits = fit_cox_models(
        *_prepare_cox_inputs(
            load_source_table(spark, source, table), time, status, terms
        )
    )
    ratio_cols = ["hazard_ratio", "hr_low", "hr_high"]
    coefficients = with_ratios(coefficient_table(spark, fits), *ratio_cols)
    return coefficients.select(
        "model", "term", "estimate", "std_error", *ratio_cols, "p_value", "n", "events"
    )


def cox_whole_model_tests(
    spark: SparkSession,
    source: str,
    table: str = ANALYTIC_SET,
    time: str = DAYS_TO_OUTCOME,
    status: str = "outcome_status",
    terms: str = "",
) -> DataFrame:
    """Compute global likelihood-ratio, Wald and score tests, and the all-pairs concordance, for each Cox model.

    Uses the same models and options as ``cox_hazard_ratios``.
    """
    subjects, models = _prepare_cox_inputs(
        load_source_table(spark, source, table), time, status, terms
    )
    with cox_data(
        subjects, [term for model_terms in models.values() for term in model_terms]
    ) as data:
        return data.whole_model_tests(data.fit(models))


def cox_proportional_hazards_test(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test the proportional hazards assumption for the adjusted Cox model, and save the Schoenfeld residuals."""
    with cox_data(load_survival_cohort(spark, source), ADJUSTED) as data:
        fit = data.fit({"adjusted": ADJUSTED})["adjusted"]
        Workspace(spark, output).save(
            "schoenfeld_residuals", data.schoenfeld_residuals(fit, ["patid"])
        )
        return data.proportional_hazards_tests(fit)


def cox_scaled_schoenfeld_residuals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return scaled Schoenfeld residuals per death, with and without the log-time term, to show time-varying effects.

    Saves both models' proportional hazards tests, including the global tests.
    """
    with cox_data(
        _with_time_term(load_survival_cohort(spark, source)), WITH_TIME_TERM
    ) as data:
        fits = data.fit({name: COX_MODELS[name] for name in ("adjusted", "time_term")})
        tests = {
            name: data.proportional_hazards_tests(fit) for name, fit in fits.items()
        }
        residuals = {
            name: data.scaled_schoenfeld_residuals(fit, ["patid"])
            for name, fit in fits.items()
        }
    tests = Workspace(spark, output).save(
        "proportional_hazards_tests", union_labelled(tests, "model")
    )
    return dimension_join(
        union_labelled(residuals, "model"), tests, ["model", "term"]
    ).select(
        "model",
        "term",
        "patid",
        "time",
        "km_time",
        "residual",
        "scaled_residual",
        "chi_square",
        "p_value",
    )


def aft_survival_models(spark: SparkSession, source: str) -> DataFrame:
    """Fit accelerated failure time models for four distributions. A positive coefficient means longer survival."""
    table = coefficient_table(
        spark, fit_aft_models(load_survival_cohort(spark, source), ADJUSTED)
    )
    return table.select(
        col("model").alias("distribution"), "term", "estimate", "std_error", "p_value"
    )


def survival_model_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank four parametric models and two Cox models by AIC.

    Full and partial likelihoods are not comparable, so each type is ranked separately. Also saves the dropped row
    counts, the overall survival curve and all coefficients.
    """
    workspace = Workspace(spark, output)
    cohort = load_survival_cohort(spark, source)
    follow_up_days = days_between("dx_date1", "outcome_date")
    dropped_counts = load_patients(spark, source).agg(
        count("*").alias("n_loaded"),
        count_if(follow_up_days.isNull()).alias("n_missing_time"),
        count_if(follow_up_days <= 0).alias("n_non_positive_time"),
        count_if((follow_up_days > 0) & col(AGE).isNull()).alias("n_missing_age"),
    )
    aft_fits, cox_fits, *_ = run_concurrently(
        spark,
        lambda: fit_aft_models(cohort, ADJUSTED),
        lambda: fit_cox_models(
            _with_time_term(cohort), {"cox": ADJUSTED, "cox_time": WITH_TIME_TERM}
        ),
        lambda: workspace.save("survival_dropped_rows", dropped_counts),
        lambda: workspace.save(
            "survival_curve",
            kaplan_meier_curves(spark, source).filter(col("curve") == "all"),
        ),
    )
    records = [
        {
            "model": name,
            "likelihood": likelihood_type,
            **vars(fit),
            "n_parameters": len(fit.terms),
            "aic": fit.aic,
        }
        for likelihood_type, fits in {"full": aft_fits, "partial": cox_fits}.items()
        for name, fit in fits.items()
    ]
    schema = "model string, likelihood string, n bigint, n_parameters int, log_likelihood double, aic double"
    rank = row_number().over(
        Window.partitionBy("likelihood").orderBy(asc_nulls_last("aic"), "model")
    )
    report = create_small_dataframe(spark, records, schema).withColumn("aic_rank", rank)
    tables = {
        "survival_model_report": report,
        "survival_coefficients": coefficient_table(spark, aft_fits | cox_fits),
    }
    return workspace.save_all(tables)[0]


def _prepare_cox_inputs(
    df: DataFrame, time: str, status: str, terms: str
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the subjects with a positive follow-up time and the model specifications to fit."""
    outcome_cols = {"time": expr(time), "status": expr(status).cast("int")}
    subjects = df.withColumns(outcome_cols).filter(col("time") > 0)
    return (
        (subjects, {"chosen": parse_list_option(terms)})
        if terms
        else (_with_time_term(subjects), COX_MODELS)
    )


def _with_time_term(subjects: DataFrame) -> DataFrame:
    """Add the interaction of treatment duration with the log of the patient's follow-up time.

    The term is constant per patient and leaks the outcome, so it is descriptive only and cannot be used for prediction.
    """
    return subjects.withColumn("riluzole_dur_time", col(DURATION) * log("time"))
