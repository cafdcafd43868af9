"""Linear, Gamma and logistic regression, and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, expr, lit, when

from cohortmill.functions.values import flag
from cohortmill.models import selection
from cohortmill.models.gamma import fit_gamma_models
from cohortmill.models.linear import (
    LeastSquares,
    fit_least_squares,
    fit_least_squares_by_subset,
)
from cohortmill.models.logistic import (
    ModelSpec,
    logistic,
    logistic_data,
    logistic_residuals,
    probability,
)
from cohortmill.models.smoothing import local_regression
from cohortmill.models.terms import (
    Fit,
    coefficient_table,
    build_indicator_terms,
    build_model_terms,
)
from cohortmill.operators.describe import normal_scores
from cohortmill.operators.evaluation import compute_auc, compute_roc_curve
from cohortmill.operators.quality import count_null_patterns, require_unique
from cohortmill.operators.reshape import levels_of, unpivot, union_labelled
from cohortmill.plans.analysis.prediction import compute_model_roc_curves
from cohortmill.plans.analysis.preparation import impute_missing_values
from cohortmill.plans.analysis.variables import (
    AGE,
    ANALYTIC_SET,
    DIED_IN_A_YEAR,
    DURATION,
    PATTERN_COLUMNS,
    TREATED,
    UNKNOWN,
    load_source_table,
    load_modelling_cohort,
    parse_list_option,
    parse_key_value_option,
    load_patients,
)
from cohortmill.runtime import run_concurrently, materialize, create_small_dataframe
from cohortmill.sources.workspace import Workspace

__all__ = [
    "clean_and_regress_report",
    "linear_regression_summary",
    "linear_residual_diagnostics",
    "bmi_gamma_regression",
    "model_residual_rows",
    "age_trend_curves",
    "logistic_odds_ratios",
    "nested_model_tests",
    "univariate_feature_filter",
    "stepwise_model_selection",
]

# Reference level for race: White, the largest group.
BASELINE_RACE = "05"

_NUMERIC_FACTORS = [AGE, "sex_f", TREATED, DURATION, "bmi"]


def clean_and_regress_report(
    spark: SparkSession, source: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Clean the analytic dataset, regress treatment duration and mortality on age, and return a one-row summary.

    The input is usually CSV, so it is materialized to parse it only once. Rows with a non-positive BMI are dropped and
    missing BMI is imputed. Saves the cleaned table, the missingness patterns and the three models' coefficients.
    """
    workspace = Workspace(spark, output)
    patients = materialize(load_source_table(spark, source))
    require_unique(patients, ["patid"], "analytic_set")
    has_invalid_bmi = flag(col("bmi") <= 0) == 1
    valid_patients = patients.filter(~has_invalid_bmi)

    def fit_mortality_model() -> tuple[Fit, float | None]:
        fit = logistic(valid_patients, DIED_IN_A_YEAR, [AGE])
        scored = valid_patients.withColumn("risk", probability(fit.linear_predictor()))
        return (
            fit,
            compute_auc(compute_roc_curve(scored, DIED_IN_A_YEAR, "risk")).first().auc,
        )

    conditions = {
        "n_loaded": lit(True),
        "n_deleted": has_invalid_bmi,
        "n_imputed": col("bmi").isNull(),
    }
    counts, ols_models, (mortality_fit, auc), *_ = run_concurrently(
        spark,
        patients.agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        ).first,
        lambda: _regress_duration_on_age(valid_patients),
        fit_mortality_model,
        lambda: workspace.save(
            "loaded_missing_patterns", count_null_patterns(patients, PATTERN_COLUMNS)
        ),
        lambda: workspace.save(
            "analytic_set_cleaned", impute_missing_values(valid_patients, seed)
        ),
    )
    fits = {f"duration_{name}": ols.fit for name, ols in ols_models.items()} | {
        "mortality": mortality_fit
    }
    workspace.save_all(
        {
            f"{name}_coefficients": coefficient_table(spark, {name: fit})
            for name, fit in fits.items()
        }
    )

    report = {
        **counts.asDict(),
        "n_model": mortality_fit.n,
        "odds_ratio": mortality_fit.estimates[1],
        "auc": auc,
    }
    for name, ols in ols_models.items():
        report |= {f"slope_{name}": ols.fit.estimates[1], f"r2_{name}": ols.r_squared}
    schema = """n_loaded bigint, n_deleted bigint, n_imputed bigint, n_model bigint, slope_all double, r2_all double,
        slope_users double, r2_users double, odds_ratio double, auc double"""
    return create_small_dataframe(spark, [report], schema).withColumn(
        "odds_ratio", exp("odds_ratio")
    )


def linear_regression_summary(spark: SparkSession, source: str) -> DataFrame:
    """Regress treatment duration on age for all and for treated patients, with t-tests, intervals and fit metrics."""
    ols_models = _regress_duration_on_age(load_patients(spark, source))
    metrics = {
        name: {"deviance": ols.residual_squares, "r_squared": ols.r_squared}
        for name, ols in ols_models.items()
    }
    records = [
        {"model": name, **record, "t_value": record["statistic"], **metrics[name]}
        for name, ols in ols_models.items()
        for record in ols.fit.records()
    ]
    schema = """model string, term string, estimate double, std_error double, t_value double, p_value double,
        ci_low double, ci_high double, n bigint, deviance double, r_squared double, aic double"""
    return create_small_dataframe(spark, records, schema)


def linear_residual_diagnostics(spark: SparkSession, source: str) -> DataFrame:
    """Return each patient's residual, influence and Q-Q point for the regression of treatment duration on age."""
    df = (
        load_patients(spark, source)
        .filter(col(AGE).isNotNull())
        .select("patid", AGE, col(DURATION).alias("actual"))
    )
    diagnostics = fit_least_squares(df, "actual", [AGE]).diagnostics("actual")
    ranked = normal_scores(
        df.withColumn("residual", diagnostics["residual"]), ["residual", "patid"]
    )
    return ranked.withColumns(diagnostics).select(
        "patid", "actual", *diagnostics, "normal_quantile"
    )


def bmi_gamma_regression(spark: SparkSession, source: str) -> DataFrame:
    """Fit intercept-only and adjusted Gamma models of BMI, which is positive and skewed.

    The models use the inverse link, so a positive coefficient means a lower BMI.
    """
    models = {
        "intercept_only": [],
        "adjusted": [AGE, "sex_f", "nutr_supp", "resp_supp"],
    }
    return coefficient_table(
        spark, fit_gamma_models(load_patients(spark, source), "bmi", models)
    ).drop("events")


def model_residual_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return per-patient fitted values and residuals for the regressions of mortality and treatment duration on age.

    The duration model covers treated patients only.
    """
    patients = load_patients(spark, source).filter(col(AGE).isNotNull())
    treated = patients.filter(col(DURATION) > 0)
    fits = run_concurrently(
        spark,
        lambda: logistic(patients, DIED_IN_A_YEAR, [AGE]),
        lambda: fit_least_squares(treated, DURATION, [AGE]).fit,
    )
    log_odds, predicted_days = (
        when(lit(bool(fit.estimable.all())), fit.linear_predictor()) for fit in fits
    )
    mortality_cols = logistic_residuals(col("actual"), log_odds)
    duration_cols = dict.fromkeys(mortality_cols, col("actual") - predicted_days) | {
        "predicted": predicted_days
    }
    models = {
        "logistic": patients.withColumn("actual", col(DIED_IN_A_YEAR)).withColumns(
            mortality_cols
        ),
        "linear_users": treated.withColumn("actual", col(DURATION)).withColumns(
            duration_cols
        ),
    }
    return union_labelled(models, "model").select(
        "model", "patid", "actual", *mortality_cols
    )


def age_trend_curves(
    spark: SparkSession, source: str, span: float = 0.75, points: int = 80
) -> DataFrame:
    """Fit local regression curves of treatment duration and mortality against age, to check for linearity."""
    days = col(DURATION)
    outcomes = {
        "duration_all": days,
        "duration_users": when(days > 0, days),
        "mortality": col(DIED_IN_A_YEAR),
    }
    df = unpivot(
        load_patients(spark, source), outcomes, [col(AGE).alias("x")], "curve"
    ).withColumnRenamed("value", "y")
    return local_regression(df, ["curve"], span, points)


def logistic_odds_ratios(
    spark: SparkSession,
    source: str,
    table: str = ANALYTIC_SET,
    outcome: str = DIED_IN_A_YEAR,
    numeric: str = ",".join(_NUMERIC_FACTORS),
    categorical: str = "race",
    reference_levels: str = f"race={BASELINE_RACE}",
) -> DataFrame:
    """Estimate adjusted odds ratios for one-year mortality, with profile-likelihood confidence intervals.

    Also works on any other table in the source directory, with ``outcome`` as a Spark SQL expression and the
    predictors as comma-separated lists. Null categorical values are treated as the level UN.
    """
    df = load_source_table(spark, source, table).withColumn(
        "_outcome", expr(outcome).cast("int")
    )
    df = df.dropna(subset=["_outcome"]).fillna(UNKNOWN, parse_list_option(categorical))
    terms = build_model_terms(
        df,
        parse_list_option(numeric),
        parse_list_option(categorical),
        parse_key_value_option(reference_levels),
    )
    with logistic_data(df, "_outcome", terms) as data:
        fit = data.fit({"full": ModelSpec(terms)})["full"]
        intervals = data.profile_intervals(fit)
    records = [
        {
            **record,
            "odds_ratio": record["estimate"],
            "or_low": low,
            "or_high": high,
            "deviance": fit.deviance,
        }
        for record, (low, high) in zip(fit.records(), intervals.values())
    ]
    schema = """term string, estimate double, std_error double, p_value double, odds_ratio double, or_low double,
        or_high double, n bigint, deviance double, aic double"""
    ratios = {name: exp(name) for name in ("odds_ratio", "or_low", "or_high")}
    return create_small_dataframe(spark, records, schema).withColumns(ratios)


def nested_model_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test whether sequentially adding age, sex and treatment improves the one-year mortality model."""
    return selection.sequential_tests(
        load_patients(spark, source), DIED_IN_A_YEAR, [AGE, "sex_f", TREATED]
    )


def univariate_feature_filter(
    spark: SparkSession, source: str, output: str | None = None, alpha: float = 0.05
) -> DataFrame:
    """Run univariate screening of one-year mortality risk factors, and save a multivariable model of those selected."""
    categorical = ["race", "ethnicity"]
    workspace = Workspace(spark, output)
    df = load_patients(spark, source).fillna(UNKNOWN, categorical)
    screened = selection.screen_numeric(df, DIED_IN_A_YEAR, _NUMERIC_FACTORS)
    screened = screened.unionByName(
        selection.screen_categorical(df, DIED_IN_A_YEAR, categorical)
    )
    screened = screened.withColumn("selected", flag(col("p_value") <= alpha))
    screened = workspace.save("univariate_feature_filter", screened)
    selected = levels_of(screened.filter(col("selected") == 1), "variable")
    terms = [
        term
        for name in selected
        for term in (build_indicator_terms(df, name) if name in categorical else [name])
    ]
    multivariable_fit = logistic(df, DIED_IN_A_YEAR, terms)
    workspace.save(
        "filtered_model_coefficients",
        coefficient_table(spark, {"filtered": multivariable_fit}),
    )
    return screened


def stepwise_model_selection(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the steps of forward, backward and bidirectional stepwise selection of the mortality model by AIC.

    Saves the coefficients and AUC of the final model for each direction.
    """
    workspace = Workspace(spark, output)
    cohort = load_modelling_cohort(spark, source).fillna(UNKNOWN, "race")
    candidates = {name: [name] for name in (AGE, "sex_f", TREATED, DURATION)}
    candidates |= {
        "race": build_indicator_terms(cohort, "race", BASELINE_RACE),
        "bmi": ["bmi"],
    }
    paths = selection.stepwise(cohort, DIED_IN_A_YEAR, candidates)
    final_fits = {direction: path[-1].fit for direction, path in paths.items()}
    aucs = compute_auc(compute_model_roc_curves(cohort, final_fits), ["model"])
    workspace.save_all(
        {
            "stepwise_coefficients": coefficient_table(spark, final_fits),
            "stepwise_auc": aucs,
        }
    )
    records = [
        {
            "direction": direction,
            "step": index,
            **vars(step),
            "n_variables": len(step.chosen),
            "aic": step.fit.aic,
        }
        for direction, path in paths.items()
        for index, step in enumerate(path)
    ]
    schema = "direction string, step int, action string, variable string, n_variables int, aic double"
    return create_small_dataframe(spark, records, schema)


def _regress_duration_on_age(df: DataFrame) -> dict[str, LeastSquares]:
    return fit_least_squares_by_subset(
        df, DURATION, [AGE], {"all": lit(True), "users": col(DURATION) > 0}
    )
