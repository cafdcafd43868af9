"""Prepare the analytic dataset for modelling: imputation, derived columns and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, when

from cohortmill.functions.dates import days_between
from cohortmill.functions.values import BMI_CUTOFFS, bucketize, flag, fill_null
from cohortmill.models.chained import ALL_IMPUTATIONS, impute_chained, pool_fits
from cohortmill.models.linear import fit_least_squares
from cohortmill.models.logistic import logistic_by_subset
from cohortmill.operators.cleaning import ColumnScaler, power_transforms
from cohortmill.operators.describe import numeric_summary
from cohortmill.operators.imputation import (
    impute_by_stratum,
    fill_nulls_from_lookup,
    compute_knn_means,
)
from cohortmill.operators.quality import count_null_patterns, require_unique
from cohortmill.operators.quantiles import compute_medians
from cohortmill.operators.reshape import (
    MAX_LEVELS,
    levels_of,
    one_hot,
    pivot_aggregates,
    unpivot,
    union_labelled,
)
from cohortmill.plans.analysis.variables import (
    AGE,
    DIED_IN_A_YEAR,
    PATTERN_COLUMNS,
    UNKNOWN,
    load_source_table,
    load_patients,
)
from cohortmill.runtime import run_concurrently
from cohortmill.sources.workspace import Workspace

__all__ = [
    "analytic_set_prepare",
    "missing_patterns",
    "bmi_transform_scale",
    "impute_by_strata",
    "impute_nearest_neighbours",
    "impute_by_regression",
    "impute_chained_pmm",
    "pooled_imputed_regression",
    "imputation_method_comparison",
]

# Descriptive indicator column names, mapped to their race codes.
NAMED_RACES = {"race_white": "05", "race_black": "03", "race_ot": "OT", "race_un": "UN"}

_DEMOGRAPHICS = ["sex", "race", "ethnicity"]


def analytic_set_prepare(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = 1,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Build the model-ready table: add age groups, follow-up days and race indicators; fill race, ethnicity and BMI.

    The saved table contains all input columns plus a one-hot encoding of race, which may have up to ``max_levels``
    levels. Returns the derived columns.
    """
    workspace = Workspace(spark, output)
    patients = load_source_table(spark, source)
    _, races, imputed = run_concurrently(
        spark,
        lambda: require_unique(patients, ["patid"], "analytic_set"),
        lambda: levels_of(patients.fillna(UNKNOWN, "race"), "race", max_levels),
        lambda: impute_missing_values(patients, seed),
    )
    derived = {name: flag(col("race") == code) for name, code in NAMED_RACES.items()}
    derived["days_als1dx_to_outcome"] = days_between("dx_date1", "outcome_date")
    prepared = workspace.save(
        "analytic_set_prepared", one_hot(imputed.withColumns(derived), "race", races)
    )
    stages = {"before": patients, "after": prepared}
    patterns = {
        stage: count_null_patterns(df, PATTERN_COLUMNS) for stage, df in stages.items()
    }
    workspace.save("preparation_missing_patterns", union_labelled(patterns, "stage"))
    demographics = ["race", "ethnicity", *NAMED_RACES]
    return prepared.select(
        "patid",
        "agegrp",
        "days_als1dx_to_outcome",
        *demographics,
        "bmi_observed",
        "bmi",
    )


def impute_missing_values(df: DataFrame, seed: int) -> DataFrame:
    """Fill null race and ethnicity as unknown, and impute missing BMI from patients with similar demographics.

    Uses the first dataset of a multiple imputation. Imputations are independent, so the rest are not generated. The
    original BMI is preserved in ``bmi_observed``.
    """
    filled = df.fillna(UNKNOWN, ["race", "ethnicity"])
    imputed = impute_chained(
        filled, ["bmi"], [AGE], _DEMOGRAPHICS, versions=1, seed=seed
    )
    imputed_bmi = imputed.filter(col("bmi_imputed") == 1).select("patid", "bmi")
    return fill_nulls_from_lookup(
        filled.withColumn("bmi_observed", col("bmi")), imputed_bmi, "bmi"
    )


def missing_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Count patients by missingness pattern, to help decide how to handle missing values."""
    return count_null_patterns(load_patients(spark, source), PATTERN_COLUMNS)


def bmi_transform_scale(spark: SparkSession, source: str) -> DataFrame:
    """Return three power transforms, the z-score, the min-max scaled value and the class of each patient's BMI."""
    patients = load_patients(spark, source).select("patid", "bmi")
    scaler = ColumnScaler(patients, ["bmi"])
    columns = {
        **power_transforms("bmi"),
        "norm_m_sd": scaler.z_score("bmi"),
        "norm_min_max": scaler.min_max("bmi"),
        "bmi_class": bucketize(
            "bmi", BMI_CUTOFFS, ["under", "normal", "over", "obese"]
        ),
    }
    return patients.withColumns(columns).drop("bmi")


def impute_by_strata(spark: SparkSession, source: str) -> DataFrame:
    """Impute BMI (mean and median) and race (mode) within strata of sex and age group."""
    strategies = {
        "bmi": {"bmi_mean_filled": "mean", "bmi_median_filled": "median"},
        "race": {"race_filled": "mode"},
    }
    strata = ["sex", "agegrp"]
    patients = load_patients(spark, source).select("patid", *strata, *strategies)
    return impute_by_stratum(patients, strata, strategies).drop(*strata, *strategies)


def impute_nearest_neighbours(
    spark: SparkSession, source: str, neighbours: int = 5
) -> DataFrame:
    """For each patient with null BMI, return the mean BMI of the nearest neighbours by age, sex, race and ethnicity."""
    means = compute_knn_means(
        load_patients(spark, source), "bmi", AGE, _DEMOGRAPHICS, neighbours
    )
    distance = col("max_distance").cast("bigint")
    return means.select(
        "patid", col("imputed").alias("bmi_imputed"), "n_donors", distance
    )


def impute_by_regression(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing BMI by linear regression on age, sex and support needs, and label the source of each value."""
    patients = load_patients(spark, source)
    prediction = fit_least_squares(
        patients, "bmi", [AGE, "sex_f", "nutr_supp", "resp_supp"]
    ).fit.linear_predictor()
    value_source = when(col("bmi").isNotNull(), "observed").when(
        prediction.isNotNull(), "predicted"
    )
    filled = coalesce("bmi", prediction).alias("bmi_filled")
    return patients.select(
        "patid", filled, value_source.otherwise("missing").alias("source")
    )


def impute_chained_pmm(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    versions: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Generate multiple imputations of BMI and age by chained equations (MICE) with predictive mean matching."""
    imputed = _build_imputed_datasets(spark, source, versions, seed).withColumnRenamed(
        f"{AGE}_imputed", "age_imputed"
    )
    return Workspace(spark, output).save("impute_chained_pmm", imputed)


def pooled_imputed_regression(
    spark: SparkSession, source: str, versions: int = 5, seed: int = 1
) -> DataFrame:
    """Regress one-year mortality on age and BMI in each imputed dataset and pool the fits.

    Pooling widens the confidence intervals to reflect the uncertainty from missing values.
    """
    outcomes = load_patients(spark, source).select("patid", DIED_IN_A_YEAR)
    imputed = _build_imputed_datasets(
        spark, source, versions, seed, repeat_complete=False
    ).join(outcomes, "patid")
    subsets = {
        imp: col("imp").isin(imp, ALL_IMPUTATIONS) for imp in range(1, versions + 1)
    }
    return pool_fits(
        spark,
        list(
            logistic_by_subset(imputed, DIED_IN_A_YEAR, [AGE, "bmi"], subsets).values()
        ),
    )


def imputation_method_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    versions: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Compare the observed BMI distribution with those after median, KNN and chained-equations imputation."""
    patients = load_patients(spark, source).select("patid", "bmi")
    median, knn_means, imputed = run_concurrently(
        spark,
        lambda: compute_medians(patients, "bmi", [], "bmi").first().bmi,
        lambda: impute_nearest_neighbours(spark, source).withColumnRenamed(
            "bmi_imputed", "bmi"
        ),
        lambda: _build_imputed_datasets(spark, source, versions, seed),
    )
    chained_means = (
        imputed.filter(col("bmi_imputed") == 1)
        .groupBy("patid")
        .agg(avg("bmi").alias("bmi"))
    )
    methods = {
        "median_filled": patients.withColumn("bmi", fill_null("bmi", median)),
        "knn_filled": fill_nulls_from_lookup(patients, knn_means, "bmi"),
        "chained_filled": fill_nulls_from_lookup(patients, chained_means, "bmi"),
    }
    stacked = Workspace(spark, output).save(
        "bmi_by_imputation_method", union_labelled(methods, "method")
    )

    values = stacked.unionByName(
        patients.withColumn("method", lit("observed"))
    ).withColumnRenamed("bmi", "value")
    summary = numeric_summary(values, ["method"])
    statistics = unpivot(
        summary, ["n", "mean", "sd", "q1", "median", "q3"], ["method"], "statistic"
    )
    columns = pivot_aggregates(
        "method", col("value"), {name: name for name in ["observed", *methods]}
    )
    return statistics.groupBy("statistic").agg(*columns)


def _build_imputed_datasets(
    spark: SparkSession,
    source: str,
    versions: int,
    seed: int,
    repeat_complete: bool = True,
) -> DataFrame:
    patients = load_patients(spark, source).fillna(UNKNOWN, _DEMOGRAPHICS)
    options = {"versions": versions, "seed": seed, "repeat_complete": repeat_complete}
    return impute_chained(
        patients, ["bmi", AGE], ["nutr_supp", "resp_supp"], _DEMOGRAPHICS, **options
    )
