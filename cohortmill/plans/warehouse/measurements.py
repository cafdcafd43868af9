"""Descriptive statistics, hypothesis tests and data cleaning for raw lab results and vital signs."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    percentile_approx,
    posexplode,
    struct,
    when,
    year,
)

from cohortmill.functions.values import flag, merge_categories
from cohortmill.models.chained import impute_chained
from cohortmill.operators.association import pearson, spearman
from cohortmill.operators.cleaning import ColumnScaler, tukey_outliers
from cohortmill.operators.describe import histogram
from cohortmill.operators.group_tests import kruskal_wallis, one_way_anova
from cohortmill.operators.imputation import impute_time_series
from cohortmill.operators.joins import HotKeys, join_features, lookup_join
from cohortmill.operators.ordered import get_top_rows
from cohortmill.operators.quality import count_nulls
from cohortmill.operators.quantiles import QUARTILES, compute_medians
from cohortmill.operators.reshape import one_hot, unpivot
from cohortmill.runtime import materialize, create_small_dataframe
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = [
    "lab_outliers_tukey",
    "lab_group_differences",
    "approx_lab_quantiles",
    "vital_outliers_zscore",
    "vital_histograms",
    "vital_correlation_matrix",
    "weight_gap_filling",
    "patient_bmi_cleaning",
]

VITAL_SIGNS = ["ht", "wt", "original_bmi", "systolic", "diastolic"]

# Race codes treated as unknown: null, no information, unknown, declined to answer.
UNKNOWN_RACES = [None, "NI", "UN", "07"]


def lab_outliers_tukey(spark: SparkSession, source: str) -> DataFrame:
    """Return lab results outside Tukey's fences for their test, using exact quartiles."""
    labs = materialize(
        _load_numeric_results(Release(spark, source)).drop("patid").distinct()
    )
    return tukey_outliers(labs, "result_num", ["lab_loinc"])


def lab_group_differences(spark: SparkSession, source: str) -> DataFrame:
    """Compare results across races with one-way ANOVA and Kruskal-Wallis, for each lab test with enough data."""
    release = Release(spark, source)
    races = release["demographic"].select("patid", "race").dropna()
    labs = _load_numeric_results(release)
    labs_with_race = lookup_join(
        labs.distinct(), races, ["patid"], hot=HotKeys(labs, ["patid"])
    )
    values = materialize(
        labs_with_race.select("lab_loinc", "race", col("result_num").alias("value"))
    )
    anova = one_way_anova(values, "race", ["lab_loinc"])
    testable = anova.filter((col("n_groups") >= 2) & (col("n") > col("n_groups")))
    return testable.join(kruskal_wallis(values, "race", ["lab_loinc"]), "lab_loinc")


def approx_lab_quantiles(
    spark: SparkSession, source: str, accuracy: int = 1000
) -> DataFrame:
    """Compute each lab test's five-number summary in one pass. Quartile rank error is at most about n/accuracy."""
    summary = (
        _load_numeric_results(Release(spark, source))
        .groupBy("lab_loinc")
        .agg(
            count("*").alias("n"),
            F.min("result_num").alias("minimum"),
            percentile_approx("result_num", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("result_num").alias("maximum"),
        )
    )
    quartiles = [col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return summary.select("lab_loinc", "n", "minimum", *quartiles, "maximum")


def vital_outliers_zscore(
    spark: SparkSession, source: str, output: str | None = None, limit: float = 3.0
) -> DataFrame:
    """Return vital signs with an absolute z-score of at least ``limit``, and save a copy of the table with them nulled."""
    vitals = Release(spark, source)["vital"]
    scaler = ColumnScaler(vitals, VITAL_SIGNS)
    z_scores = {name: scaler.z_score(name) for name in VITAL_SIGNS}
    cleaned_cols = {
        name: when(F.abs(z_scores[name]) >= limit, None).otherwise(col(name))
        for name in VITAL_SIGNS
    }
    Workspace(spark, output).save("vital_cleaned", vitals.withColumns(cleaned_cols))
    readings = {name: struct(name, z_scores[name]) for name in VITAL_SIGNS}
    scored = unpivot(
        vitals, readings, ["vitalid"], "measure", "struct<value: double, z: double>"
    )
    return scored.select("vitalid", "measure", "value.*").filter(F.abs("z") >= limit)


def vital_histograms(spark: SparkSession, source: str, width: int = 5) -> DataFrame:
    """Compute a histogram for each of the five vital signs."""
    return histogram(
        unpivot(Release(spark, source)["vital"], VITAL_SIGNS, name="measure"),
        ["measure"],
        width,
    )


def vital_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of vital signs, using pairwise-complete readings."""
    column_pairs = list(combinations(VITAL_SIGNS, 2))
    pair_array = array(
        *[struct(col(x).alias("x"), col(y).alias("y")) for x, y in column_pairs]
    )
    pairs = (
        Release(spark, source)["vital"]
        .select(posexplode(pair_array).alias("pair", "both"))
        .select("pair", "both.*")
    )
    labels = [
        {"pair": i, "var_x": x, "var_y": y} for i, (x, y) in enumerate(column_pairs)
    ]
    return join_features(
        create_small_dataframe(spark, labels, "pair int, var_x string, var_y string"),
        pearson(pairs, ["pair"]).withColumnRenamed("r", "pearson"),
        spearman(pairs, ["pair"]).select("pair", col("r").alias("spearman")),
        on=["pair"],
        defaults={"n": 0},
    ).drop("pair")


def weight_gap_filling(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing values in each patient's weight series by forward fill and by time-based interpolation."""
    weights = Release(spark, source)["vital"].select(
        "vitalid", "patid", "measure_date", "wt"
    )
    return impute_time_series(weights, "wt", "measure_date", "vitalid").drop("wt")


def patient_bmi_cleaning(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cooks_limit: float = 0.1,
    seed: int = 500,
) -> DataFrame:
    """Return each patient's median BMI, imputing missing values and influential outliers (by Cook's distance).

    Imputed values are the mean of two draws from patients with a similar birth year. The saved table also includes
    one-hot encoded race groups.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    readings = release["vital"].filter(col("original_bmi") > 0)
    medians = compute_medians(
        readings, "original_bmi", ["patid"], "bmi_median", HotKeys(readings, ["patid"])
    )
    patients = materialize(join_features(release["demographic"], medians))
    status = when(col("bmi_median").isNull(), "missing").when(
        col("cooks_d") >= cooks_limit, "outlier"
    )
    classified = (
        patients.withColumn(
            "cooks_d",
            ColumnScaler(patients, ["bmi_median"]).cooks_distance("bmi_median"),
        )
        .withColumn("status", status.otherwise("kept"))
        .withColumn("bmi_kept", when(col("status") == "kept", col("bmi_median")))
        .withColumn("birth_year", year("birth_date"))
    )
    draws = impute_chained(
        classified, ["bmi_kept"], ["birth_year"], versions=2, seed=seed
    )
    imputed = (
        draws.filter(col("bmi_kept_imputed") == 1)
        .groupBy("patid")
        .agg(avg("bmi_kept").alias("bmi_drawn"))
    )
    cleaned = join_features(classified, imputed).select(
        "patid",
        "bmi_median",
        "cooks_d",
        "status",
        coalesce("bmi_kept", "bmi_drawn").alias("bmi"),
        flag(col("sex") == "F").alias("sex_f_ind"),
        merge_categories("race", UNKNOWN_RACES, "unknown").alias("race_group"),
    )
    observed = classified.dropna(subset=["bmi_median"]).select(
        "patid", "bmi_median", "status"
    )
    saved, *_ = workspace.save_all(
        {
            "patient_bmi_cleaned": one_hot(cleaned, "race_group"),
            "largest_bmi_medians": get_top_rows(
                observed, [-col("bmi_median"), col("patid")], 5
            ),
            "bmi_missing_rates": count_nulls(
                classified.select("bmi_median", "bmi_kept")
            ),
        }
    )
    return saved.select(*cleaned.columns)


def _load_numeric_results(release: Release) -> DataFrame:
    labs = release["lab_result"].filter(
        col("lab_loinc").isNotNull() & col("result_num").isNotNull()
    )
    return labs.select("lab_result_cm_id", "patid", "lab_loinc", "result_num")
