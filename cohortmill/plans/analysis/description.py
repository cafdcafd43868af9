"""Exploratory analysis and descriptive statistics for the analytic dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cohortmill.functions.values import fill_null
from cohortmill.models.linear import principal_components
from cohortmill.operators import describe
from cohortmill.operators.baseline_table import (
    baseline_table,
    strata_by_arm,
    strata_by_level,
)
from cohortmill.operators.cleaning import power_transforms
from cohortmill.operators.reshape import unpivot
from cohortmill.plans.analysis.variables import (
    AGE,
    ANALYTIC_SET,
    BASELINE_CATEGORICAL,
    BASELINE_NUMERIC,
    TREATED,
    UNKNOWN,
    load_source_table,
    load_survival_cohort,
    parse_list_option,
    load_patients,
)
from cohortmill.runtime import run_concurrently, create_small_dataframe
from cohortmill.sources.schemas import COMORBIDITY_FLAGS
from cohortmill.sources.workspace import Workspace

__all__ = [
    "exploratory_profile_report",
    "table_one",
    "category_frequencies",
    "race_age_crosstab",
    "box_stats_by_sex",
    "bmi_outliers_by_scale",
    "follow_up_density",
    "comorbidity_principal_components",
]


def exploratory_profile_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute summary statistics for each numeric variable. Also writes frequency tables and an age histogram."""
    workspace = Workspace(spark, output)
    patients = load_patients(spark, source)
    long_df = unpivot(patients, [*BASELINE_NUMERIC, "cci_tot"])
    summary, *_ = run_concurrently(
        spark,
        lambda: workspace.save(
            "exploratory_profile_report",
            describe.numeric_summary(long_df, ["variable"]),
        ),
        lambda: workspace.save(
            "frequency_tables",
            describe.frequency_tables(patients, ["sex", "race", "agegrp"]),
        ),
        lambda: workspace.save("age_histogram", describe.equal_bins(patients, AGE, 30)),
    )
    return summary


def table_one(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = ANALYTIC_SET,
    numeric: str = ",".join(BASELINE_NUMERIC),
    categorical: str = ",".join(BASELINE_CATEGORICAL),
    stratum: str = TREATED,
) -> DataFrame:
    """Build the baseline characteristics table (Table 1): mean (SD) or count (percent), overall and by riluzole use.

    To summarise another table in the source directory, pass its name, comma-separated variables and stratum.
    """
    df = load_source_table(spark, source, table)
    strata = (
        strata_by_arm(TREATED)
        if stratum == TREATED
        else strata_by_level(df, expr(stratum))
    )
    summary = baseline_table(
        df, parse_list_option(numeric), parse_list_option(categorical), strata
    )
    return Workspace(spark, output).save("table_one", summary)


def category_frequencies(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and proportion of every level of each categorical variable, for bar and pie charts."""
    return describe.frequency_tables(
        load_patients(spark, source), [*BASELINE_CATEGORICAL, TREATED, "agegrp"]
    )


def race_age_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate race and age group, with overall, row and column proportions for grouped bars and heat maps."""
    return describe.crosstab(
        load_patients(spark, source).fillna(UNKNOWN, "race"), "race", "agegrp"
    )


def box_stats_by_sex(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for age and BMI by sex."""
    long_df = unpivot(
        load_patients(spark, source),
        [AGE, "bmi"],
        [fill_null("sex", UNKNOWN).alias("sex")],
    )
    return describe.box_statistics(long_df, ["variable", "sex"])


def bmi_outliers_by_scale(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for raw BMI and three power transforms, since Tukey's fences assume low skewness."""
    scales = {"bmi": col("bmi"), **power_transforms("bmi")}
    return describe.box_statistics(
        unpivot(load_patients(spark, source), scales, name="scale"), ["scale"]
    )


def follow_up_density(spark: SparkSession, source: str, points: int = 512) -> DataFrame:
    """Estimate the density of follow-up days separately for deceased and censored patients."""
    days = load_survival_cohort(spark, source).select(
        "outcome_status", col("time").cast("double").alias("value")
    )
    return describe.density_curves(days, ["outcome_status"], points)


def comorbidity_principal_components(
    spark: SparkSession, source: str, output: str | None = None, count: int = 3
) -> DataFrame:
    """Return the loadings of the 17 comorbidity flags on the top principal components. Writes per-patient scores."""
    patients = load_patients(spark, source)
    components = dict(
        enumerate(
            principal_components(patients, list(COMORBIDITY_FLAGS), count), start=1
        )
    )
    scores = [
        component.score.alias(f"component_{number}")
        for number, component in components.items()
    ]
    Workspace(spark, output).save(
        "comorbidity_component_scores", patients.select("patid", *scores)
    )
    records = [
        {
            "component": number,
            "variable": variable,
            "loading": loading,
            **vars(component),
        }
        for number, component in components.items()
        for variable, loading in component.loadings.items()
    ]
    schema = "component int, variable string, loading double, eigenvalue double, variance_share double"
    return create_small_dataframe(spark, records, schema)
