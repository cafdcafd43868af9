"""Loaders for the analytic dataset, and the derived variables and cohorts shared across analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortmill.functions.values import bucketize, flag
from cohortmill.operators.survival import with_follow_up
from cohortmill.sources.release import Release

ANALYTIC_SET = "analytic_set"

AGE = "age_at_dx_date1"
TREATED = "riluzole_ind"
DURATION = "riluzole_dur"
DIED_IN_A_YEAR = "mort_1yr"

AGE_CUTS = (65, 70, 75, 80)
AGE_GROUPS = ("AgeGrp1", "AgeGrp2", "AgeGrp3", "AgeGrp4", "AgeGrp5")

# Fill value for missing sex, race or ethnicity.
UNKNOWN = "UN"

# Predictors in the one-year mortality models.
RISK_FACTORS = [DURATION, TREATED, AGE, "bmi"]

# Variables in the baseline characteristics table.
BASELINE_NUMERIC = [AGE, DURATION, "ht", "wt", "bmi"]
BASELINE_CATEGORICAL = [
    "sex",
    "race",
    "ethnicity",
    DIED_IN_A_YEAR,
    "nutr_supp",
    "resp_supp",
]

# Columns included in missingness pattern reports.
PATTERN_COLUMNS = [
    "ht",
    "wt",
    "bmi",
    "sex",
    "race",
    "ethnicity",
    "outcome_status",
    TREATED,
]


def parse_list_option(option: str) -> list[str]:
    """Parse a comma-separated job option into a list of names."""
    return [name.strip() for name in option.split(",") if name.strip()]


def parse_key_value_option(option: str) -> dict[str, str]:
    """Parse a job option such as ``race=05, sex=F`` into a dict."""
    return dict(pair.split("=", 1) for pair in parse_list_option(option))


def load_patients(spark: SparkSession, source: str) -> DataFrame:
    """Load the analytic dataset from Parquet or delimited text, adding the ``sex_f`` flag and the age group."""
    return _with_derived_columns(Release(spark, source)[ANALYTIC_SET])


def load_source_table(
    spark: SparkSession, source: str, table: str = ANALYTIC_SET
) -> DataFrame:
    """Load all columns of a table in the source directory, adding derived columns if it is the analytic dataset."""
    df = Release(spark, source).whole(table)
    return _with_derived_columns(df) if table == ANALYTIC_SET else df


def _with_derived_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "sex_f": flag(col("sex") == "F"),
            "agegrp": bucketize(AGE, AGE_CUTS, AGE_GROUPS),
        }
    )


def load_modelling_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Load the cohort used to compare mortality models: patients with non-null age and BMI."""
    return load_patients(spark, source).filter(
        col(AGE).isNotNull() & col("bmi").isNotNull()
    )


def load_survival_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Load patients whose outcome date is after their first diagnosis, adding ``time`` (in days) and ``status``."""
    return with_follow_up(
        load_patients(spark, source), "dx_date1", "outcome_date", "outcome_status"
    )
