"""Feasibility counts for profiling a release before planning a study."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from cohortmill.functions.dates import years_between, years_crossed
from cohortmill.functions.values import any_of, fill_null, merge_categories
from cohortmill.operators.disclosure import require_releasable, suppress_small_cells
from cohortmill.operators.joins import join_features, join_group_summary, dimension_join
from cohortmill.operators.reshape import unpivot, union_all
from cohortmill.plans.code_sets import (
    ALS,
    HYPERTENSION,
    INPATIENT,
    MOTOR_NEURON_DISEASE,
)
from cohortmill.runtime import materialize
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = [
    "warehouse_feasibility_counts",
    "encounter_mix_by_year",
    "code_group_prevalence",
    "approx_code_patient_counts",
    "small_cell_release",
]


def warehouse_feasibility_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime.date = datetime.date(2025, 8, 1),
) -> DataFrame:
    """Count total patients and encounters, and patients per demographic group and for each of three diseases.

    Also saves patient counts by race, the earliest birth date and the latest inpatient admission date.
    """
    release = Release(spark, source)
    patients = release["demographic"]
    encounters = release["encounter"]
    as_of_date = lit(as_of)
    race = col("race")
    groups = {
        "patients": lit(True),
        "asian_female": (col("sex") == "F") & (race == "02"),
        "asian_or_black": race.isin("02", "03"),
        "over_65_by_year": years_crossed("birth_date", as_of_date) > 65,
        "over_65_by_days": years_between("birth_date", as_of_date) > 65,
    }
    diseases = {
        "als": ALS,
        "motor_neuron": MOTOR_NEURON_DISEASE,
        "hypertension": HYPERTENSION,
    }
    dx_conditions = {name: codes.matches("dx") for name, codes in diseases.items()}
    disease_flags = (
        release["diagnosis"].filter(any_of(dx_conditions.values())).groupBy("patid")
    )
    disease_flags = disease_flags.agg(
        *[bool_or(has_code).alias(name) for name, has_code in dx_conditions.items()]
    )
    counts = [
        _count_by_condition(patients, groups),
        _count_by_condition(encounters, {"encounters": lit(True)}),
        _count_by_condition(disease_flags, {name: col(name) for name in diseases}),
    ]

    by_race = patients.groupBy(
        merge_categories(race, ["NI", "UN"], "NI").alias("race_group")
    ).agg(count("*").alias("n"))
    admissions = encounters.filter(
        INPATIENT.matches("enc_type") & (col("admit_date") < as_of_date)
    )
    extremes = join_group_summary(
        patients.agg(F.min("birth_date").alias("earliest_birth")),
        admissions.agg(F.max("admit_date").alias("latest_inpatient_admission")),
    )
    tables = {
        "warehouse_feasibility_counts": union_all(counts),
        "patients_by_race": by_race,
        "date_extremes": extremes,
    }
    return Workspace(spark, output).save_all(tables)[0]


def encounter_mix_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Count encounters and patients by year and encounter type, with each type's share of that year's encounters."""
    counts = (
        Release(spark, source)["encounter"]
        .groupBy(
            year("admit_date").alias("admit_year"),
            fill_null("enc_type", "NI").alias("enc_type"),
        )
        .agg(count("*").alias("enc_cnt"), count_distinct("patid").alias("pat_cnt"))
    )
    return counts.withColumn(
        "share",
        col("enc_cnt") / F.sum("enc_cnt").over(Window.partitionBy("admit_year")),
    )


def code_group_prevalence(spark: SparkSession, source: str) -> DataFrame:
    """Count defined codes, codes in use, and matching diagnoses and patients per comorbidity and endpoint group."""
    release = Release(spark, source)
    group_keys = ["list_name", "label"]
    code_keys = ["dx", "dx_type"]
    code_lookup = (
        release["ref_lookup"]
        .filter(
            col("list_name").isin("comorbidity", "endpoint") & col("label").isNotNull()
        )
        .select(*group_keys, col("code").alias("dx"), col("code_type").alias("dx_type"))
        .distinct()
    )
    usage_counts = (
        dimension_join(release["diagnosis"], code_lookup, code_keys)
        .groupBy(*group_keys)
        .agg(
            count_distinct(*code_keys).alias("n_codes_used"),
            count_distinct("diagnosisid").alias("n_diagnoses"),
            count_distinct("patid").alias("n_patients"),
        )
    )
    code_counts = code_lookup.groupBy(*group_keys).agg(
        count_distinct(*code_keys).alias("n_codes")
    )
    return join_features(code_counts, usage_counts, on=group_keys).fillna(0)


def approx_code_patient_counts(
    spark: SparkSession, source: str, sketch_bits: int = 13
) -> DataFrame:
    """Return the row count and approximate distinct patient and encounter counts per diagnosis code.

    Theta sketches are exact up to 2 ** sketch_bits values, with a standard error near 1% beyond that by default.
    They depend only on the set of values, so duplicates and row order do not affect the estimates.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash first: sketches ignore empty strings, which should count as a distinct value here.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return theta_sketch_estimate(theta_sketch_agg(hashed, sketch_bits))

    by_code = Release(spark, source)["diagnosis"].groupBy("dx")
    n_patients = estimate_distinct("patid").alias("approx_patients")
    n_visits = estimate_distinct("encounterid").alias("approx_visits")
    return by_code.agg(count("*").alias("n_rows"), n_patients, n_visits)


def small_cell_release(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count patients by diagnosis category and race, applying small-cell suppression for publication."""
    release = Release(spark, source)
    dx_categories = (
        release["diagnosis"]
        .select(substring("dx", 1, 3).alias("category"), "patid")
        .distinct()
    )
    races = release["demographic"].select(
        "patid", merge_categories("race", [None, "UN"], "NI").alias("race_group")
    )
    cells = (
        dx_categories.join(races, "patid")
        .groupBy("category", "race_group")
        .agg(count("*").alias("n_patients"))
    )
    table = materialize(
        suppress_small_cells(cells, "n_patients", ["category"], "race_group")
    )
    require_releasable(table, "n_patients")
    return Workspace(spark, output).save("small_cell_release", table)


def _count_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return unpivot(
        counts, list(conditions), name="measure", kind="bigint"
    ).withColumnRenamed("value", "n")
