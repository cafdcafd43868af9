"""Blood-culture turnaround and sepsis in adult emergency and inpatient visits."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, substr

from cohortmill.functions.codes import explode_matching_labels
from cohortmill.functions.dates import (
    combine_date_and_time,
    days_between,
    hours_crossed,
    years_crossed,
)
from cohortmill.functions.values import all_of, any_of, clip_at_zero, flag
from cohortmill.operators.joins import dimension_join, lookup_join
from cohortmill.operators.quality import (
    compute_attrition,
    split_by_value,
    count_by_step,
)
from cohortmill.plans.code_sets import ACUTE_CARE, SEPSIS, TRANSFER_SOURCES
from cohortmill.plans.studies.preselection import prefilter_diagnoses, prefilter_labs
from cohortmill.runtime import materialize
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = [
    "blood_culture_sepsis_study",
    "culture_turnaround_times",
    "culture_wait_counts",
    "visit_attrition_counts",
]

STUDY_PERIOD = datetime.date(2021, 6, 30), datetime.date(2025, 6, 30)
ADULT_AGE = 18
SEPSIS_WINDOW_DAYS = 2

# Billing procedure codes and lab hierarchy ancestor nodes for bacterial and fungal cultures.
CULTURE_PROCEDURES = {"b": "87040", "f": "87104"}
CULTURE_TREE_NODES = {"b": "A18166817", "f": "A18360666"}
TEST_CODE_PREFIX = "LOINC:"

_VISIT = ["patid", "encounterid"]
_ADMISSION = [
    "enc_type",
    "admit_date",
    "admit_time",
    "admitting_source",
    "facilityid",
    "facility_location",
]


def blood_culture_sepsis_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build one row per eligible visit and culture type, with total turnaround time and a two-day sepsis flag.

    The sepsis window starts at the latest result of either culture type, so both rows of a visit share the same
    flag. The study table contains no facility IDs or dates.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    rules = _eligibility_rules()
    candidates = release["encounter"].filter(
        rules["acute"] & rules["period"] & rules["source"]
    )
    candidates = materialize(candidates.select(*_VISIT, *_ADMISSION))
    eligible = _with_demographics(release, candidates).filter(all_of(rules.values()))
    visits = workspace.save("culture_eligible_visits", eligible.drop("birth_date"))
    turnarounds = workspace.save(
        "culture_turnarounds", _compute_turnaround_times(release, source, visits)
    )
    cultures = turnarounds.groupBy(*_VISIT, "bc_type").agg(
        F.sum("tat_order_rslt_day").alias("tat_order_rslt_day"),
        F.max("result_date").alias("result_date"),
    )
    outcomes = workspace.save(
        "culture_outcomes", _build_sepsis_outcomes(release, source, cultures)
    )

    study = visits.join(cultures, _VISIT).join(outcomes, _VISIT)
    patient_cols = ["age_at_enc", "sex", "race", "hispanic"]
    study = study.select(
        *_VISIT,
        "bc_type",
        *patient_cols,
        "facility_location",
        "tat_order_rslt_day",
        "sepsis_48h_ind",
    )
    study = workspace.save("blood_culture_sepsis_study", study)

    steps = {
        "eligible_visits": visits,
        "cultures": turnarounds,
        "outcomes": outcomes,
        "study": study,
    }
    workspace.save_all(
        {
            "culture_step_counts": count_by_step(
                steps | split_by_value(study, "sepsis_48h_ind", [0, 1]), "encounterid"
            ),
            "culture_visits_by_facility": visits.groupBy("facilityid").agg(
                count("*").alias("n_visits")
            ),
            "culture_visits_by_location": visits.groupBy("facility_location").agg(
                count("*").alias("n_visits")
            ),
        }
    )
    return study


def culture_turnaround_times(spark: SparkSession, source: str) -> DataFrame:
    """Compute admission-to-specimen and specimen-to-result times for each billed blood culture with a result."""
    release = Release(spark, source)
    return _compute_turnaround_times(release, source, release["encounter"])


def culture_wait_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count patients, visits and cultures by culture type and order-to-result turnaround in days."""
    grouped = culture_turnaround_times(spark, source).groupBy(
        "bc_type", "tat_order_rslt_day"
    )
    n_patients = count_distinct("patid").alias("n_patients")
    n_visits = count_distinct("encounterid").alias("n_visits")
    return grouped.agg(n_patients, n_visits, count("*").alias("n_cultures"))


def visit_attrition_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the visits and patients remaining after each inclusion rule of the blood-culture study."""
    release = Release(spark, source)
    culture_visits = (
        _load_billed_cultures(release)
        .select(*_VISIT, lit(True).alias("cultured"))
        .distinct()
    )
    visits = _with_demographics(release, release["encounter"]).join(
        culture_visits, _VISIT, "left"
    )
    return compute_attrition(
        visits, {"all": lit(True), **_eligibility_rules(), "cultured": col("cultured")}
    )


def get_culture_test_codes(release: Release) -> DataFrame:
    """Return the distinct ``lab_loinc`` and ``bc_type`` pairs for culture tests in the lab hierarchy."""
    in_subtree = {
        culture_type: col("label").contains(node)
        for culture_type, node in CULTURE_TREE_NODES.items()
    }
    loinc_code = substr("code", lit(len(TEST_CODE_PREFIX) + 1))
    return (
        release.code_list("lab_path")
        .filter(col("code").startswith(TEST_CODE_PREFIX))
        .select(
            loinc_code.alias("lab_loinc"),
            explode_matching_labels(in_subtree).alias("bc_type"),
        )
        .distinct()
    )


def _eligibility_rules() -> dict[str, Column]:
    return {
        "acute": ACUTE_CARE.matches("enc_type"),
        "period": col("admit_date").between(*STUDY_PERIOD),
        "adult": col("age_at_enc") >= ADULT_AGE,
        "source": ~TRANSFER_SOURCES.matches("admitting_source"),
    }


def _with_demographics(release: Release, encounters: DataFrame) -> DataFrame:
    joined = lookup_join(
        encounters.select(*_VISIT, *_ADMISSION),
        release["demographic"],
        ["patid"],
        "left",
    )
    return joined.withColumn("age_at_enc", years_crossed("birth_date", "admit_date"))


def _compute_turnaround_times(
    release: Release, source: str, visits: DataFrame
) -> DataFrame:
    admissions = materialize(
        _load_billed_cultures(release).join(
            visits.select(*_VISIT, "admit_time"), _VISIT
        )
    )
    return (
        lookup_join(
            materialize(_load_culture_results(release, source)),
            admissions,
            [*_VISIT, "bc_type"],
        )
        .withColumn("admit_datetime", combine_date_and_time("admit_date", "admit_time"))
        .select(
            *_VISIT,
            "bc_type",
            "admit_datetime",
            "lab_order_date",
            clip_at_zero(days_between("admit_date", "lab_order_date")).alias(
                "hospital_day"
            ),
            "specimen_datetime",
            "result_date",
            "result_datetime",
            clip_at_zero(days_between("lab_order_date", "result_date")).alias(
                "tat_order_rslt_day"
            ),
            hours_crossed("admit_datetime", "specimen_datetime").alias(
                "tat_admit_spec_hr"
            ),
            hours_crossed("specimen_datetime", "result_datetime").alias(
                "tat_spec_rslt_hr"
            ),
        )
        .distinct()
    )


def _load_billed_cultures(release: Release) -> DataFrame:
    is_billed = {
        culture_type: col("px") == code
        for culture_type, code in CULTURE_PROCEDURES.items()
    }
    procedures = release["procedure_event"].filter(any_of(is_billed.values()))
    return procedures.select(
        *_VISIT, "admit_date", explode_matching_labels(is_billed).alias("bc_type")
    ).distinct()


def _load_culture_results(release: Release, source: str) -> DataFrame:
    """Load distinct results for the lab hierarchy's culture tests, dropping those without a specimen timestamp."""
    timestamps = {
        f"{stage}_datetime": combine_date_and_time(f"{stage}_date", f"{stage}_time")
        for stage in ("specimen", "result")
    }
    return (
        dimension_join(
            prefilter_labs(release["lab_result"], source),
            get_culture_test_codes(release),
            ["lab_loinc"],
        )
        .withColumns(timestamps)
        .dropna(subset=["specimen_datetime"])
        .select(*_VISIT, "bc_type", "lab_order_date", "result_date", *timestamps)
        .distinct()
    )


def _build_sepsis_outcomes(
    release: Release, source: str, cultures: DataFrame
) -> DataFrame:
    diagnoses = prefilter_diagnoses(release["diagnosis"], source)
    sepsis_dates = (
        diagnoses.filter(SEPSIS.matches("dx")).select(*_VISIT, "dx_date").distinct()
    )
    in_window = days_between("result_date", "dx_date").between(0, SEPSIS_WINDOW_DAYS)
    per_visit = cultures.join(sepsis_dates, _VISIT, "left").groupBy(*_VISIT)
    return per_visit.agg(F.max(flag(in_window)).alias("sepsis_48h_ind"))
