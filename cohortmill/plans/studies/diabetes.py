"""Study of HbA1c at first type 2 diabetes diagnosis by the patient's area of residence."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from cohortmill.functions.codes import explode_matching_labels, contains_in_order
from cohortmill.functions.dates import months_crossed, years_crossed
from cohortmill.operators.joins import HotKeys, lookup_join, prefilter_by_cohort
from cohortmill.operators.ordered import with_row_number
from cohortmill.operators.phenotypes import diagnosis_date, build_incident_cohort
from cohortmill.operators.quality import count_by_step
from cohortmill.plans.code_sets import (
    DIABETES,
    FASTING_GLUCOSE,
    HBA1C,
    TYPE_1_OR_GESTATIONAL,
    UNCOMPLICATED_TYPE_2,
)
from cohortmill.plans.studies.areas import (
    AREA_COLUMNS,
    with_area_indices,
    with_nearest_address,
)
from cohortmill.plans.studies.preselection import prefilter_diagnoses, prefilter_labs
from cohortmill.runtime import run_concurrently, materialize
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = [
    "diabetes_rurality_study",
    "incident_diabetes_cohort",
    "diabetes_labs_near_index",
]

STUDY_START = datetime.date(2010, 1, 1)

# Include lab results up to this many calendar months before or after the index diagnosis.
LAB_WINDOW_MONTHS = 4

_PATIENT = ["patid"]


def diabetes_rurality_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one row per incident type 2 patient with the HbA1c closest to diagnosis and area indices at that time.

    Patients without an HbA1c in the window or an area ranking are excluded. The study table has no dates or geocodes.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    cohort = workspace.save(
        "incident_diabetes_cohort", incident_diabetes_cohort(spark, source), _PATIENT
    )
    index = cohort.select("patid", "index_date")

    def save_addresses_and_areas() -> tuple[DataFrame, DataFrame]:
        nearest = workspace.save(
            "diabetes_addresses", with_nearest_address(release, index, "index_date")
        )
        return nearest, workspace.save(
            "diabetes_areas", with_area_indices(release, nearest)
        )

    def save_labs() -> list[DataFrame]:
        labs = _get_labs_near_index(release, source, index)
        return workspace.save_all(
            {
                f"diabetes_{test}": labs.filter(col("test") == test)
                for test in ("hba1c", "fbg")
            }
        )

    (addresses, areas), (hba1c, glucose) = run_concurrently(
        spark, save_addresses_and_areas, save_labs
    )
    closest_hba1c = hba1c.filter(col("closeness") == 1).select(
        "patid", col("result_num").alias("hba1c")
    )
    study = cohort.join(areas, "patid").join(closest_hba1c, "patid")
    study = study.select(
        "patid", "age_at_t2dm", "sex", "race", "hispanic", "hba1c", *AREA_COLUMNS
    )
    study = workspace.save("diabetes_rurality_study", study, _PATIENT)
    steps = {
        "cohort": cohort,
        "addresses": addresses,
        "areas": areas,
        "hba1c": hba1c,
        "fbg": glucose,
        "study": study,
    }
    workspace.save("diabetes_step_counts", count_by_step(steps))
    return study


def incident_diabetes_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Return patients whose first diabetes code is uncomplicated type 2, with no type 1 or gestational code ever."""
    release = Release(spark, source)
    diagnoses = prefilter_diagnoses(release["diagnosis"], source)
    cases = build_incident_cohort(
        diagnoses, DIABETES, UNCOMPLICATED_TYPE_2, TYPE_1_OR_GESTATIONAL
    )
    age = years_crossed("birth_date", "index_date").alias("age_at_t2dm")
    patients = cases.filter(col("index_date") >= STUDY_START).join(
        release["demographic"], "patid"
    )
    return patients.select(*cases.columns, age, "sex", "race", "hispanic")


def diabetes_labs_near_index(spark: SparkSession, source: str) -> DataFrame:
    """Return HbA1c and fasting glucose results near each patient's first diabetes diagnosis, ranked by proximity."""
    release = Release(spark, source)
    diagnoses = release["diagnosis"].filter(DIABETES.matches("dx"))
    index = materialize(
        diagnoses.groupBy("patid").agg(F.min(diagnosis_date()).alias("index_date"))
    )
    return _get_labs_near_index(release, source, index)


def diabetes_test_conditions() -> dict[str, Column]:
    """Return conditions that match HbA1c and fasting glucose results by LOINC code or free-text lab name."""
    name_col = "raw_lab_name"
    return {
        "hba1c": HBA1C.matches("lab_loinc")
        | contains_in_order(name_col, "hba1c")
        | contains_in_order(name_col, "hemoglob", "a1c"),
        "fbg": FASTING_GLUCOSE.matches("lab_loinc")
        | contains_in_order(name_col, "fasting", "glucose"),
    }


def _get_labs_near_index(release: Release, source: str, index: DataFrame) -> DataFrame:
    labs = prefilter_by_cohort(
        prefilter_labs(release["lab_result"], source), index
    ).select(
        "lab_result_cm_id",
        explode_matching_labels(diabetes_test_conditions()).alias("test"),
        "patid",
        "result_num",
        "result_unit",
        coalesce("specimen_date", "result_date", "lab_order_date").alias("lab_date"),
    )
    months_from_index = months_crossed("index_date", "lab_date")
    labs_in_window = (
        lookup_join(labs.distinct(), index, _PATIENT, hot=HotKeys(labs, _PATIENT))
        .withColumns(
            {"month_dx1_lab": months_from_index, "distance": F.abs(months_from_index)}
        )
        .filter(col("distance") <= LAB_WINDOW_MONTHS)
        .select(
            "lab_result_cm_id",
            "test",
            "patid",
            "result_num",
            "result_unit",
            "month_dx1_lab",
            "distance",
        )
    )
    ranked_labs = with_row_number(
        labs_in_window, ["patid", "test"], ["distance", "lab_result_cm_id"], "closeness"
    )
    return ranked_labs.withColumn("closeness", col("closeness").cast("int")).drop(
        "distance"
    )
