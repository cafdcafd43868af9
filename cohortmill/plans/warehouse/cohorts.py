"""Rule-based cohorts built from encounters and measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from cohortmill.functions.dates import days_between, years_between
from cohortmill.functions.values import (
    BMI_CUTOFFS,
    any_of,
    body_mass_index,
    bucketize,
    flag,
)
from cohortmill.operators.joins import join_features, lookup_join
from cohortmill.operators.phenotypes import compute_exposure_spans
from cohortmill.operators.quality import count_by_step
from cohortmill.plans.code_sets import (
    HYPERTENSION,
    INPATIENT,
    OFFICE_VISIT,
    SERUM_CREATININE,
)
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = [
    "uncontrolled_bp_cohort",
    "long_stay_high_creatinine",
    "pediatric_admissions",
    "bmi_class_counts",
    "drug_class_spans",
]

# Inclusive lower thresholds, in mmHg, for high and very high systolic blood pressure.
HIGH_SYSTOLIC = 140
VERY_HIGH_SYSTOLIC = 160

_VISIT = ["patid", "encounterid"]


def uncontrolled_bp_cohort(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return patients with uncontrolled blood pressure, with a flag for each of three inclusion rules.

    The rules are (a) a very high reading at an office visit, (b) a high reading at an office visit plus a hypertension
    diagnosis, and (c) high readings at two or more encounters of any type.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    office_procedures = release["procedure_event"].filter(OFFICE_VISIT.matches("px"))
    vitals = release["vital"].select(
        "vitalid", *_VISIT, "measure_date", "systolic", "diastolic"
    )
    hypertension_dx = release["diagnosis"].filter(HYPERTENSION.matches("dx"))
    office_visits, high_readings, history = workspace.save_all(
        {
            "office_visits": office_procedures.select(*_VISIT).dropna().distinct(),
            "high_bp_readings": vitals.filter(col("systolic") >= HIGH_SYSTOLIC),
            "hypertension_history": hypertension_dx.groupBy("patid").agg(
                F.min("dx_date").alias("first_dx_date")
            ),
        }
    )

    visit_peaks = (
        high_readings.dropna(subset=_VISIT)
        .groupBy(*_VISIT)
        .agg(F.max("systolic").alias("peak"))
    )
    patients = (
        join_features(
            visit_peaks, office_visits.withColumn("in_office", lit(True)), on=_VISIT
        )
        .groupBy("patid")
        .agg(
            F.max(when(col("in_office"), col("peak"))).alias("office_peak"),
            count("*").alias("visits"),
        )
    )
    rules = {
        "rule_a": col("office_peak") >= VERY_HIGH_SYSTOLIC,
        "rule_b": col("office_peak").isNotNull() & col("diagnosed"),
        "rule_c": col("visits") >= 2,
    }
    eligible = join_features(
        patients, history.withColumn("diagnosed", lit(True))
    ).filter(any_of(rules.values()))
    cohort = eligible.select(
        "patid", *[flag(rule).alias(name) for name, rule in rules.items()]
    )
    cohort = workspace.save("uncontrolled_bp_cohort", cohort)
    per_rule = {
        f"uncontrolled_bp_{name}": cohort.filter(col(name) == 1).select("patid")
        for name in rules
    }
    workspace.save_all(
        per_rule
        | {"uncontrolled_bp_counts": count_by_step({"any_rule": cohort, **per_rule})}
    )
    return cohort


def long_stay_high_creatinine(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_days: int = 2,
    limit: float = 4.0,
) -> DataFrame:
    """Return long inpatient stays with serum creatinine above ``limit``, a sign of kidney injury."""
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    stays = release["encounter"].filter(INPATIENT.matches("enc_type"))
    stays = stays.select(
        *_VISIT,
        "admit_date",
        days_between("admit_date", "discharge_date").alias("los_days"),
    )
    labs = release["lab_result"].filter(SERUM_CREATININE.matches("lab_loinc"))
    long_stays, creatinine = workspace.save_all(
        {
            "long_stays": stays.filter(col("los_days") >= min_days),
            "creatinine_results": labs.select(
                "lab_result_cm_id", *_VISIT, "result_num", "result_unit"
            ).distinct(),
        }
    )
    elevated = creatinine.filter(col("result_num") > limit).groupBy(*_VISIT)
    elevated = elevated.agg(
        count("*").alias("n_high"), F.max("result_num").alias("max_creatinine")
    )
    cohort = long_stays.join(elevated, _VISIT).select(
        "encounterid", "patid", "los_days", "n_high", "max_creatinine"
    )
    cohort = workspace.save("long_stay_high_creatinine", cohort)
    workspace.save(
        "long_stay_counts", cohort.agg(count_distinct("patid").alias("n_patients"))
    )
    return cohort


def pediatric_admissions(
    spark: SparkSession, source: str, output: str | None = None, below_age: int = 18
) -> DataFrame:
    """Return inpatient admissions of patients younger than ``below_age``, with their exact age at admission."""
    release = Release(spark, source)
    stays = (
        release["encounter"]
        .filter(INPATIENT.matches("enc_type"))
        .select(*_VISIT, "admit_date", "discharge_date")
    )
    admissions = (
        lookup_join(
            stays, release["demographic"].select("patid", "birth_date"), ["patid"]
        )
        .withColumn("age_at_admit", years_between("birth_date", "admit_date"))
        .filter(col("age_at_admit") < below_age)
        .select(
            "encounterid",
            "patid",
            "birth_date",
            "admit_date",
            "discharge_date",
            "age_at_admit",
        )
    )
    return Workspace(spark, output).save("pediatric_admissions", admissions)


def bmi_class_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count patients and readings per BMI category, deriving BMI from height and weight when it is not recorded."""
    vitals = Release(spark, source)["vital"].filter(col("ht") > 0)
    bmi = coalesce("original_bmi", F.round(body_mass_index("wt", "ht")))
    category = bucketize(
        "bmi", BMI_CUTOFFS, ["underweight", "normal", "overweight", "obese"]
    )
    readings = (
        vitals.select("vitalid", "patid", bmi.alias("bmi"))
        .dropna()
        .withColumn("bmi_category", category)
    )
    by_category = (
        Workspace(spark, output).save("bmi_readings", readings).groupBy("bmi_category")
    )
    return by_category.agg(
        count_distinct("patid").alias("pat_cnt"), count("*").alias("reading_cnt")
    )


def drug_class_spans(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate prescriptions to one row per patient and drug class, with order count, start date and duration."""
    release = Release(spark, source)
    drug_classes = (
        release.code_list("drug_class")
        .select("code", col("label").alias("drug_class"))
        .dropna()
    )
    return compute_exposure_spans(release["prescribing"], drug_classes, ["drug_class"])
