"""Elevated midlife biomarkers, their treatment, and premature death. Age is the event year minus the birth year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from cohortmill.functions.dates import years_crossed
from cohortmill.functions.values import any_of, bucketize, flag, fill_null
from cohortmill.operators.joins import (
    HotKeys,
    join_features,
    lookup_join,
    prefilter_by_cohort,
)
from cohortmill.operators.phenotypes import (
    diagnosis_date,
    get_latest_dates_by_label,
    integer_bmi,
)
from cohortmill.operators.quality import split_by_value, count_by_step
from cohortmill.operators.quantiles import compute_medians
from cohortmill.operators.reshape import pivot_aggregates
from cohortmill.plans.code_sets import HBA1C, HIGH_RISK_DISEASE, LDL_CHOLESTEROL
from cohortmill.plans.studies.preselection import prefilter_diagnoses, prefilter_labs
from cohortmill.runtime import materialize
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = ["midlife_biomarker_study", "biomarker_long", "high_risk_disease_onset"]

# A biomarker is elevated at or above its threshold.
ELEVATED_THRESHOLDS = {"BMI": 30, "SBP": 130, "A1C": 6.5, "LDL": 130}

# Labels in the drug-class code list: antihypertensive, antidiabetic and lipid-lowering drugs.
DRUG_CLASSES = {"ahd_ind": "AHD", "add_ind": "ADD", "lld_ind": "LLD"}

MIDLIFE_AGES = 40, 60
MAX_GROWTH_AGE = 18
MAX_PREMATURE_DEATH_AGE = 75

_PATIENT = ["patid"]
_MARKERS = {marker.lower(): marker for marker in ELEVATED_THRESHOLDS}


def midlife_biomarker_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_types: int = 3,
    min_elevated: int = 2,
) -> DataFrame:
    """Select patients with several elevated biomarkers at last midlife reading, with drug and premature death flags.

    Patients with an elevated value or a high-risk disease before their index age are retained and flagged
    ``excluded``; the saved ``midlife_eligible`` table omits them.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    readings = workspace.save("biomarker_long", biomarker_long(spark, source))
    profiles = _build_midlife_profiles(readings, min_types, min_elevated).join(
        release["demographic"], "patid"
    )
    cohort = workspace.save("biomarker_wide", profiles, _PATIENT)
    prior_elevated, prior_disease, drugs, outcomes = workspace.save_all(
        {
            "midlife_prior_elevated": cohort.filter(col("raised_early")).select(
                "patid"
            ),
            "midlife_prior_disease": _find_prevalent_cases(release, source, cohort),
            "midlife_drug_classes": _build_drug_class_flags(release, cohort),
            "midlife_deaths": _build_death_outcomes(release, cohort),
        }
    )

    excluded = (
        prior_elevated.union(prior_disease).distinct().withColumn("excluded", lit(1))
    )
    study = join_features(
        cohort, drugs, outcomes, excluded, defaults={"excluded": 0}
    ).select(
        "patid",
        "index_age",
        *_MARKERS,
        *[f"{name}_high" for name in _MARKERS],
        *DRUG_CLASSES,
        bucketize(
            sum(map(col, DRUG_CLASSES)), [1, 2], ["None", "Single", "Multi"]
        ).alias("med_cnt_grp"),
        "premat_dth",
        "excluded",
    )
    eligible = cohort.join(excluded, "patid", "left_anti").drop(
        "birth_date", "raised_early"
    )
    study, eligible = workspace.save_all(
        {"midlife_biomarker_study": study, "midlife_eligible": eligible}, _PATIENT
    )
    steps = {
        "readings": readings,
        "cohort": cohort,
        "prior_elevated": prior_elevated,
        "prior_disease": prior_disease,
        "eligible": eligible,
        "treated": drugs.filter(any_of(col(name) == 1 for name in DRUG_CLASSES)),
        "died": outcomes.dropna(),
        "study": study,
    }
    workspace.save(
        "midlife_step_counts",
        count_by_step(steps | split_by_value(study, "premat_dth", [0, 1])),
    )
    return study


def biomarker_long(spark: SparkSession, source: str) -> DataFrame:
    """Return all patients' deduplicated HbA1c, LDL, systolic and BMI readings, with age and an elevated flag.

    BMI is only reported for patients with an adult height. A missing BMI is derived using the median adult height.
    """
    release = Release(spark, source)
    birth_dates = release["demographic"].select("patid", "birth_date")
    readings = _load_vital_readings(release, birth_dates).unionByName(
        _load_lab_readings(release, source, birth_dates)
    )
    value = col("result_num")
    marker = col("bmk_type")
    is_elevated = any_of(
        (marker == name) & (value >= threshold)
        for name, threshold in ELEVATED_THRESHOLDS.items()
    )
    return readings.filter(value.isNotNull()).select(
        "patid",
        "bmk_type",
        "bmk_date",
        "result_num",
        "result_unit",
        flag(is_elevated).alias("elevated_ind"),
        _age_at("bmk_date").alias("age_at_bmk"),
    )


def high_risk_disease_onset(spark: SparkSession, source: str) -> DataFrame:
    """Return each patient's first diagnosis of cancer, organ failure or another high-mortality disease."""
    release = Release(spark, source)
    onsets = _get_high_risk_onsets(release["diagnosis"]).join(
        release["demographic"], "patid"
    )
    return onsets.select(
        "patid", "onset_date", _age_at("onset_date").alias("onset_age"), "n_codes"
    )


def _age_at(date: str) -> Column:
    return years_crossed("birth_date", date)


def _load_vital_readings(release: Release, birth_dates: DataFrame) -> DataFrame:
    raw_vitals = release["vital"].select(
        "vitalid", "patid", "measure_date", "ht", "wt", "original_bmi", "systolic"
    )
    hot_keys = HotKeys(raw_vitals, _PATIENT)
    vitals = materialize(lookup_join(raw_vitals, birth_dates, _PATIENT, hot=hot_keys))
    adult_vitals = vitals.filter(
        (col("ht") > 0) & (_age_at("measure_date") > MAX_GROWTH_AGE)
    )
    median_heights = materialize(
        compute_medians(adult_vitals, "ht", _PATIENT, "height", hot_keys)
    )

    def build_reading(marker: str, value: Column, unit: str) -> Column:
        return struct(
            lit(marker).alias("bmk_type"),
            value.alias("result_num"),
            lit(unit).alias("result_unit"),
        )

    bmi = when(col("height").isNotNull(), integer_bmi("height"))
    readings = lookup_join(
        vitals.drop("ht"), median_heights, _PATIENT, "left", hot_keys
    ).select(
        "patid",
        "birth_date",
        col("measure_date").alias("bmk_date"),
        inline(
            array(
                build_reading("SBP", col("systolic"), "mmHg"),
                build_reading("BMI", bmi, "ratio"),
            )
        ),
    )
    return readings.distinct()


def _load_lab_readings(
    release: Release, source: str, birth_dates: DataFrame
) -> DataFrame:
    is_hba1c = HBA1C.matches("lab_loinc")
    is_ldl = LDL_CHOLESTEROL.matches("lab_loinc")
    lab_results = prefilter_labs(release["lab_result"], source).filter(
        is_hba1c | is_ldl
    )
    readings = lab_results.select(
        "patid",
        "result_num",
        "result_unit",
        when(is_hba1c, "A1C").otherwise("LDL").alias("bmk_type"),
        coalesce("specimen_date", "lab_order_date", "result_date").alias("bmk_date"),
    )
    return lookup_join(
        readings.distinct(), birth_dates, _PATIENT, hot=HotKeys(readings, _PATIENT)
    )


def _get_high_risk_onsets(diagnoses: DataFrame) -> DataFrame:
    return (
        diagnoses.filter(HIGH_RISK_DISEASE.matches("dx") & diagnosis_date().isNotNull())
        .groupBy("patid")
        .agg(
            F.min(diagnosis_date()).alias("onset_date"),
            count_distinct("dx").alias("n_codes"),
        )
    )


def _build_midlife_profiles(
    readings: DataFrame, min_types: int, min_elevated: int
) -> DataFrame:
    """Return qualifying patients with each biomarker's latest midlife value, computed in a single aggregation."""
    age = col("age_at_bmk")
    in_midlife = age.between(*MIDLIFE_AGES)
    elevated_before_midlife = (col("elevated_ind") == 1) & (age < MIDLIFE_AGES[0])
    relevant = readings.filter(in_midlife | elevated_before_midlife)
    # Midlife readings never precede the index age, so only pre-midlife readings can exclude a patient.
    latest = relevant.groupBy("patid").agg(
        F.min(when(in_midlife, age)).alias("index_age"),
        bool_or(elevated_before_midlife).alias("raised_early"),
        *pivot_aggregates(
            "bmk_type",
            when(in_midlife, struct("bmk_date", "result_num", "elevated_ind")),
            _MARKERS,
        ),
    )
    elevated_flags = {
        f"{name}_high": fill_null(f"{name}.elevated_ind", 0) for name in _MARKERS
    }
    n_types = sum(flag(col(name).isNotNull()) for name in _MARKERS)
    qualified = latest.filter(
        (n_types >= min_types) & (sum(elevated_flags.values()) >= min_elevated)
    )
    return qualified.withColumns(
        elevated_flags | {name: col(f"{name}.result_num") for name in _MARKERS}
    )


def _find_prevalent_cases(
    release: Release, source: str, cohort: DataFrame
) -> DataFrame:
    diagnoses = prefilter_diagnoses(release["diagnosis"], source)
    onsets = cohort.join(
        _get_high_risk_onsets(prefilter_by_cohort(diagnoses, cohort)), "patid"
    )
    return onsets.filter(_age_at("onset_date") < col("index_age")).select("patid")


def _build_drug_class_flags(release: Release, cohort: DataFrame) -> DataFrame:
    """Flag drug classes prescribed at or after the index age. Only the latest order per class needs checking."""
    orders = prefilter_by_cohort(release["prescribing"], cohort).select(
        "patid",
        col("rxnorm_cui").alias("code"),
        coalesce("rx_start_date", "rx_order_date").alias("date"),
    )
    latest_orders = get_latest_dates_by_label(
        orders, release.code_list("drug_class"), DRUG_CLASSES, ["code"]
    )
    flags = [
        flag(_age_at(name) >= col("index_age")).alias(name) for name in DRUG_CLASSES
    ]
    return join_features(cohort, latest_orders).select("patid", *flags)


def _build_death_outcomes(release: Release, cohort: DataFrame) -> DataFrame:
    earliest_deaths = (
        release["death"].groupBy("patid").agg(F.min("death_date").alias("death_date"))
    )
    ages = join_features(cohort, earliest_deaths).select(
        "patid", _age_at("death_date").alias("age_at_death")
    )
    return ages.withColumn(
        "premat_dth", flag(col("age_at_death") <= MAX_PREMATURE_DEATH_AGE)
    )
