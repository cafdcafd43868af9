"""Riluzole and mortality in amyotrophic lateral sclerosis (ALS).

A confirmed case has ALS diagnosis codes on at least two distinct dates. The earliest is the index date.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, replace, trim
from pyspark.sql.types import StructType

from cohortmill.functions.codes import contains_in_order
from cohortmill.functions.dates import days_between, years_between, years_crossed
from cohortmill.functions.values import flag, fill_null
from cohortmill.operators import phenotypes
from cohortmill.operators.joins import (
    join_features,
    dimension_join,
    lookup_join,
    prefilter_by_cohort,
)
from cohortmill.operators.outcomes import (
    find_conflicting_deaths,
    died_within,
    derive_mortality_outcome,
)
from cohortmill.operators.quality import require_same_keys
from cohortmill.plans.code_sets import ALS
from cohortmill.plans.studies.preselection import prefilter_diagnoses
from cohortmill.runtime import run_concurrently, materialize
from cohortmill.sources.release import Release
from cohortmill.sources.schemas import COMORBIDITY_FLAGS, SCHEMAS
from cohortmill.sources.workspace import Workspace

__all__ = [
    "als_mortality_study",
    "als_augmented_study",
    "als_analytic_set",
    "als_patient_extract",
    "als_riluzole_orders",
    "als_comorbidity_index",
    "als_baseline_function",
]

STUDY_END = datetime.date(2025, 8, 1)

# Lookback window before the index date for baseline observations.
LOOKBACK_DAYS = 60

# The flowsheet entry for each functional rating, and the values that indicate no impairment. The first unimpaired
# value is the default when a rating is missing.
RATING_ENTRIES = {
    "lgs": "LUE Grip Strength",
    "rgs": "RUE Grip Strength",
    "speech": "Characteristics of Speech",
}
UNIMPAIRED = {
    "lgs": ["Fair", "Strong"],
    "rgs": ["Fair", "Strong"],
    "speech": ["Normal"],
}

# Labels for nutritional and respiratory support in the endpoint code list.
SUPPORT_LABELS = {"nutr_supp": "nutrition-support", "resp_supp": "respiratory-support"}

_PATIENT = ["patid"]


def als_mortality_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study_end: datetime.date = STUDY_END,
) -> DataFrame:
    """Build one row per ALS patient with riluzole exposure and a death or censoring outcome.

    Patients with conflicting death records are censored at their last visit and listed in ``als_death_conflicts``.
    """
    return _build_mortality_study(
        Release(spark, source), source, Workspace(spark, output), study_end
    )


def als_augmented_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study_end: datetime.date = STUDY_END,
) -> DataFrame:
    """Build the ALS study table with baseline body size and nutritional and respiratory support flags.

    Also saves the comorbidity and functional rating tables, for analyses that adjust for severity.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    study = _build_mortality_study(release, source, workspace, study_end)
    cohort = study.select("patid", col("dx_date1").alias("index_date"))
    body_size, (support, _), _ = run_concurrently(
        spark,
        lambda: workspace.save(
            "als_body_size", _build_body_size_features(release, cohort), _PATIENT
        ),
        lambda: workspace.save_all(_build_coded_covariates(release, cohort), _PATIENT),
        lambda: workspace.save(
            "als_baseline_function", _build_function_ratings(release, cohort), _PATIENT
        ),
    )
    augmented = join_features(study, body_size, support)
    require_same_keys(study, augmented, _PATIENT, "als_augmented_study")
    return workspace.save("als_augmented_study", augmented)


def als_analytic_set(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    study_end: datetime.date = STUDY_END,
) -> DataFrame:
    """Build the warehouse ALS cohort with all covariates, conformed to the analytic set schema.

    The result is saved as ``analytic_set``, so the output folder can be used as the source of any analysis job.
    """
    workspace = Workspace(spark, output)
    study = als_augmented_study(spark, source, workspace.folder, study_end)
    patients = join_features(
        study,
        workspace.load("als_comorbidity_index"),
        workspace.load("als_baseline_function"),
    )
    return workspace.save(
        "analytic_set", patients.to(StructType.fromDDL(SCHEMAS["analytic_set"]))
    )


def als_patient_extract(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract ALS patients with age at onset and days to death and last contact, one row per reported death date."""
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    cohort = workspace.save("als_first_diagnosis", _build_als_cohort(release))
    visits_by_patient = prefilter_by_cohort(release["encounter"], cohort).groupBy(
        "patid"
    )
    last_contact = visits_by_patient.agg(
        F.max(coalesce("discharge_date", "admit_date")).alias("censor_date")
    )
    censor_dates = workspace.save(
        "als_censor", last_contact.join(cohort, "patid", "left_semi")
    )
    deaths = prefilter_by_cohort(release["death"], cohort).distinct()
    patients = join_features(
        cohort.join(release["demographic"], "patid"), censor_dates
    ).join(deaths, "patid", "left")
    extract = patients.select(
        "patid",
        col("index_date").alias("first_als_date"),
        "birth_date",
        F.round(years_between("birth_date", "index_date"))
        .cast("int")
        .alias("age_at_als1dx"),
        "sex",
        "race",
        "hispanic",
        "death_date",
        days_between("index_date", "death_date").alias("days_als1dx_to_death"),
        days_between("index_date", "censor_date").alias("days_als1dx_to_censor"),
    )
    return workspace.save("als_patient_extract", extract)


def als_riluzole_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract ALS patients' distinct riluzole orders, matched by code or free-text name, with days since index."""
    release = Release(spark, source)
    riluzole_drugs = release.code_list("drug_name").filter(
        contains_in_order("label", "riluz")
    )
    codes = riluzole_drugs.select(
        col("code").alias("rxnorm_cui"), lit(True).alias("is_coded")
    ).distinct()
    cohort = materialize(_build_als_cohort(release).select("patid", "index_date"))
    flagged = dimension_join(
        prefilter_by_cohort(release["prescribing"], cohort),
        codes,
        ["rxnorm_cui"],
        "left",
    )
    matched = flagged.filter(
        col("is_coded") | contains_in_order("raw_rx_med_name", "riluz")
    ).drop("raw_rx_med_name")
    orders = lookup_join(matched, cohort, _PATIENT).select(
        "patid",
        "encounterid",
        "rx_order_date",
        days_between("index_date", "rx_order_date").alias("days_order_since_als1dx"),
        "rx_start_date",
        days_between("index_date", "rx_start_date").alias("days_start_since_als1dx"),
        "rx_end_date",
        "rx_dose_ordered",
        "rx_dose_ordered_unit",
        "rx_dose_form",
        "rx_refills",
        "rx_days_supply",
        "rx_frequency",
    )
    # The hash limits skew in the sort: a patient with many orders on one date can span several partitions.
    sorted_orders = orders.distinct().orderBy(
        "patid", asc_nulls_last("rx_start_date"), F.hash(*orders.columns)
    )
    return Workspace(spark, output).save("als_riluzole_orders", sorted_orders)


def als_comorbidity_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ALS patient's weighted comorbidity score and 17 flags from diagnoses up to the index date."""
    release = Release(spark, source)
    return _build_comorbidity_features(
        release,
        materialize(_build_als_cohort(release)),
        _load_diagnosis_events(release),
    )


def als_baseline_function(spark: SparkSession, source: str) -> DataFrame:
    """Return each ALS patient's latest flowsheet grip and speech ratings, with impairment flags."""
    release = Release(spark, source)
    return _build_function_ratings(release, materialize(_build_als_cohort(release)))


def impairment_flags() -> dict[str, Column]:
    """Return a flag expression per rating column, set when the trimmed value is not listed in ``UNIMPAIRED``."""
    rating_by_flag = {"lgs_weak": "lgs", "rgs_weak": "rgs", "speech_abn": "speech"}
    return {
        name: flag(~trim(rating).isin(UNIMPAIRED[rating]))
        for name, rating in rating_by_flag.items()
    }


def _build_als_cohort(release: Release) -> DataFrame:
    return phenotypes.build_confirmed_cohort(release["diagnosis"], ALS).join(
        release["demographic"], "patid", "left_semi"
    )


def _build_mortality_study(
    release: Release, source: str, workspace: Workspace, study_end: datetime.date
) -> DataFrame:
    diagnoses = prefilter_diagnoses(release["diagnosis"], source)
    patients = phenotypes.build_confirmed_cohort(diagnoses, ALS).join(
        release["demographic"], "patid"
    )
    cohort = patients.select(
        "patid",
        "dx_cnt",
        col("index_date").alias("dx_date1"),
        "sex",
        "race",
        col("hispanic").alias("ethnicity"),
        years_crossed("birth_date", "index_date").alias("age_at_dx_date1"),
    )
    cohort = workspace.save("als_cohort", cohort, _PATIENT)

    drugs = release.code_list("drug_name").filter(
        (col("code_type") == "RXNORM") & contains_in_order("label", "riluzol")
    )
    spans = phenotypes.compute_exposure_spans(
        prefilter_by_cohort(release["prescribing"], cohort), drugs
    )
    exposure = join_features(cohort, spans).select(
        "patid",
        flag(col("n_orders") > 0).alias("riluzole_ind"),
        fill_null("duration_days", 0).alias("riluzole_dur"),
    )
    outcome = derive_mortality_outcome(
        cohort, release["death"], release["encounter"], study_end
    )
    conflicts = find_conflicting_deaths(release["death"]).join(
        cohort, "patid", "left_semi"
    )
    *features, _ = run_concurrently(
        release.spark,
        lambda: workspace.save("als_exposure", exposure, _PATIENT),
        lambda: workspace.save("als_outcome", outcome, _PATIENT),
        lambda: workspace.save("als_death_conflicts", conflicts),
    )
    death_flags = {
        "mort_1yr": died_within(365, "dx_date1"),
        "mort_3yr": died_within(3 * 365, "dx_date1"),
    }
    return workspace.save(
        "als_mortality_study",
        join_features(cohort, *features).withColumns(death_flags),
        _PATIENT,
    )


def _build_body_size_features(release: Release, cohort: DataFrame) -> DataFrame:
    return phenotypes.with_body_size(cohort, "index_date", release["vital"]).drop(
        "index_date"
    )


def _load_diagnosis_events(release: Release) -> DataFrame:
    return phenotypes.normalise_coded_events(release["diagnosis"], "dx")


def _build_coded_covariates(
    release: Release, cohort: DataFrame
) -> dict[str, DataFrame]:
    """Build the support and comorbidity tables from a single diagnosis scan, filtered to codes on either list."""
    join_keys = ["code", "code_type"]
    codes = (
        release.code_list("endpoint")
        .union(release.code_list("comorbidity"))
        .select(join_keys)
    )
    diagnoses = materialize(
        dimension_join(
            prefilter_by_cohort(_load_diagnosis_events(release), cohort),
            codes,
            join_keys,
            "left_semi",
        )
    )
    return {
        "als_support": _build_support_flags(release, cohort, diagnoses),
        "als_comorbidity_index": _build_comorbidity_features(
            release, cohort, diagnoses
        ),
    }


def _build_support_flags(
    release: Release, cohort: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    events = prefilter_by_cohort(
        diagnoses.unionByName(
            phenotypes.normalise_coded_events(release["procedure_event"], "px")
        ),
        cohort,
    )
    latest_dates = phenotypes.get_latest_dates_by_label(
        events, release.code_list("endpoint"), SUPPORT_LABELS
    )
    flags = [
        flag(days_between(name, "index_date") <= LOOKBACK_DAYS).alias(name)
        for name in SUPPORT_LABELS
    ]
    return join_features(cohort, latest_dates).select("patid", *flags)


def _build_comorbidity_features(
    release: Release, cohort: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    return phenotypes.compute_comorbidity_index(
        cohort, diagnoses, release.code_list("comorbidity"), COMORBIDITY_FLAGS
    )


def _build_function_ratings(release: Release, cohort: DataFrame) -> DataFrame:
    latest_ratings = phenotypes.get_latest_observations(
        cohort, release["obs_clin"], RATING_ENTRIES, LOOKBACK_DAYS
    )
    cleaned = {
        name: fill_null(trim(replace(name, lit("###"))), UNIMPAIRED[name][0])
        for name in RATING_ENTRIES
    }
    return (
        join_features(cohort.select("patid"), latest_ratings)
        .withColumns(cleaned)
        .withColumns(impairment_flags())
    )
