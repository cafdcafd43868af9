"""Resumable batch execution of studies against a release."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortmill.functions.values import any_of
from cohortmill.operators.joins import dimension_join
from cohortmill.operators.quality import count_by_step
from cohortmill.plans.code_sets import HBA1C, LDL_CHOLESTEROL, STUDY_DIAGNOSES
from cohortmill.plans.studies.als import als_mortality_study
from cohortmill.plans.studies.biomarkers import midlife_biomarker_study
from cohortmill.plans.studies.blood_cultures import (
    blood_culture_sepsis_study,
    get_culture_test_codes,
)
from cohortmill.plans.studies.deliveries import delivery_rurality_study
from cohortmill.plans.studies.diabetes import (
    diabetes_rurality_study,
    diabetes_test_conditions,
)
from cohortmill.plans.studies.preselection import BatchSource
from cohortmill.runtime import run_concurrently, materialize
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = ["study_batch_run"]

_LOG = logging.getLogger(__name__)

# The columns that the studies read from each table.
REQUIRED_COLUMNS = {
    "demographic": "patid birth_date sex race hispanic",
    "encounter": "encounterid patid enc_type admit_date admit_time admitting_source facilityid facility_location",
    "diagnosis": "diagnosisid patid encounterid enc_type admit_date dx dx_type dx_date",
    "procedure_event": "patid encounterid admit_date px",
    "prescribing": "patid rxnorm_cui rx_order_date rx_start_date",
    "lab_result": """lab_result_cm_id patid encounterid lab_loinc raw_lab_name result_num result_unit
        lab_order_date specimen_date specimen_time result_date result_time""",
    "vital": "vitalid patid measure_date ht wt original_bmi systolic",
    "death": "patid death_date",
    "geocoded_address": "addressid patid fips_block_group_id_2020 fips_tract_id_2020 address_period_start",
    "ref_lookup": "list_name code code_type label score",
}


@dataclass(frozen=True)
class Study:
    """A job that saves a study table under its own name, and the input tables it needs beyond the common ones."""

    extract: Callable[[SparkSession, BatchSource, str], DataFrame]
    also_reads: Sequence[str]

    @property
    def tables(self) -> list[str]:
        """All tables that the study reads."""
        return ["demographic", "diagnosis", "ref_lookup", *self.also_reads]


STUDIES = {
    "als_mortality_study": Study(
        als_mortality_study, ["prescribing", "death", "encounter"]
    ),
    "blood_culture_sepsis_study": Study(
        blood_culture_sepsis_study, ["encounter", "procedure_event", "lab_result"]
    ),
    "midlife_biomarker_study": Study(
        midlife_biomarker_study, ["lab_result", "vital", "prescribing", "death"]
    ),
    "delivery_rurality_study": Study(
        delivery_rurality_study, ["geocoded_address", "vital"]
    ),
    "diabetes_rurality_study": Study(
        diabetes_rurality_study, ["geocoded_address", "lab_result"]
    ),
}


def _preselect_diagnoses(release: Release) -> DataFrame:
    return release["diagnosis"].filter(STUDY_DIAGNOSES.matches("dx"))


def _preselect_labs(release: Release) -> DataFrame:
    culture_codes = (
        get_culture_test_codes(release)
        .select("lab_loinc", lit(True).alias("is_culture"))
        .distinct()
    )
    is_biomarker = HBA1C.matches("lab_loinc") | LDL_CHOLESTEROL.matches("lab_loinc")
    flagged = dimension_join(
        release["lab_result"], culture_codes, ["lab_loinc"], "left"
    )
    return flagged.filter(
        col("is_culture") | is_biomarker | any_of(diabetes_test_conditions().values())
    )


# Several studies each need a small subset of these large tables. Each prefilter selects all subsets in one scan.
SHARED_SCANS = {"diagnosis": _preselect_diagnoses, "lab_result": _preselect_labs}


def study_batch_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run all five studies and return row and patient counts for each study table.

    A rerun with the same output folder skips studies already completed for this release.
    """
    tables = run_studies(
        Release(spark, source), Workspace(spark, output), list(STUDIES)
    )
    return (
        count_by_step(tables)
        .withColumnRenamed("step", "study")
        .select("study", "n_rows", "n_patients")
    )


def run_studies(
    release: Release, workspace: Workspace, names: Sequence[str]
) -> Mapping[str, DataFrame]:
    """Return each named study's saved table, building it if needed. Fails fast on an invalid release."""
    release.require(
        {
            table: REQUIRED_COLUMNS[table].split()
            for name in names
            for table in STUDIES[name].tables
        }
    )
    # Fingerprint before reading any rows, so a release that changes mid-run invalidates the completion markers.
    fingerprints = {name: release.fingerprint(STUDIES[name].tables) for name in names}
    pending = [
        STUDIES[name]
        for name in names
        if not workspace.is_finished(name, fingerprints[name])
    ]
    source = _materialize_shared_scans(release, pending)
    tasks = [
        partial(_get_or_build_study_table, source, workspace, name, fingerprints[name])
        for name in names
    ]
    return dict(zip(names, run_concurrently(release.spark, *tasks)))


def _materialize_shared_scans(
    release: Release, studies: Sequence[Study]
) -> BatchSource:
    """Prefilter and materialize each large table read by more than one of the studies."""

    def materialize_scan(table: str) -> DataFrame:
        return materialize(
            SHARED_SCANS[table](release).select(REQUIRED_COLUMNS[table].split())
        )

    shared_tables = [
        table
        for table in SHARED_SCANS
        if sum(table in study.tables for study in studies) > 1
    ]
    prefiltered = run_concurrently(
        release.spark, *[partial(materialize_scan, table) for table in shared_tables]
    )
    return BatchSource(release.folder, dict(zip(shared_tables, prefiltered)))


def _get_or_build_study_table(
    source: BatchSource, workspace: Workspace, name: str, fingerprint: str
) -> DataFrame:
    if workspace.is_finished(name, fingerprint):
        _LOG.info("%s is already finished for this release", name)
        return workspace.load(name)
    table = STUDIES[name].extract(workspace.spark, source, workspace.folder)
    workspace.mark_finished(name, fingerprint)
    return table
