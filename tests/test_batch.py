"""Tests that batched studies share table scans and write the same output as standalone runs."""

import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from cohortmill.functions.codes import CodeSet
from cohortmill.plans.studies import batch
from cohortmill.plans.studies.blood_cultures import culture_turnaround_times
from cohortmill.sources.release import Release
from cohortmill.sources.schemas import ROW_IDS
from cohortmill.sources.workspace import Workspace
from tests.messy import make_messy_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    capture_physical_plans,
    collect_sorted_rows,
    settings,
    write_release,
)

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def count_table_scans(plans, table):
    return len(re.findall(rf"Location: .*/{re.escape(table)}\]", plans))


@pytest.fixture(scope="module")
def odd_release(tmp_path_factory):
    """Write a messy release with extra rows that repeat an id but have a null patient, code or name."""
    tables = make_messy_tables(seed=1)
    for name, columns in {
        "diagnosis": ["patid", "dx"],
        "lab_result": ["patid", "lab_loinc", "raw_lab_name"],
    }.items():
        tables[name] += [
            row | {column: None} for row in tables[name][::9] for column in columns
        ]
        tables[name].append(tables[name][0] | {ROW_IDS[name]: None})
    return write_release(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="module")
def finished_batch(spark, odd_release, tmp_path_factory):
    """Run a batch with the large-data settings and return its output directory and physical plans."""
    output_dir = tmp_path_factory.mktemp("batch")
    with settings(spark, LARGE_DATA_SETTINGS | FULL_PATHS_CONF):
        return output_dir, capture_physical_plans(
            spark, lambda: batch.study_batch_run(spark, odd_release, output_dir)
        )


@pytest.mark.parametrize("table", ["diagnosis.parquet", "lab_result.parquet"])
def test_five_studies_share_one_scan(finished_batch, table):
    _, plans = finished_batch
    assert count_table_scans(plans, table) == 1


def test_encounters_are_scanned_once_for_last_contacts_and_once_for_cultures(
    finished_batch,
):
    _, plans = finished_batch
    assert count_table_scans(plans, "encounter.parquet") == 2


def test_delivery_exclusions_are_scanned_once(finished_batch):
    _, plans = finished_batch
    assert count_table_scans(plans, "delivery_exclusion_reasons") == 1


def test_culture_turnaround_scans_lab_results_once(spark, odd_release):
    with settings(spark, LARGE_DATA_SETTINGS | FULL_PATHS_CONF):
        plans = capture_physical_plans(
            spark, lambda: culture_turnaround_times(spark, odd_release)
        )
    assert count_table_scans(plans, "lab_result.parquet") == 1


@pytest.mark.parametrize("study", batch.STUDIES)
def test_batch_output_matches_standalone_run(
    spark, odd_release, finished_batch, tmp_path, study
):
    output_dir, _ = finished_batch
    assert not batch.STUDIES[study].extract(spark, odd_release, tmp_path).isEmpty()
    standalone_workspace = Workspace(spark, tmp_path)
    for name in standalone_workspace.names():
        assert_tables_equal(
            standalone_workspace.load(name), pq.read_table(output_dir / name)
        )


def test_rerunning_finished_batch_scans_no_release_tables(
    spark, odd_release, finished_batch
):
    output_dir, _ = finished_batch
    assert odd_release not in capture_physical_plans(
        spark, lambda: batch.study_batch_run(spark, odd_release, output_dir)
    )


def test_single_study_does_not_materialize_shared_scans(spark, odd_release, tmp_path):
    name = "als_mortality_study"
    release = Release(spark, odd_release)
    workspace = Workspace(spark, tmp_path)
    assert "/scratch-" not in capture_physical_plans(
        spark, lambda: batch.run_studies(release, workspace, [name])[name]
    )


def test_empty_release_produces_empty_studies(spark, tmp_path):
    counts_df = batch.study_batch_run(spark, write_release(tmp_path))
    assert collect_sorted_rows(counts_df) == [
        (name, 0, 0) for name in sorted(batch.STUDIES)
    ]


def test_studies_share_one_scan_of_csv_table(
    spark, odd_release, finished_batch, tmp_path
):
    output_dir, _ = finished_batch
    release_dir = shutil.copytree(
        odd_release, tmp_path / "release", ignore=shutil.ignore_patterns("diagnosis.*")
    )
    csv.write_csv(
        pq.read_table(f"{odd_release}/diagnosis.parquet"), release_dir / "diagnosis.csv"
    )
    release = Release(spark, release_dir)
    workspace = Workspace(spark, tmp_path / "output")
    names = ["als_mortality_study", "diabetes_rurality_study"]
    # The first access to a CSV table reads its header. Trigger that now so it is not counted as a scan below.
    release.require({"diagnosis": ["dx"]})
    with settings(spark, FULL_PATHS_CONF):
        plans = capture_physical_plans(
            spark, lambda: batch.run_studies(release, workspace, names)[names[0]]
        )
    assert count_table_scans(plans, "diagnosis.csv") == 1
    for name in names:
        assert_tables_equal(workspace.load(name), pq.read_table(output_dir / name))


def test_code_set_union_matches_codes_from_any_set(spark):
    codes_df = spark.createDataFrame(
        [(dx,) for dx in ["A1", "A12", "B2.1", "B21", "C.1", "C.2", "", None]],
        "dx string",
    )
    combined = CodeSet.union(
        CodeSet(prefixes="A1"),
        CodeSet(categories="B2"),
        CodeSet(prefixes="X", patterns="C%1"),
    )
    assert collect_sorted_rows(codes_df.filter(combined.matches("dx"))) == [
        ("A1",),
        ("A12",),
        ("B2.1",),
        ("C.1",),
    ]
