"""Tests for job behaviour beyond the returned rows: intermediate tables, reports, restarts, parameters and the CLI."""

import inspect
import re
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortmill import cli
from cohortmill.plans.analysis.description import exploratory_profile_report
from cohortmill.plans.analysis.files import analytic_set_file_roundtrip
from cohortmill.plans.analysis.preparation import analytic_set_prepare
from cohortmill.plans.catalog import JOBS
from cohortmill.plans.statements import load_statement
from cohortmill.plans.studies import als, batch
from cohortmill.plans.studies.als_analysis import als_warehouse_to_hazard
from cohortmill.plans.warehouse import (
    cohorts,
    extracts,
    feasibility,
    measurements,
    quality,
)
from cohortmill.sources.release import ReleaseError
from cohortmill.sources.workspace import Workspace
from tests.support import (
    assert_close,
    assert_tables_equal,
    parse_date,
    to_indexed_pandas,
    read_output,
    read_table,
    collect_sorted_rows,
    run_sql,
    write_release,
)


def never_again(*_):
    raise AssertionError("a finished study was extracted again")


def assert_outputs_match_sql(spark, release, output_dir, *table_names):
    for name in table_names:
        assert_tables_equal(
            Workspace(spark, output_dir).load(name),
            run_sql(release, load_statement(name)),
        )


def test_als_study_matches_hand_computed_results(spark, tmp_path):
    day_offsets = {
        "died": 365,
        "late": 366,
        "disputed": 30,
        "rule_out": 0,
        "stranger": 30,
    }
    death_offsets = [*day_offsets.items(), ("died", 365), ("disputed", 31)]
    release = write_release(
        tmp_path / "release",
        demographic=[
            {"patid": patid, "birth_date": "1950-12-31"}
            for patid in day_offsets
            if patid != "stranger"
        ],
        diagnosis=[
            {"patid": p, "dx": "G12.21", "dx_date": parse_date("2020-01-01", n)}
            for p in day_offsets
            for n in (0, day_offsets[p])
        ],
        death=[
            {"patid": p, "death_date": parse_date("2020-01-01", n)}
            for p, n in death_offsets
        ],
        encounter=[
            {"patid": "disputed", "admit_date": date}
            for date in ("2025-08-01", "2025-08-02")
        ],
        prescribing=[
            {
                "patid": "died",
                "rxnorm_cui": "1",
                "rx_start_date": parse_date("2020-02-01", n),
            }
            for n in (0, 10)
        ],
        ref_lookup=[
            {
                "list_name": "drug_name",
                "code": "1",
                "code_type": "RXNORM",
                "label": "RILUZOLE 50 MG",
            }
        ],
    )
    study = als.als_mortality_study(spark, release, tmp_path)
    assert collect_sorted_rows(
        study.drop("dx_cnt", "dx_date1", "sex", "race", "ethnicity")
    ) == [
        ("died", 70, 1, 10, 1, parse_date("2020-12-31"), 1, 1),
        ("disputed", 70, 0, 0, 0, parse_date("2025-08-01"), 0, 0),
        ("late", 70, 0, 0, 1, parse_date("2021-01-01"), 0, 1),
    ]
    assert list(read_output(tmp_path, "als_death_conflicts").patid) == ["disputed"] * 2
    hazards = collect_sorted_rows(als_warehouse_to_hazard(spark, release).drop("term"))
    assert hazards == [(None, None, None, 3, 2)] * 2


def test_rerun_overwrites_partial_output(spark, messy_release, tmp_path):
    als.als_augmented_study(spark, messy_release, tmp_path)
    (tmp_path / "als_outcome" / "part-torn.parquet").write_bytes(
        b"half a file, made up for the test"
    )
    als.als_augmented_study(spark, messy_release, tmp_path)
    table_names = [
        "als_mortality_study",
        "als_augmented_study",
        "als_comorbidity_index",
        "als_baseline_function",
    ]
    assert_outputs_match_sql(spark, messy_release, tmp_path, *table_names)


def test_extraction_output_is_valid_analysis_input(spark, messy_release, tmp_path):
    patients = als.als_analytic_set(spark, messy_release, tmp_path)
    assert (
        to_indexed_pandas(exploratory_profile_report(spark, tmp_path), "variable").n[
            "cci_tot"
        ]
        == patients.count()
    )


def test_batch_resumes_from_failed_study(spark, messy_release, tmp_path, monkeypatch):
    failing_study = "diabetes_rurality_study"

    def fail_after_partial_write(session, _source, output_dir):
        Workspace(session, output_dir).save(
            failing_study, session.createDataFrame([("partial",)], "patid string")
        )
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(
            batch.STUDIES,
            failing_study,
            replace(batch.STUDIES[failing_study], extract=fail_after_partial_write),
        )
        batch.study_batch_run(spark, messy_release, tmp_path)
    for name in batch.STUDIES.keys() - {failing_study}:
        monkeypatch.setitem(
            batch.STUDIES, name, replace(batch.STUDIES[name], extract=never_again)
        )
    counts = batch.study_batch_run(spark, messy_release, tmp_path)
    assert_tables_equal(
        counts, run_sql(messy_release, load_statement("study_batch_run"))
    )
    assert_outputs_match_sql(
        spark,
        messy_release,
        tmp_path,
        *batch.STUDIES,
        "biomarker_long",
        "delivery_episodes",
    )

    totals = to_indexed_pandas(counts, "study")
    for report, study in zip(
        ["culture", "midlife", "delivery", "diabetes"], list(batch.STUDIES)[1:]
    ):
        steps = read_output(tmp_path, f"{report}_step_counts").set_index("step")
        assert list(steps.loc["study", ["n_rows", "n_patients"]]) == list(
            totals.loc[study]
        )
    excluded = (
        read_output(tmp_path, "midlife_biomarker_study").set_index("patid").excluded
    )
    assert set(read_output(tmp_path, "midlife_eligible").patid) == set(
        excluded.index[excluded == 0]
    )


def test_stored_study_is_reused_only_for_same_release(
    spark, messy_release, tmp_path, monkeypatch
):
    release = shutil.copytree(messy_release, tmp_path / "release")
    first_result = collect_sorted_rows(
        als_warehouse_to_hazard(spark, release, tmp_path), "term", "n"
    )
    name = "als_mortality_study"
    monkeypatch.setitem(
        batch.STUDIES, name, replace(batch.STUDIES[name], extract=never_again)
    )
    assert (
        collect_sorted_rows(
            als_warehouse_to_hazard(spark, release, tmp_path), "term", "n"
        )
        == first_result
    )
    pq.write_table(
        pq.read_table(release / "death.parquet").slice(5), release / "death.parquet"
    )
    with pytest.raises(AssertionError, match="extracted again"):
        als_warehouse_to_hazard(spark, release, tmp_path)


def test_batch_rejects_invalid_release_before_writing(spark, messy_release, tmp_path):
    release = shutil.copytree(messy_release, tmp_path / "release")
    pq.write_table(
        pq.read_table(release / "vital.parquet").drop_columns("systolic"),
        release / "vital.parquet",
    )
    with pytest.raises(ReleaseError, match="vital.systolic"):
        batch.study_batch_run(spark, release, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_batch_runs_with_only_required_columns(spark, messy_release, tmp_path):
    for name, columns in batch.REQUIRED_COLUMNS.items():
        projected = pq.read_table(
            f"{messy_release}/{name}.parquet", columns=columns.split()
        )
        pq.write_table(projected, tmp_path / f"{name}.parquet")
    batch.study_batch_run(spark, tmp_path, tmp_path / "output")
    assert_outputs_match_sql(spark, messy_release, tmp_path / "output", *batch.STUDIES)


def test_upsert_is_idempotent(spark, messy_release, tmp_path):
    extracts.follow_up_table_upsert(spark, messy_release, tmp_path)
    rerun_result = extracts.follow_up_table_upsert(spark, messy_release, tmp_path)
    assert_tables_equal(
        rerun_result, run_sql(messy_release, load_statement("follow_up_table_upsert"))
    )


@pytest.mark.parametrize("last_release_moves", [False, True])
def test_incremental_upserts_match_full_rebuild(spark, tmp_path, last_release_moves):
    encounters = [
        {
            "patid": str(i % 7),
            "admit_date": parse_date("2025-09-01", -37 * (i % 11)),
            "load_date": parse_date("2024-06-01", 9 * i),
        }
        for i in range(50)
    ]
    last_release = parse_date("2024-12-31")
    for run_index, count in enumerate([10, 35, 50, 50, 35]):
        release = write_release(tmp_path / str(run_index), encounter=encounters[:count])
        actual = collect_sorted_rows(
            extracts.follow_up_table_upsert(
                spark, release, tmp_path / "output", last_release
            )
        )
        if run_index < 3:
            rebuilt, latest = (
                run_sql(release, load_statement("follow_up_table_upsert")).to_pylist(),
                actual,
            )
            assert [row[:4] for row in actual] == sorted(
                tuple(row.values())[:4] for row in rebuilt
            )
            assert all(
                (change == "unchanged") == (run_index == 0) for *_, change in actual
            )
        assert actual == latest
        last_release = (
            encounters[count - 1]["load_date"] if last_release_moves else last_release
        )
    with pytest.raises(ValueError, match="new output folder"):
        extracts.follow_up_table_upsert(
            spark, release, tmp_path / "output", through=parse_date("2026-01-01")
        )


def test_undeclared_columns_are_preserved_and_reported(spark, messy_release, tmp_path):
    release = shutil.copytree(messy_release, tmp_path / "release")
    output_dir = tmp_path / "output"
    table = pq.read_table(release / "analytic_set.parquet")
    sites = [None if i % 4 == 0 else "north" for i in range(len(table))]
    pq.write_table(
        table.append_column("study.site", [sites]), release / "analytic_set.parquet"
    )
    extracts.adhoc_sql_extract(spark, release, output_dir, "SELECT * FROM analytic_set")
    analytic_set_file_roundtrip(spark, release, output_dir)
    analytic_set_prepare(spark, release, output_dir)
    for name in ("adhoc_sql_extract", "analytic_set_parquet", "analytic_set_prepared"):
        assert read_output(output_dir, name)["study.site"].count() == sites.count(
            "north"
        )
    rates = to_indexed_pandas(
        quality.missing_rates(spark, release), "table_name", "column_name"
    )
    assert rates.n_missing["analytic_set", "study.site"] == sites.count(None)


def test_extracts_can_query_and_overwrite_earlier_extracts(
    spark, messy_release, tmp_path
):
    def run_extract(table_name: str, sql: str):
        return extracts.adhoc_sql_extract(
            spark, messy_release, tmp_path, sql, table_name
        )

    run_extract("unseen", "SELECT 1 AS draft")
    run_extract(
        "unseen",
        "SELECT patid FROM encounter RIGHT JOIN Demographic USING (patid) WHERE encounterid IS NULL",
    )
    unmatched_ids = set(read_table(messy_release, "demographic").patid) - set(
        read_table(messy_release, "encounter").patid
    )
    assert collect_sorted_rows(
        run_extract("counted", "SELECT count(*) AS n FROM unseen")
    ) == [(len(unmatched_ids),)]
    assert not spark.catalog.tableExists("encounter")


def test_warehouse_jobs_write_reports(spark, messy_release, tmp_path):
    patients = read_table(messy_release, "demographic")
    encounters = read_table(messy_release, "encounter")
    feasibility.warehouse_feasibility_counts(
        spark, messy_release, tmp_path, parse_date("2022-12-31")
    )
    by_race = read_output(tmp_path, "patients_by_race").set_index("race_group").n
    assert (
        by_race.sum() == len(patients)
        and by_race["NI"] == patients.race.isin(["NI", "UN"]).sum()
    )
    admissions = encounters.admit_date[
        encounters.enc_type.isin(["IP", "EI"])
        & (encounters.admit_date < parse_date("2022-12-31"))
    ]
    assert list(read_output(tmp_path, "date_extremes").iloc[0]) == [
        patients.birth_date.dropna().min(),
        admissions.max(),
    ]

    rule_flags = to_indexed_pandas(
        cohorts.uncontrolled_bp_cohort(spark, messy_release, tmp_path), "patid"
    )
    assert [
        len(read_output(tmp_path, f"uncontrolled_bp_{rule}")) for rule in rule_flags
    ] == list(rule_flags.sum())
    assert read_output(tmp_path, "uncontrolled_bp_counts").n_patients.max() == len(
        rule_flags
    )

    stays = to_indexed_pandas(
        cohorts.long_stay_high_creatinine(spark, messy_release, tmp_path)
    )
    assert (
        read_output(tmp_path, "long_stay_counts").n_patients[0] == stays.patid.nunique()
    )

    status = to_indexed_pandas(
        quality.death_date_resolution(spark, messy_release, tmp_path), "patid"
    ).status
    assert set(read_output(tmp_path, "resolved_deaths").patid) == set(
        status.index[status == "resolved"]
    )
    assert set(read_output(tmp_path, "death_conflicts").patid) == set(
        status.index[status == "conflict"]
    )


def test_analytic_set_jobs_write_reports(spark, messy_release, tmp_path):
    patients = read_table(messy_release, "analytic_set")
    quality.missing_rates(spark, messy_release, tmp_path)
    assert len(read_output(tmp_path, "analytic_set_complete_cases")) == len(
        patients.dropna()
    )
    exploratory_profile_report(spark, messy_release, tmp_path)
    bins = read_output(tmp_path, "age_histogram")
    assert (len(bins), bins.n.sum()) == (30, patients.age_at_dx_date1.count())
    modes = (
        read_output(tmp_path, "frequency_tables")
        .query("is_mode == 1")
        .set_index("variable")
        .level
    )
    assert len(modes) == 3 and modes["race"] == patients.race.mode()[0]


def test_vital_cleaning_sets_only_outliers_to_null(spark, messy_release, tmp_path):
    outliers = measurements.vital_outliers_zscore(spark, messy_release, tmp_path)
    expected = read_table(messy_release, "vital").set_index("vitalid").sort_index()
    for vitalid, measure in collect_sorted_rows(outliers, "vitalid", "measure"):
        expected.loc[vitalid, measure] = None
    assert (
        read_output(tmp_path, "vital_cleaned")
        .set_index("vitalid")
        .sort_index()
        .equals(expected)
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    rows = [
        {"dx": "I10", "patid": str(i // 2), "encounterid": str(i)}
        for i in range(60_000)
    ]
    rows += [{"dx": "rare", "patid": "", "encounterid": None}]
    base_release, duplicated_release = (
        write_release(tmp_path / str(n), diagnosis=rows[::-1] * (n - 1) + rows)
        for n in (1, 2)
    )
    counts = to_indexed_pandas(
        feasibility.approx_code_patient_counts(spark, base_release), "dx"
    )
    assert list(counts.loc["I10"]) == [
        60_000,
        pytest.approx(30_000, rel=0.03),
        pytest.approx(60_000, rel=0.03),
    ]
    assert list(counts.loc["rare"]) == [1, 1, 0]
    counts_with_duplicates = to_indexed_pandas(
        feasibility.approx_code_patient_counts(spark, duplicated_release), "dx"
    )
    assert counts_with_duplicates.equals(counts.assign(n_rows=2 * counts.n_rows))


def test_approx_quartiles_are_within_rank_tolerance(spark, release):
    actual = to_indexed_pandas(
        measurements.approx_lab_quantiles(spark, release), "lab_loinc"
    )
    labs_by_code = (
        read_table(release, "lab_result")
        .dropna(subset=["result_num"])
        .groupby("lab_loinc")
        .result_num
    )
    assert_close(
        actual[["n", "minimum", "maximum"]],
        labs_by_code.agg(["count", "min", "max"]),
        0,
        0,
    )
    for code, values in labs_by_code:
        for p, estimate in zip(
            (0.25, 0.5, 0.75), actual.loc[code, ["q1", "median", "q3"]]
        ):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert abs(ranks - p * len(values)).min() <= 0.01 * len(values) + 1


def test_sample_larger_than_table_returns_all_rows(spark, messy_release):
    ids = sorted(read_table(messy_release, "vital").vitalid)
    assert (
        list(
            to_indexed_pandas(
                quality.spot_check_sample(spark, messy_release, size=10**5), "vitalid"
            ).index
        )
        == ids
    )


def test_cli_passes_options_and_writes_result(spark, messy_release, tmp_path, capsys):
    cli.main(["spot_check_sample", messy_release, str(tmp_path), "--size", "7"])
    assert capsys.readouterr().out == f"7 rows in {tmp_path}/spot_check_sample_result\n"
    cli.main(
        [
            "warehouse_feasibility_counts",
            messy_release,
            str(tmp_path),
            "--as-of",
            "1950-01-01",
        ]
    )
    assert (
        read_output(tmp_path, "warehouse_feasibility_counts_result")
        .set_index("measure")
        .n["over_65_by_year"]
        == 0
    )
    assert (tmp_path / "patients_by_race").exists()


def test_every_job_is_documented_in_cli_help_and_jobs_md():
    help_text = " ".join(cli.build_parser().format_help().split())
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        Path(__file__).parent.with_name("JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(JOBS)
    for name, job in JOBS.items():
        assert f"{name} {inspect.getdoc(job).split()[0]}" in help_text
