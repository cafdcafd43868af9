"""Tests for streaming jobs, covering late data, duplicate rows and failure recovery."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortmill.sources.batch_log import BatchLog
from cohortmill.streaming.incremental import get_patient_history
from cohortmill.streaming.monitors import (
    stream_als_accrual,
    stream_delivery_episodes,
    stream_lab_turnaround,
)
from tests.support import make_arrow_table, parse_date, collect_sorted_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes a file per row list, runs a job at one file per batch and collects its output."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batches(job, table: str, *batches: list[dict]) -> list[tuple]:
        for rows in batches:
            pq.write_table(
                make_arrow_table(table, rows), input_dir / f"{next(file_ids)}.parquet"
            )
        return collect_sorted_rows(
            job(spark, str(input_dir), tmp_path / "output", files_per_batch=1)
        )

    return run_batches


def make_als_diagnosis(patid: str, dx_date: str | None, load_date: str) -> dict:
    return {"patid": patid, "dx": "G12.21", "dx_date": dx_date, "load_date": load_date}


def make_delivery_diagnosis(
    patid: str, offset_days: int, encounter_id: str | None
) -> dict:
    admit_date = parse_date("2020-01-01", offset_days)
    return {
        "patid": patid,
        "dx": "Z37.0",
        "enc_type": "IP",
        "admit_date": admit_date,
        "encounterid": encounter_id,
    }


def result(result_id: int, order_date: str | None, result_date: str) -> dict:
    return {
        "lab_result_cm_id": result_id,
        "lab_loinc": "600-7",
        "lab_order_date": order_date,
        "result_date": result_date,
    }


def test_als_case_is_confirmed_by_second_date_and_backdated_by_late_row(feed):
    assert feed(stream_als_accrual, "diagnosis") == []
    first_batch = [
        make_als_diagnosis("a", "2020-03-01", "2020-03-02"),
        make_als_diagnosis("a", None, "2020-03-03"),
    ]
    assert feed(stream_als_accrual, "diagnosis", first_batch, first_batch) == []

    second_batch = [make_als_diagnosis("a", "2020-05-01", "2020-05-09")]
    second_batch += [
        make_als_diagnosis("b", "2020-01-01", "2020-06-01"),
        make_als_diagnosis("b", "2020-01-02", "2020-01-02"),
    ]
    confirmed_b = (
        "b",
        2,
        parse_date("2020-01-01"),
        parse_date("2020-01-02"),
        parse_date("2020-06-01"),
    )
    confirmed_a = (
        "a",
        2,
        parse_date("2020-03-01"),
        parse_date("2020-05-01"),
        parse_date("2020-05-09"),
    )
    assert feed(stream_als_accrual, "diagnosis", second_batch) == [
        confirmed_a,
        confirmed_b,
    ]

    backdated_a = (
        "a",
        3,
        parse_date("2010-01-01"),
        parse_date("2020-03-01"),
        parse_date("2020-05-09"),
    )
    assert feed(
        stream_als_accrual,
        "diagnosis",
        [make_als_diagnosis("a", "2010-01-01", "2024-01-01")],
        [],
    ) == [backdated_a, confirmed_b]


def test_late_row_merges_two_episodes(feed, either_plan):
    def make_episode(
        patid: str, start_day: int, end_day: int, n_encounters: int
    ) -> tuple:
        return (
            patid,
            parse_date("2020-01-01", start_day),
            parse_date("2020-01-01", end_day),
            n_encounters,
        )

    separate_episodes = [make_episode("b", 0, 0, 0), make_episode("b", 212, 212, 1)]
    rows = [
        make_delivery_diagnosis("a", 0, "1"),
        make_delivery_diagnosis("a", 422, "2"),
        make_delivery_diagnosis("b", 0, None),
        make_delivery_diagnosis("b", 212, "3"),
    ]
    initial_episodes = feed(stream_delivery_episodes, "diagnosis", rows)
    assert initial_episodes == [
        make_episode("a", 0, 0, 1),
        make_episode("a", 422, 422, 1),
        *separate_episodes,
    ]
    assert feed(
        stream_delivery_episodes, "diagnosis", [make_delivery_diagnosis("a", 211, "2")]
    ) == [make_episode("a", 0, 422, 2), *separate_episodes]


def test_lab_results_are_deduplicated_and_grouped_by_result_month(feed):
    january = [
        result(1, "2020-01-01", "2020-01-04"),
        result(2, "2020-02-01", "2020-01-31"),
    ]
    june = [result(3, None, "2024-06-05"), result(4, "2024-06-01", "2024-06-02")]
    feed(stream_lab_turnaround, "lab_result", january + january, june)
    actual = feed(
        stream_lab_turnaround,
        "lab_result",
        [january[0], result(5, "2020-01-01", "2020-01-07")],
    )
    assert actual == [
        ("600-7", parse_date("2020-01-01"), 3, 2, 3.0, 6),
        ("600-7", parse_date("2024-06-01"), 1, 1, 1.0, 1),
    ]


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "row", "counted_in"),
    [
        (
            stream_als_accrual,
            "diagnosis",
            lambda i: make_als_diagnosis("a", f"2020-01-0{i}", "2020-02-01"),
            1,
        ),
        (
            stream_lab_turnaround,
            "lab_result",
            lambda i: result(i, "2020-01-01", "2020-01-02"),
            2,
        ),
    ],
)
def test_restarted_stream_counts_rows_exactly_once(
    feed, monkeypatch, job, table, row, counted_in, stored_before_the_stop
):
    feed(job, table, [row(1)])
    original_add = BatchLog.add

    def fail_on_output_write(self, batch_id, df):
        is_output_log = self.folder.endswith("/table")
        if stored_before_the_stop or not is_output_log:
            original_add(self, batch_id, df)
        if is_output_log:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "add", fail_on_output_write)
        feed(job, table, [row(2), row(3)])
    (output_row,) = feed(job, table, [row(3), row(4)])
    assert output_row[counted_in] == 4


def test_incremental_batch_writes_only_affected_patient(feed, tmp_path):
    initial_batch = [
        make_als_diagnosis(str(i // 2), f"2020-01-0{1 + i % 2}", "2020-02-01")
        for i in range(2000)
    ]
    before = feed(stream_als_accrual, "diagnosis", initial_batch)
    existing_files = set((tmp_path / "output").rglob("*.parquet"))
    after = feed(
        stream_als_accrual,
        "diagnosis",
        [make_als_diagnosis("7", "2020-01-03", "2020-03-01")],
    )
    assert len(after) == 1000 and [row[:2] for row in set(after) - set(before)] == [
        ("7", 3)
    ]
    new_files = set((tmp_path / "output").rglob("*.parquet")) - existing_files
    assert {
        patid
        for path in new_files
        for patid in pq.read_table(path)["patid"].to_pylist()
    } == {"7"}


def test_batch_log_compacts_only_small_files_and_lookup_skips_most_rows(
    spark, tmp_path
):
    large_df = spark.range(0, 400_000, numPartitions=1).selectExpr(
        "string(hash(id)) AS patid"
    )
    log = BatchLog(spark, str(tmp_path), large_df.schema, ["patid"], lambda df: df)
    single_patient_df = spark.sql("SELECT '5' AS patid")
    for batch_id in (*range(9), 3):
        log.add(batch_id, single_patient_df if batch_id else large_df)
    assert log.read().count() == 400_008
    assert len(log.read().inputFiles()) < 6 and any(
        "/batches-0-0/" in path for path in log.read().inputFiles()
    )

    history_df = get_patient_history(single_patient_df, log.read())
    assert len(history_df.collect()) == 8
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000
