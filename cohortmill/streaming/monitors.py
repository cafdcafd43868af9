"""Streaming jobs that incrementally process files from a source directory.

Each call processes, in micro-batches, the files added since the last call with the same output directory, and
returns the updated table. Jobs can be scheduled or restarted after a failure without losing or double-counting rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, nth_value, trunc

from cohortmill.functions.dates import days_between
from cohortmill.functions.values import clip_at_zero
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.timelines import assign_episodes
from cohortmill.plans.code_sets import ALS, BIRTH_OUTCOME, INPATIENT
from cohortmill.plans.studies.deliveries import EPISODE_GAP_DAYS
from cohortmill.sources.workspace import Workspace
from cohortmill.streaming.incremental import (
    read_table_stream,
    maintain_patient_summaries,
    maintain_totals,
    create_stateful_session,
)

__all__ = ["stream_als_accrual", "stream_delivery_episodes", "stream_lab_turnaround"]

FILES_PER_BATCH = 1000

_TEST_AND_MONTH = ["lab_loinc", "result_month"]


def stream_als_accrual(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the ALS cohort from new diagnoses. ``known_since`` is when a second distinct diagnosis date was loaded."""
    diagnoses = read_table_stream(spark, source, "diagnosis", files_per_batch)
    als_diagnoses = diagnoses.filter(
        ALS.matches("dx") & col("dx_date").isNotNull()
    ).select("patid", "dx_date", "load_date")
    return maintain_patient_summaries(
        als_diagnoses,
        _get_first_load_dates,
        _summarise_confirmed_patients,
        Workspace(spark, output).claim("als_accrual"),
    )


def stream_delivery_episodes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update delivery episodes from new birth-outcome codes. A late record that bridges two episodes merges them."""
    births = (
        read_table_stream(spark, source, "diagnosis", files_per_batch)
        .filter(
            INPATIENT.matches("enc_type")
            & BIRTH_OUTCOME.matches("dx")
            & col("admit_date").isNotNull()
        )
        .select("patid", "admit_date", "encounterid")
    )
    return maintain_patient_summaries(
        births,
        lambda df: df.distinct(),
        _summarise_episodes,
        Workspace(spark, output).claim("births"),
    )


def stream_lab_turnaround(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int = 0,
) -> DataFrame:
    """Update order-to-result turnaround in days per lab test and month, deduplicating redelivered results.

    Deduplication state is stored in ``state_partitions`` partitions, defaulting to the session's shuffle partition
    count. The count is fixed by the first run.
    """
    results = read_table_stream(
        create_stateful_session(spark, state_partitions),
        source,
        "lab_result",
        files_per_batch,
    ).select(
        "lab_result_cm_id",
        "lab_loinc",
        trunc("result_date", "month").alias("result_month"),
        clip_at_zero(days_between("lab_order_date", "result_date")).alias("days"),
    )
    output_dir = Workspace(spark, output).claim("lab_turnaround")
    totals = maintain_totals(
        spark,
        results.dropna(),
        _TEST_AND_MONTH,
        _aggregate_monthly_delays,
        _merge_delay_subtotals,
        output_dir,
    )
    return totals.selectExpr(
        *_TEST_AND_MONTH,
        "n_results",
        "n_delayed",
        "days / n_results AS mean_days",
        "max_days"
    )


def _aggregate_monthly_delays(results: DataFrame) -> DataFrame:
    return _merge_delay_subtotals(
        results.selectExpr(
            "*", "1 AS n_results", "int(days > 0) AS n_delayed", "days AS max_days"
        )
    )


def _merge_delay_subtotals(subtotals: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_results", "n_delayed", "days")]
    return subtotals.groupBy(*_TEST_AND_MONTH).agg(
        *sum_exprs, F.max("max_days").alias("max_days")
    )


def _get_first_load_dates(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.groupBy("patid", "dx_date").agg(
        F.min("load_date").alias("load_date")
    )


def _summarise_confirmed_patients(facts: DataFrame) -> DataFrame:
    patient_window = Window.partitionBy("patid")
    second_date_cols = {
        "dx_date2": nth_value("dx_date", 2).over(patient_window.orderBy("dx_date")),
        "known_since": nth_value("load_date", 2).over(
            patient_window.orderBy("load_date")
        ),
    }
    return (
        _get_first_load_dates(facts)
        .withColumns(second_date_cols)
        .groupBy("patid")
        .agg(
            count("*").alias("dx_cnt"),
            F.min("dx_date").alias("dx_date1"),
            *[F.max(name).alias(name) for name in second_date_cols]
        )
        .filter(col("dx_cnt") >= 2)
    )


def _summarise_episodes(visits: DataFrame) -> DataFrame:
    episode_dates = assign_episodes(
        visits.select("patid", "admit_date").distinct(), "admit_date", EPISODE_GAP_DAYS
    )
    return (
        lookup_join(visits, episode_dates, ["patid", "admit_date"])
        .groupBy("patid", "episode")
        .agg(
            F.min("admit_date").alias("first_date"),
            F.max("admit_date").alias("last_date"),
            count_distinct("encounterid").alias("n_visits"),
        )
        .drop("episode")
    )
