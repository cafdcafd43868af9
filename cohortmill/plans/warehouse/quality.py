"""Data quality reports for a release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortmill.functions.codes import explode_matching_labels
from cohortmill.functions.dates import to_hour_index
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.ordered import get_top_rows
from cohortmill.operators.outcomes import find_conflicting_deaths, resolve_deaths
from cohortmill.operators.quality import (
    complete_cases,
    count_duplicates,
    count_nulls,
    find_duplicate_rows,
)
from cohortmill.operators.reshape import union_all, union_labelled
from cohortmill.operators.sampling import sample_rows
from cohortmill.sources.release import Release
from cohortmill.sources.schemas import ROW_IDS
from cohortmill.sources.workspace import Workspace

__all__ = [
    "duplicate_report",
    "facts_charted_twice",
    "missing_rates",
    "implausible_date_report",
    "death_date_resolution",
    "slowest_lab_turnarounds",
    "spot_check_sample",
    "table_preview",
]


def duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Count exact duplicates, duplicates with different row IDs, and patients with multiple rows, per table."""
    release = Release(spark, source)
    tables = [
        "diagnosis",
        "lab_result",
        "vital",
        "prescribing",
        "death",
        "analytic_set",
    ]
    counts = {
        name: count_duplicates(release.whole(name), ROW_IDS.get(name))
        for name in tables
    }
    return union_labelled(counts, "table_name")


def facts_charted_twice(
    spark: SparkSession, source: str, table: str = "vital"
) -> DataFrame:
    """Return the IDs of records that differ only in row ID. Keep only ``first_id`` to deduplicate them."""
    df = Release(spark, source).whole(table)
    id_col = ROW_IDS[table]
    duplicates = find_duplicate_rows(
        df, [name for name in df.columns if name != id_col], id_col
    )
    return duplicates.select(
        col(id_col).alias("row_id"), "patid", "first_id", "n_copies"
    )


def missing_rates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the null rate of every column in three tables, and save the complete cases of ``analytic_set``."""
    release = Release(spark, source)
    tables = {
        name: release.whole(name) for name in ("analytic_set", "vital", "lab_result")
    }
    Workspace(spark, output).save(
        "analytic_set_complete_cases", complete_cases(tables["analytic_set"])
    )
    return union_labelled(
        {name: count_nulls(df) for name, df in tables.items()}, "table_name"
    )


def implausible_date_report(spark: SparkSession, source: str) -> DataFrame:
    """Return encounters with implausible dates, one row per failed check."""
    release = Release(spark, source)
    patient_dates = (
        union_all(
            [release["demographic"].select("patid", "birth_date"), release["death"]]
        )
        .groupBy("patid")
        .agg(
            F.max("birth_date").alias("birth_date"),
            F.max("death_date").alias("death_date"),
        )
    )
    admit_date = col("admit_date")
    violations = {
        "future_admit": admit_date > col("load_date"),
        "discharge_before_admit": col("discharge_date") < admit_date,
        "before_birth": admit_date < col("birth_date"),
        "after_death": admit_date > col("death_date"),
    }
    encounters = release["encounter"].select(
        "encounterid", "patid", "admit_date", "discharge_date", "load_date"
    )
    joined = lookup_join(encounters, patient_dates, ["patid"], "left")
    return joined.select(
        "encounterid",
        explode_matching_labels(violations).alias("problem"),
        "patid",
        "admit_date",
    )


def death_date_resolution(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve one death date per patient where the records agree, and save conflicting records for manual review."""
    deaths = Release(spark, source)["death"]
    workspace = Workspace(spark, output)
    resolution, _ = workspace.save_all(
        {
            "death_date_resolution": resolve_deaths(deaths),
            "death_conflicts": find_conflicting_deaths(deaths),
        }
    )
    workspace.save("resolved_deaths", resolution.select("patid", "death_date").dropna())
    return resolution


def slowest_lab_turnarounds(
    spark: SparkSession, source: str, count: int = 50
) -> DataFrame:
    """Return the lab results with the longest specimen-to-result turnaround time, in clock hours."""
    hours = to_hour_index("result_date", "result_time") - to_hour_index(
        "specimen_date", "specimen_time"
    )
    labs = Release(spark, source)["lab_result"]
    turnarounds = labs.select(
        "lab_result_cm_id", "patid", "lab_loinc", hours.alias("tat_spec_rslt_hr")
    )
    # The top N results all fall within the N longest distinct turnaround times, so only deduplicate those rows.
    tat_hours = col("tat_spec_rslt_hr")
    cutoff = (
        turnarounds.select(tat_hours)
        .distinct()
        .orderBy(tat_hours.desc())
        .limit(count)
        .agg(F.min(tat_hours))
    )
    return get_top_rows(
        turnarounds.filter(tat_hours >= cutoff.scalar()).distinct(),
        [-tat_hours, col("lab_result_cm_id")],
        count,
    )


def spot_check_sample(
    spark: SparkSession, source: str, size: int = 5, seed: int = 1
) -> DataFrame:
    """Return a random sample of vital sign rows for spot checks. The sample is deterministic for a given seed."""
    vitals = Release(spark, source)["vital"].select(
        "vitalid", "patid", "measure_date", "ht", "wt", "original_bmi"
    )
    return sample_rows(vitals, "vitalid", size, seed)


def table_preview(
    spark: SparkSession,
    source: str,
    table: str = "encounter",
    order_by: str = "admit_date",
    count: int = 6,
) -> DataFrame:
    """Return the first and last rows of a table sorted by ``order_by``, where invalid values tend to appear."""
    df = Release(spark, source)[table].dropna(subset=[order_by])
    sort_keys = [col(order_by), col(df.columns[0])]
    previews = {
        "first": get_top_rows(df, sort_keys, count),
        "last": get_top_rows(df, sort_keys, count, ascending=False),
    }
    return union_labelled(previews, "end")
