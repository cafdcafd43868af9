"""Death records, last contact dates and follow-up outcomes."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from cohortmill.functions.dates import days_between
from cohortmill.functions.values import flag
from cohortmill.operators.joins import join_features, prefilter_by_cohort
from cohortmill.operators.reshape import union_all


def resolve_deaths(death_reports: DataFrame) -> DataFrame:
    """Aggregate death reports to one row per patient. ``death_date`` is set only if all dated reports agree."""
    n_dates = col("n_dates")
    return (
        death_reports.groupBy("patid")
        .agg(
            count("*").alias("n_reports"),
            count_distinct("death_date").alias("n_dates"),
            F.min("death_date").alias("first_date"),
            F.max("death_date").alias("last_date"),
        )
        .withColumn(
            "status",
            when(n_dates == 0, "undated")
            .when(n_dates == 1, "resolved")
            .otherwise("conflict"),
        )
        .withColumn("death_date", when(n_dates == 1, col("first_date")))
    )


def find_conflicting_deaths(death_reports: DataFrame) -> DataFrame:
    """Return the report count per date for patients with conflicting death dates."""
    counts = death_reports.groupBy("patid", "death_date").agg(
        count("*").alias("n_reports")
    )
    conflicts = (
        counts.groupBy("patid")
        .agg(count("death_date").alias("dates"))
        .filter(col("dates") > 1)
    )
    return counts.join(conflicts, "patid", "left_semi")


def compute_contact_spans(
    encounters: DataFrame, cutoff_date: datetime.date
) -> DataFrame:
    """Compute each patient's first and last admission date and visit count, up to and including the cut-off date."""
    return (
        encounters.filter(col("admit_date") <= cutoff_date)
        .groupBy("patid")
        .agg(
            F.min("admit_date").alias("first_contact"),
            F.max("admit_date").alias("censor_date"),
            count("*").alias("n_visits"),
        )
    )


def merge_contact_spans(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new visits' contact spans into existing ones. ``change`` marks rows as inserted, updated or unchanged."""
    dfs = [updates.withColumn("is_new", lit(True))]
    if existing is not None:
        dfs.append(existing.select(*updates.columns, lit(False).alias("is_new")))
    change_type = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("unchanged")
    )
    return (
        union_all(dfs)
        .groupBy("patid")
        .agg(
            F.min("first_contact").alias("first_contact"),
            F.max("censor_date").alias("censor_date"),
            F.sum("n_visits").alias("n_visits"),
            change_type.alias("change"),
        )
    )


def derive_mortality_outcome(
    cohort: DataFrame,
    death_reports: DataFrame,
    encounters: DataFrame,
    cutoff_date: datetime.date,
) -> DataFrame:
    """Assign each patient status 1 with their resolved death date, or else status 0, censored at the last visit."""
    deaths = resolve_deaths(prefilter_by_cohort(death_reports, cohort))
    contacts = compute_contact_spans(
        prefilter_by_cohort(encounters, cohort), cutoff_date
    )
    return join_features(cohort.select("patid"), deaths, contacts).select(
        "patid",
        flag(col("death_date").isNotNull()).alias("outcome_status"),
        coalesce("death_date", "censor_date").alias("outcome_date"),
    )


def died_within(days: int, index_date: str) -> Column:
    """Flag deaths that occur at most ``days`` days after the index date."""
    return flag(
        (col("outcome_status") == 1)
        & (days_between(index_date, "outcome_date") <= days)
    )
