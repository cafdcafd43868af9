"""Study of delivery method by pre-pregnancy BMI and the mother's area of residence."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_sub, when

from cohortmill.functions.codes import explode_matching_labels
from cohortmill.functions.dates import years_crossed
from cohortmill.functions.values import any_of
from cohortmill.operators.phenotypes import with_body_size
from cohortmill.operators.quality import split_by_value, count_by_step
from cohortmill.operators.timelines import get_first_per_group, assign_episodes
from cohortmill.plans import code_sets
from cohortmill.plans.studies.areas import (
    AREA_COLUMNS,
    with_area_indices,
    with_nearest_address,
)
from cohortmill.plans.studies.preselection import prefilter_diagnoses
from cohortmill.runtime import run_concurrently, materialize
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = ["delivery_rurality_study", "delivery_episodes", "delivery_exclusion_reasons"]

STUDY_START = datetime.date(2014, 1, 1)
MOTHER_AGES = 10, 60

# Admissions at most this many days apart belong to the same delivery episode.
EPISODE_GAP_DAYS = 211

# Measurements taken at least this many days before delivery count as pre-pregnancy.
PREGNANCY_DAYS = 270

_VISIT = ["patid", "encounterid"]
_DELIVERY = ["patid", "deliv_order"]


def delivery_rurality_study(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one row per singleton live birth with delivery method, pre-pregnancy BMI and area indices at delivery.

    Deliveries without an area ranking or a BMI are excluded. The study table contains no dates or geocodes.
    """
    release = Release(spark, source)
    workspace = Workspace(spark, output)
    episodes, exclusions = workspace.save_all(
        {
            "delivery_episodes": delivery_episodes(spark, source),
            "delivery_exclusion_reasons": delivery_exclusion_reasons(spark, source),
        }
    )
    eligible = materialize(
        episodes.join(exclusions.select(*_VISIT).distinct(), _VISIT, "left_anti")
    )
    delivery_dates = eligible.select(*_DELIVERY, "admit_date")

    def save_addresses_and_areas() -> tuple[DataFrame, DataFrame]:
        nearest = workspace.save(
            "delivery_addresses",
            with_nearest_address(release, delivery_dates, "admit_date"),
        )
        return nearest, workspace.save(
            "delivery_areas", with_area_indices(release, nearest)
        )

    (addresses, areas), bmi = run_concurrently(
        spark,
        save_addresses_and_areas,
        lambda: workspace.save(
            "delivery_bmi", _get_pre_pregnancy_bmi(release, delivery_dates)
        ),
    )
    study = eligible.join(areas, _DELIVERY).join(bmi, _DELIVERY)
    study = study.select(
        *_DELIVERY,
        "deliv_method",
        "age_at_deliv",
        "race",
        "hispanic",
        "bmi",
        *AREA_COLUMNS
    )
    study = workspace.save("delivery_rurality_study", study, _DELIVERY)

    steps = {
        "episodes": episodes,
        "eligible": eligible,
        "addresses": addresses,
        "areas": areas,
        "bmi": bmi,
    }
    steps |= {"study": study, **split_by_value(study, "deliv_method", ["c", "v"])}
    counts = count_by_step(steps, "deliv_order").withColumnRenamed(
        "n_visits", "n_deliveries"
    )
    workspace.save("delivery_step_counts", counts)
    return study


def delivery_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return numbered delivery episodes per mother, from inpatient stays with delivery and single live birth codes.

    Delivery method is assigned per patient: a caesarean in any episode sets it to 'c' for all of her episodes.
    """
    release = Release(spark, source)
    delivery_dates = _get_delivery_dates(
        prefilter_diagnoses(release["diagnosis"], source)
    )
    method = when(
        bool_or("caesarean").over(Window.partitionBy("patid")), "c"
    ).otherwise("v")
    episodes = assign_episodes(
        delivery_dates, "admit_date", EPISODE_GAP_DAYS
    ).withColumn("deliv_method", method)
    return (
        get_first_per_group(
            episodes.withColumnRenamed("episode", "deliv_order"),
            _DELIVERY,
            ["admit_date"],
        )
        .join(release["demographic"].filter(col("sex") == "F"), "patid")
        .withColumn("age_at_deliv", years_crossed("birth_date", "admit_date"))
        .filter(col("age_at_deliv").between(*MOTHER_AGES))
        .select(
            *_DELIVERY,
            "encounterid",
            "admit_date",
            "deliv_method",
            "age_at_deliv",
            "race",
            "hispanic"
        )
    )


def delivery_exclusion_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per excluded encounter and reason: previous caesarean, breech, multiple birth or stillbirth."""
    reasons = {
        reason: codes.matches("dx")
        for reason, codes in code_sets.DELIVERY_EXCLUSIONS.items()
    }
    diagnoses = prefilter_diagnoses(Release(spark, source)["diagnosis"], source).filter(
        any_of(reasons.values())
    )
    return diagnoses.select(
        "patid",
        "encounterid",
        "admit_date",
        explode_matching_labels(reasons).alias("excld_reason"),
    ).distinct()


def _get_delivery_dates(diagnoses: DataFrame) -> DataFrame:
    """Return patients' distinct admit dates with delivery and live birth codes in the same encounter and code system."""
    is_caesarean = code_sets.CAESAREAN_DELIVERY.matches("dx")
    is_live_birth = code_sets.SINGLE_LIVE_BIRTH.matches("dx")
    is_delivery = (is_caesarean | code_sets.VAGINAL_DELIVERY.matches("dx")) & (
        col("admit_date") >= STUDY_START
    )
    conditions = {
        "delivery": is_delivery,
        "caesarean": is_caesarean,
        "live_birth": is_live_birth,
    }
    group_keys = [*_VISIT, "dx_type"]
    return (
        diagnoses.filter(
            code_sets.INPATIENT.matches("enc_type") & (is_delivery | is_live_birth)
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "admit_date")
        .agg(
            *[bool_or(condition).alias(name) for name, condition in conditions.items()]
        )
        .withColumn(
            "live_birth", bool_or("live_birth").over(Window.partitionBy(*group_keys))
        )
        .filter(col("delivery") & col("live_birth"))
        .groupBy("patid", "admit_date")
        .agg(
            F.min("encounterid").alias("encounterid"),
            bool_or("caesarean").alias("caesarean"),
        )
    )


def _get_pre_pregnancy_bmi(release: Release, deliveries: DataFrame) -> DataFrame:
    conception_date = date_sub("admit_date", PREGNANCY_DAYS)
    measurements = with_body_size(
        deliveries, conception_date, release["vital"], earlier_only=True
    )
    return measurements.select(*_DELIVERY, "bmi").dropna()
