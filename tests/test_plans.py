"""Tests for the scans and shuffles in physical plans generated for large tables."""

import re

from pyspark.sql.functions import col, when

from cohortmill.operators.describe import normal_scores
from cohortmill.operators.joins import HotKeys
from cohortmill.plans.studies.als import als_augmented_study
from cohortmill.plans.studies.biomarkers import biomarker_long
from cohortmill.plans.warehouse.measurements import weight_gap_filling
from tests.support import (
    LARGE_DATA_SETTINGS,
    parse_date,
    capture_physical_plans,
    sample_release_path,
    settings,
    write_release,
)


def test_hot_key_detection_flags_only_frequent_keys(spark):
    df = spark.range(200_000).select(
        when(col("id") % 4 == 0, -1).otherwise(col("id") % 9973).alias("key")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert HotKeys(df.filter("key >= 0"), ["key"]).ways_by_hash == {}
        assert df.filter(HotKeys(df, ["key"]).is_hot).distinct().collect() == [(-1,)]


def test_biomarker_long_scans_vitals_twice(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        plans = capture_physical_plans(
            spark, lambda: biomarker_long(spark, sample_release_path("sf0.001"))
        )
    assert len(re.findall(r"Location: .*/vital\.parquet", plans)) == 2


def test_augmented_study_scans_diagnoses_once_each_for_cohort_and_covariates(spark):
    plans = capture_physical_plans(
        spark, lambda: als_augmented_study(spark, sample_release_path("sf0.001"))
    )
    assert len(re.findall(r"Location: .*/diagnosis\.parquet", plans)) == 2


def test_gap_filling_shuffles_unskewed_patients_once(spark, tmp_path):
    vitals = [
        {
            "patid": str(i % 100),
            "measure_date": parse_date("2020-01-01", i),
            "wt": i % 3 or None,
        }
        for i in range(900)
    ]
    release = write_release(tmp_path, vital=vitals)
    with settings(spark, LARGE_DATA_SETTINGS):
        plans = capture_physical_plans(
            spark, lambda: weight_gap_filling(spark, release)
        )
    assert re.findall(r"(?:hash|range)partitioning\((\w+)", plans) == [
        "merger",
        "patid",
    ]


def test_normal_scores_use_no_python_udfs(spark):
    assert not re.search(
        "EvalPython|MapIn",
        capture_physical_plans(spark, lambda: normal_scores(spark.range(10), ["id"])),
    )
