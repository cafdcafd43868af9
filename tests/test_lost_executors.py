"""Tests that results are recomputed correctly after executor loss removes shuffle files and cached blocks."""

import pytest

from cohortmill.models.cox import cox_data
from cohortmill.plans.analysis.variables import AGE, load_survival_cohort
from cohortmill.plans.catalog import BATCH_JOBS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_close,
    assert_tables_equal,
    settings,
)


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    ["weight_gap_filling", "propensity_full_matching", "linear_residual_diagnostics"],
)
def test_result_is_identical_after_executor_loss(spark, messy_release, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        result = BATCH_JOBS[name](spark, messy_release)
        before = result.toArrow()
        simulate_executor_loss(spark)
        assert_tables_equal(result, before)


def test_cox_model_refits_after_cache_loss(spark, messy_release):
    with cox_data(load_survival_cohort(spark, messy_release), [AGE]) as data:
        before = data.fit({"age": [AGE]})["age"]
        simulate_executor_loss(spark)
        assert_close(data.fit({"age": [AGE]})["age"].estimates, before.estimates)
