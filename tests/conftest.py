"""Shared SparkSession and release fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortmill.runtime import build_session
from tests.messy import make_messy_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    sample_release_path,
    settings,
    write_release,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session tuned for many small jobs, whose runtime is dominated by code compilation."""
    test_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "as_if_large"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both small-table and large-table query plans."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session")
def messy_release(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic release containing nulls, ties, duplicates and boundary values."""
    return write_release(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture(params=["sample", "messy_as_if_large"])
def release(
    request: pytest.FixtureRequest, spark: SparkSession, messy_release: str
) -> Iterator[str]:
    """Run a test twice: on a sample release, and on the messy release with large-table query plans."""
    is_sample = request.param == "sample"
    with settings(spark, {} if is_sample else LARGE_DATA_SETTINGS):
        yield sample_release_path("sf0.001") if is_sample else messy_release
