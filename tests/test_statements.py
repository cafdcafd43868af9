"""Check that each job with a reference SQL statement returns the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cohortmill.plans.catalog import BATCH_JOBS
from cohortmill.plans.statements import load_statement, list_statement_names
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    run_sql,
    sample_release_path,
    settings,
)

JOBS_WITH_SQL = [name for name in BATCH_JOBS if name in list_statement_names()]


@pytest.fixture(scope="module", params=["sample", "messy_as_if_large"])
def comparisons(request, spark, messy_release) -> Iterator[dict[str, Future]]:
    """Yield a comparison future per selected job on one release. Jobs run concurrently, as none uses all cores."""
    is_sample = request.param == "sample"
    release = sample_release_path("sf0.001") if is_sample else messy_release

    def assert_job_matches_sql(name: str) -> None:
        expected = run_sql(release, load_statement(name))
        assert expected.num_rows > 0
        assert_tables_equal(BATCH_JOBS[name](spark, release), expected)

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with settings(spark, {} if is_sample else LARGE_DATA_SETTINGS), ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            name: pool.submit(assert_job_matches_sql, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
