"""Helpers for building small releases and for comparing tables."""

import datetime
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources.schemas import ROW_IDS, SCHEMAS

# Force small tables through the large-data code paths: salted joins, and groups split into many slices.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": "string",
    "date": "date32",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}


def sample_release_path(name: str) -> str:
    """Return the directory of the named sample release."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def capture_physical_plans(spark: SparkSession, job: Callable[[], DataFrame]) -> str:
    """Run a job and return the physical plans of all its queries, including the one that collects its result."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_recent_plans() -> dict[int, str]:
        listener_bus.waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(recent.apply, range(recent.size()))
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        job().collect()
    return "\n".join(
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    )


def parse_date(text: str, offset_days: int = 0) -> datetime.date:
    """Parse an ISO date and add an optional offset in days."""
    return datetime.date.fromisoformat(text) + datetime.timedelta(days=offset_days)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a warehouse table in Arrow. Missing columns are null, missing row ids count from 1, and dates may be strings."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    date_columns = {field.name for field in schema if field.type == pa.date32()}
    records = []
    for row_id, row in enumerate(rows, start=1):
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        parsed = {
            key: (
                parse_date(value)
                if key in date_columns and isinstance(value, str)
                else value
            )
            for key, value in row.items()
        }
        records.append({ROW_IDS.get(name): row_id, **parsed})
    return pa.Table.from_pylist(records, schema)


def write_release(release_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write a Parquet release with the given rows and return its path. Unspecified tables are written empty."""
    release_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            release_dir / f"{name}.parquet",
        )
    return str(release_dir)


def read_table(release: str, name: str) -> pd.DataFrame:
    """Read a release table into pandas without Spark."""
    return pq.read_table(f"{release}/{name}.parquet").to_pandas()


def read_output(output_dir: Path, name: str) -> pd.DataFrame:
    """Read a job's output table into pandas without Spark."""
    return pq.read_table(output_dir / name).to_pandas()


def run_sql(release: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a release's tables and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(release, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def to_indexed_pandas(df: DataFrame, *index: str) -> pd.DataFrame:
    """Convert to pandas, optionally indexing and sorting by the given columns, which must form a unique key."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def assert_close(
    actual: object, expected: object, rel: float = 1e-7, absolute: float = 1e-12
) -> None:
    """Assert that numbers or numeric sequences are equal within tolerance, treating null as NaN."""
    actual_array, expected_array = (
        np.asarray(values, dtype=float) for values in (actual, expected)
    )
    assert actual_array == pytest.approx(
        expected_array if expected_array.ndim else float(expected_array),
        rel=rel,
        abs=absolute,
        nan_ok=True,
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values()))
        for table in (actual_table, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)
