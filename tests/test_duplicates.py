"""Tests for duplicate row and fact counts and their shuffle behavior. All patients and values are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, when

from cohortmill.operators.quality import count_duplicates
from tests.support import capture_physical_plans, collect_sorted_rows

SCHEMA = "id bigint, patid string, code string, unit string"

EDGE_CASE_ROWS = [
    # Exact duplicates, and the same fact under different ids.
    *[(row_id, "a", "x", None) for row_id in (1, 2, 1, 3, 2)],
    # Same id, different facts: a null in another column, different case, an empty string, a different patient.
    *[(1, "a", None, "x"), (1, "a", "X", None), (1, "a", "x", ""), (1, "b", "x", None)],
    # A null id does not count as a distinct row, whether or not the same fact also has a non-null id.
    *[
        (None, "c", "x", None),
        (None, "c", "x", None),
        (None, "c", "y", None),
        (4, "c", "y", None),
    ],
    # A null patid is grouped like any other patient id.
    *[(5, None, None, None), (6, None, None, None)],
]


def get_shuffle_keys(plans):
    return sorted(
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plans)
    )


def make_skewed_rows(spark, num_facts):
    """Create 1,000 rows for one patient, with unique ids and `num_facts` distinct facts."""
    return spark.createDataFrame(
        [(row_id, "unknown", str(row_id % num_facts), "") for row_id in range(1000)],
        SCHEMA,
    )


@pytest.mark.parametrize("facts", [1000, 1])
def test_counts_edge_cases_with_and_without_skewed_fact(spark, facts):
    df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).union(
        make_skewed_rows(spark, facts)
    )
    assert collect_sorted_rows(count_duplicates(df, "id")) == [
        (1015, 1010, 8 + facts, 5, 4, 1000)
    ]
    assert collect_sorted_rows(count_duplicates(df.drop("id"))) == [
        (1015, 8 + facts, 8 + facts, 5, 4, 1000)
    ]


@pytest.mark.parametrize("row_id", ["id", None])
def test_empty_table_returns_zero_counts(spark, row_id):
    counts_df = count_duplicates(spark.createDataFrame([], SCHEMA), row_id)
    assert collect_sorted_rows(counts_df) == [(0,) * 6]
    assert {dtype for _, dtype in counts_df.dtypes} == {"bigint"}


def test_digests_are_shuffled_once_without_patid(spark):
    plans = capture_physical_plans(
        spark, lambda: count_duplicates(make_skewed_rows(spark, 1000), "id")
    )
    assert get_shuffle_keys(plans) == [
        ["_digest0", "_digest1"],
        ["patid", "bucket", "spark_grouping_id"],
    ]
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    assert exchange_inputs and not any(
        "_digest0" in columns and "patid" in columns for columns in exchange_inputs
    )


def test_skewed_fact_is_partitioned_by_row_id(spark):
    df = make_skewed_rows(spark, 1000).withColumn(
        "code", when(col("id") % 5 > 0, col("code"))
    )
    plans = capture_physical_plans(spark, lambda: count_duplicates(df, "id"))
    assert (
        any("id" in keys for keys in get_shuffle_keys(plans)) and "Window" not in plans
    )
