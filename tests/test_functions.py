"""Tests for column expressions and tail probabilities."""

import datetime
import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cohortmill.functions import dates, distributions
from cohortmill.functions.codes import CodeSet, contains_in_order
from cohortmill.functions.normal import log_normal_survival, normal_quantile
from cohortmill.functions.values import (
    clip_at_zero,
    body_mass_index,
    bucketize,
    merge_categories,
    sample_variance,
)
from cohortmill.plans.code_sets import HIGH_RISK_DISEASE
from tests import textbook
from tests.support import assert_close, parse_date, settings


def evaluate_expression(spark, dtype: str, values: list, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_date_diffs_count_boundaries_in_any_time_zone(spark, zone):
    def make_timestamp(date: str, time: str):
        return dates.combine_date_and_time(lit(parse_date(date)), lit(time))

    year_end = make_timestamp("2020-12-31", "23:59")
    new_year = make_timestamp("2021-01-01", "00:00")
    diff_fns = (
        dates.years_crossed,
        dates.months_crossed,
        dates.days_between,
        dates.hours_crossed,
    )
    hours_across_dst = dates.hours_crossed(
        make_timestamp("2021-03-14", "01:30"), make_timestamp("2021-03-14", "03:00")
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        diffs = [
            diff_fn(*bounds)
            for bounds in ((year_end, new_year), (new_year, year_end))
            for diff_fn in diff_fns
        ]
        assert list(spark.range(1).select(*diffs, hours_across_dst).first()) == [
            1
        ] * 4 + [-1] * 4 + [2]


def test_combine_date_and_time_returns_null_for_malformed_times(spark):
    times = [
        "09:30",
        "24:00",
        "0930",
        "9:30",
        "",
        None,
        "09:60",
        "09:30\n",
        "09:30:00",
        "٠٩:٣٠",
    ]
    actual = evaluate_expression(
        spark,
        "string",
        times,
        dates.combine_date_and_time(lit(parse_date("1900-01-01")), "x"),
    )
    assert actual == [datetime.datetime(1900, 1, 1, 9, 30)] + [None] * 9


def test_code_sets_match_exactly(spark):
    codes = CodeSet(exact="G12.21", prefixes="E1_", categories="O80", patterns="250.%1")
    matching = ["G12.21", "E1_9", "O80", "O80.1", "250.01"]
    non_matching = ["g12.21", "G12.21 ", "E11", "O801", "2501", ""]
    assert (
        evaluate_expression(
            spark, "string", matching + non_matching, codes.matches("x")
        )
        == [True] * 5 + [False] * 6
    )


def test_long_prefix_list_agrees_with_startswith(spark):
    prefixes = HIGH_RISK_DISEASE.prefixes.split()
    codes = [
        variant
        for prefix in prefixes
        for variant in (prefix, prefix + "9", prefix[:-1], " " + prefix)
    ]
    assert len(prefixes) == 60
    expected = [code.startswith(tuple(prefixes)) for code in codes]
    assert (
        evaluate_expression(spark, "string", codes, HIGH_RISK_DISEASE.matches("x"))
        == expected
    )


def test_contains_in_order_requires_ordered_substrings(spark):
    names = ["HEMOGLOBIN\n(a1c)", "(a1c) hemoglobin", "hemoglobin a1c", None]
    assert evaluate_expression(
        spark, "string", names, contains_in_order("x", "hemoglob", "(A1C)")
    ) == [True, False, False, None]


def test_value_functions_handle_nulls(spark):
    values = [-1.0, 0.0, 18.5, None]
    assert evaluate_expression(spark, "double", values, clip_at_zero(col("x"))) == [
        0,
        0,
        18.5,
        None,
    ]
    assert evaluate_expression(
        spark, "double", values, bucketize("x", [0, 18.5], "abc")
    ) == ["a", "b", "c", None]
    assert evaluate_expression(spark, "double", values, body_mass_index(lit(1), "x"))[
        :2
    ] == [703, None]
    assert evaluate_expression(
        spark, "string", ["UN", "05", None], merge_categories("x", ["UN"], "NI")
    ) == ["NI", "05", None]
    assert evaluate_expression(
        spark, "string", ["UN", "05", None], merge_categories("x", [None], "NI")
    ) == ["UN", "05", "NI"]


def test_constant_column_has_zero_variance(spark):
    assert (
        spark.range(0, 1000, numPartitions=7)
        .agg(sample_variance(col("id") * 0 + 0.1))
        .first()[0]
        == 0
    )


@pytest.mark.parametrize("df", [1, 2, 3.7, 30, 400])
@pytest.mark.parametrize("statistic", [0.001, 0.9, 2.9, 3.1, 12, 45])
def test_tail_probabilities_match_numerical_integration(statistic, df):
    assert_close(
        distributions.chi_square_upper(statistic, df),
        textbook.chi_square_p(statistic, df),
        1e-9,
        0,
    )
    for df_between in (1, 6):
        assert_close(
            distributions.f_upper(statistic, df_between, df),
            textbook.f_p(statistic, df_between, df),
            1e-9,
            1e-15,
        )


def test_tabulated_critical_values():
    assert_close(
        [distributions.t_critical_95(df) for df in (1, 10, 120)],
        [12.7062, 2.2281, 1.9799],
        absolute=5e-5,
    )
    assert_close(
        [distributions.kolmogorov_upper(x) for x in (0, 0.82757, 1.35810)],
        [1, 0.5, 0.05],
        absolute=1e-5,
    )
    assert_close(
        distributions.chi_square_upper(distributions.CHI_SQUARE_95, 1), 0.05, 1e-6
    )


@pytest.mark.parametrize("t", [0.01, 1.0, 1.7, 1.8, 3.0, 7.5])
@pytest.mark.parametrize("df", [1e10, 1e12])
def test_t_converges_to_normal_for_large_degrees_of_freedom(t, df):
    assert_close(distributions.t_two_sided(t, df), textbook.normal_p(t), 1e-6, 0)


def test_tiny_and_undefined_p_values():
    assert (
        distributions.normal_two_sided(9) == distributions.f_upper(math.inf, 1, 5) == 0
    )
    undefined = (
        distributions.normal_two_sided(None),
        distributions.t_upper(1, 0),
        distributions.f_upper(1, 1, math.nan),
    )
    assert all(map(math.isnan, undefined))


def test_normal_quantile_matches_reference_across_all_ranges(spark):
    probabilities = [1e-300, 1e-12, 1e-5, 0.074, 0.076, 0.5, 0.9, 0.999, 1 - 1e-15]
    actual = evaluate_expression(
        spark, "double", [*probabilities, 0.0, 1.0, None], normal_quantile(col("x"))
    )
    assert_close(
        actual, [*map(NormalDist().inv_cdf, probabilities), None, None, None], 1e-14
    )


def test_log_normal_survival_matches_reference():
    z = np.linspace(-37, 37, 2001)
    assert_close(
        log_normal_survival(z),
        [math.log(math.erfc(x / math.sqrt(2)) / 2) for x in z],
        1e-12,
    )
    assert_close(log_normal_survival(np.array([1000.0])), -500007.8266948, 1e-12)
