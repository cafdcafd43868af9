"""Tests for k-NN, regression and chained-equation imputation, and the cleaning jobs that use them."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, struct, when, xxhash64

from cohortmill.models import mean_matching
from cohortmill.models.chained import impute_chained
from cohortmill.models.mean_matching import match_donors
from cohortmill.operators.imputation import compute_knn_means
from cohortmill.plans.analysis import preparation
from cohortmill.plans.analysis.variables import load_patients
from cohortmill.plans.statements import load_statement
from cohortmill.plans.warehouse.measurements import patient_bmi_cleaning
from tests import textbook
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_close,
    to_indexed_pandas,
    capture_physical_plans,
    read_output,
    read_table,
    collect_sorted_rows,
    run_sql,
    sample_release_path,
    settings,
)
from tests.textbook import AGE, Z_95, build_design_matrix


@pytest.fixture(scope="module")
def completed_sets(spark, messy_release) -> pd.DataFrame:
    return to_indexed_pandas(
        preparation.impute_chained_pmm(spark, messy_release), "imp", "patid"
    )


def test_regression_imputation(spark, release):
    actual = to_indexed_pandas(
        preparation.impute_by_regression(spark, release), "patid"
    )
    patients = textbook.patients(release)
    predictors = [AGE, "sex_f", "nutr_supp", "resp_supp"]
    complete_cases = patients.dropna(subset=[AGE, "bmi"])
    predicted = pd.Series(
        build_design_matrix(patients, predictors)
        @ np.linalg.lstsq(
            build_design_matrix(complete_cases, predictors), complete_cases.bmi
        )[0],
        patients.index,
    )
    assert_close(actual.bmi_filled, patients.bmi.fillna(predicted))
    sources = np.select(
        [patients.bmi.notna(), predicted.notna()], ["observed", "predicted"], "missing"
    )
    assert list(actual.source) == list(sources)


def test_knn_means_with_few_or_no_donors(spark):
    rows = [
        ("a", None, 50, "F"),
        ("b", 20.0, 50, "M"),
        ("c", 30.0, 50, "F"),
        ("d", 99.0, None, "F"),
    ]
    df = spark.createDataFrame(rows, "patid string, bmi double, age int, sex string")
    assert collect_sorted_rows(compute_knn_means(df, "bmi", "age", ["sex"])) == [
        ("a", 25.0, 2, 1)
    ]
    assert collect_sorted_rows(
        compute_knn_means(df.where("patid = 'a'"), "bmi", "age", ["sex"])
    ) == [("a", None, 0, None)]


def test_matches_are_among_nearest_donors_regardless_of_partitioning(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame(
        {"pool": rng.integers(1, 4, 900), "prediction": rng.normal(size=900).round(1)}
    )
    rows = rows.assign(lot=rng.integers(-(2**63), 2**63 - 1, 900), id=range(900))
    rows["donates"] = (
        rng.random(900) < np.where(rows.pool == 3, 0.01, 0.3)
    ) & ~rows.prediction.between(-0.4, 0.4)
    df = spark.createDataFrame(rows)
    donors = df.where("donates").selectExpr(
        "pool", "prediction", "lot", "double(id) AS value", "1 AS count"
    )
    recipients = df.where("NOT donates").select(
        "pool", "prediction", "lot", struct("id").alias("row")
    )
    single_task_matches = collect_sorted_rows(
        match_donors(donors, recipients, 5), "row.id", "value"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(match_donors(donors, recipients, 5), "row.id", "value")
            == single_task_matches
        )

    assert [recipient for recipient, _ in single_task_matches] == list(
        rows.id[~rows.donates]
    )
    for recipient, donor in single_task_matches:
        pool = rows[rows.donates & (rows.pool == rows.pool[recipient])]
        distances = abs(pool.prediction - rows.prediction[recipient])
        assert distances[int(donor)] <= distances.nsmallest(5).max()


def make_donors_and_recipients(spark) -> tuple:
    """Build five pools: no ties, many ties, a constant prediction, recipients above all donors, and only two donors."""
    rng = np.random.default_rng(8)
    pool = np.arange(1500) % 5
    is_donor = np.where(pool == 4, np.arange(1500) < 10, rng.random(1500) < 0.5)
    noise = rng.normal(size=1500)
    prediction = np.choose(
        pool, [noise, 2 * noise.round() + is_donor, 0.0, noise + 99 * ~is_donor, noise]
    )
    rows = pd.DataFrame(
        {"id": range(1500), "pool": pool, "prediction": prediction, "donates": is_donor}
    )
    rows = rows.assign(
        lot=rng.integers(-(2**63), 2**63 - 1, 1500),
        value=rng.normal(size=1500).round(1),
    )
    df = spark.createDataFrame(rows.assign(count=rng.integers(1, 3, 1500)))
    donors = df.where("donates").select("pool", "prediction", "lot", "value", "count")
    return donors, df.where("NOT donates").select(
        "pool", "prediction", "lot", struct("id").alias("row")
    )


@pytest.mark.parametrize("rows_per_stretch", [10**6, 40])
def test_matching_equals_brute_force_regardless_of_donor_bucket_size(
    spark, monkeypatch, rows_per_stretch
):
    monkeypatch.setattr(mean_matching, "_ROWS_PER_STRETCH", rows_per_stretch)
    donors, recipients = make_donors_and_recipients(spark)
    sorted_donors = donors.toPandas().sort_values(["prediction", "value"])
    expected = []
    sorted_donors = sorted_donors.loc[
        sorted_donors.index.repeat(sorted_donors["count"])
    ]
    for pool, prediction, random_key, row, tie_breaker in recipients.withColumn(
        "ticket", xxhash64("lot")
    ).collect():
        pool_donors = sorted_donors[sorted_donors.pool == pool]
        distances = abs(pool_donors.prediction - prediction)
        tied = pool_donors.value[
            distances == sorted(distances)[random_key % min(len(pool_donors), 5)]
        ]
        expected.append((row.id, tied.iloc[tie_breaker % len(tied)]))
    assert collect_sorted_rows(
        match_donors(donors, recipients, 5), "row.id", "value"
    ) == sorted(expected)


def test_matching_shuffles_donors_and_recipients_once_each(spark):
    donors, recipients = make_donors_and_recipients(spark)
    with settings(spark, LARGE_DATA_SETTINGS):
        plans = capture_physical_plans(
            spark, lambda: match_donors(donors, recipients, 5)
        )
    exchanges = re.findall(r"\) Exchange\nInput .*", plans)
    assert [
        sum(name in columns for columns in exchanges) for name in ("counts#", "row#")
    ] == [1, 1]


def test_completed_sets_preserve_observed_values_and_impute_from_donors(
    completed_sets, messy_release
):
    patients = textbook.patients(messy_release)
    for imp in range(1, 6):
        completed = completed_sets.loc[imp]
        assert list(completed.index) == list(patients.index)
        for column, was_imputed in {
            "bmi": completed.bmi_imputed,
            AGE: completed.age_imputed,
        }.items():
            assert list(was_imputed) == list(patients[column].isna())
            assert_close(
                completed[column][was_imputed == 0], patients[column].dropna(), 0, 0
            )
            assert set(completed[column]) <= set(patients[column].dropna())
    assert len({tuple(completed_sets.bmi[imp]) for imp in range(1, 6)}) == 5


def test_chained_imputation_is_independent_of_partitioning(spark):
    patients = load_patients(spark, sample_release_path("sf0.001"))

    def collect_imputations(df, seed=1) -> list[tuple]:
        return collect_sorted_rows(
            impute_chained(
                df, ["bmi", "wt"], ["ht"], ["sex"], versions=2, max_sweeps=2, seed=seed
            )
        )

    baseline = collect_imputations(patients)
    assert collect_imputations(patients, seed=2) != baseline
    with settings(spark, LARGE_DATA_SETTINGS):
        assert collect_imputations(patients.repartition(7)) == baseline


def test_recipients_between_two_large_tie_groups_sample_from_all_tied_donors(
    spark, either_plan
):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame({"patid": range(6000), "age": np.arange(6000) % 3 + 60})
    rows["bmi"] = rng.lognormal(3.3, 0.25, 6000).round(1)
    df = spark.createDataFrame(rows).withColumn(
        "bmi", when(col("age") != 61, col("bmi"))
    )
    imputed = (
        to_indexed_pandas(impute_chained(df, ["bmi"], ["age"]).where("bmi_imputed = 1"))
        .groupby("imp")
        .bmi
    )
    assert list(imputed.count()) == [2000] * 5 and imputed.nunique().min() > 250
    assert_close(imputed.mean(), rows.bmi[rows.age != 61].mean(), 0.02)


def test_chained_equations_correct_bias_when_missing_at_random(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=6000)
    truth = pd.DataFrame(
        {"patid": range(6000), "a": a, "b": 0.8 * a + 0.6 * rng.normal(size=6000)}
    )
    b_missing = rng.random(6000) < np.where(a > 0, 0.7, 0.1)
    incomplete = truth.assign(
        b=truth.b.mask(b_missing), a=truth.a.mask(~b_missing & (rng.random(6000) < 0.1))
    )
    df = spark.createDataFrame(incomplete).replace(float("nan"), None)
    completed = to_indexed_pandas(impute_chained(df, ["a", "b"], versions=2))
    assert incomplete.b.mean() < truth.b.mean() - 0.25
    assert_close(completed.b.mean(), truth.b.mean(), absolute=0.04)
    assert_close(
        [completed.b.std(), completed.a.corr(completed.b)], [1.0, 0.8], absolute=0.04
    )


def test_all_null_target_stays_null(spark):
    df = spark.createDataFrame(
        [("a", None, 1.5), ("b", None, None)], "patid string, never double, once double"
    )
    actual = collect_sorted_rows(impute_chained(df, ["never", "once"], versions=1))
    assert actual == [("a", 1, None, 1.5, 1, 0), ("b", 1, None, 1.5, 1, 1)]


def test_pooling_follows_rubins_rules(spark, completed_sets, messy_release):
    actual = to_indexed_pandas(
        preparation.pooled_imputed_regression(spark, messy_release), "term"
    ).loc[["intercept", AGE, "bmi"]]
    died = textbook.patients(messy_release).mort_1yr
    fits = [
        textbook.logistic(
            build_design_matrix(completed_sets.loc[imp], [AGE, "bmi"]), died
        )
        for imp in range(1, 6)
    ]
    estimates = np.array([fit.beta for fit in fits])
    mean = estimates.mean(axis=0)
    between = estimates.var(axis=0, ddof=1)
    within = sum(fit.errors**2 for fit in fits) / 5
    se = np.sqrt(within + 1.2 * between)
    assert_close(
        actual.T,
        [
            [len(died)] * 3,
            mean,
            within,
            between,
            se,
            mean - Z_95 * se,
            mean + Z_95 * se,
        ],
        1e-6,
    )


def test_pooling_does_not_duplicate_complete_cases_across_imputations(
    spark, messy_release, monkeypatch
):
    original_fit = preparation.logistic_by_subset
    row_counts = []

    def count_rows_and_fit(df, *args):
        row_counts.append(df.count())
        return original_fit(df, *args)

    monkeypatch.setattr(preparation, "logistic_by_subset", count_rows_and_fit)
    actual = to_indexed_pandas(
        preparation.pooled_imputed_regression(spark, messy_release)
    )
    has_missing = textbook.patients(messy_release)[[AGE, "bmi"]].isna().any(axis=1)
    assert (
        row_counts == [(~has_missing).sum() + 5 * has_missing.sum()]
        and list(actual.n) == [len(has_missing)] * 3
    )


def test_imputation_method_comparison(spark, completed_sets, messy_release, tmp_path):
    actual = to_indexed_pandas(
        preparation.imputation_method_comparison(spark, messy_release, tmp_path),
        "statistic",
    )
    bmi = textbook.patients(messy_release).bmi
    knn_imputed = (
        run_sql(messy_release, load_statement("impute_nearest_neighbours"))
        .to_pandas()
        .set_index("patid")
    )
    bmi_by_method = {
        "observed": bmi.dropna(),
        "median_filled": bmi.fillna(bmi.median()),
        "knn_filled": bmi.fillna(knn_imputed.bmi_imputed),
        "chained_filled": bmi.fillna(completed_sets.bmi.groupby("patid").mean()),
    }
    for method, values in bmi_by_method.items():
        expected = values.describe()[["count", "mean", "std", "25%", "50%", "75%"]]
        assert_close(
            actual[method][["n", "mean", "sd", "q1", "median", "q3"]], expected
        )
    assert read_output(tmp_path, "bmi_by_imputation_method").bmi.count() == 3 * len(bmi)


def test_analytic_set_prepare(spark, release, tmp_path):
    actual = to_indexed_pandas(
        preparation.analytic_set_prepare(spark, release, tmp_path), "patid"
    )
    patients = textbook.patients(release)
    age_groups = pd.cut(
        patients[AGE], [-np.inf, 65, 70, 75, 80, np.inf], right=False, labels=False
    )
    race = patients.race.fillna("UN")
    assert list(actual.agegrp) == [
        None if np.isnan(group) else f"AgeGrp{group + 1:.0f}" for group in age_groups
    ]
    assert list(actual.race) == list(race) and list(actual.ethnicity) == list(
        patients.ethnicity.fillna("UN")
    )
    for name, code in {
        "race_white": "05",
        "race_black": "03",
        "race_ot": "OT",
        "race_un": "UN",
    }.items():
        assert_close(actual[name], race == code)
    assert_close(
        [actual.days_als1dx_to_outcome, actual.bmi_observed],
        [patients.time, patients.bmi],
    )
    assert_close(actual.bmi[patients.bmi.notna()], patients.bmi.dropna())
    imputed = actual.bmi[patients.bmi.isna()]
    assert (
        set(imputed) <= set(patients.bmi.dropna())
        and imputed.nunique() > len(imputed) / 3
    )

    stored = read_output(tmp_path, "analytic_set_prepared")
    assert set(read_table(release, "analytic_set")) <= set(stored)
    assert (stored.filter(like="race_is_").sum(axis=1) == 1).all()
    patterns = read_output(tmp_path, "preparation_missing_patterns")
    assert set(patterns.pattern[patterns.stage == "after"].str[2]) == {"0"}


def test_bmi_cleaning_returns_one_value_per_patient(spark, release, tmp_path):
    actual = to_indexed_pandas(
        patient_bmi_cleaning(spark, release, tmp_path, cooks_limit=0.05), "patid"
    )
    patients = read_table(release, "demographic").set_index("patid").sort_index()
    median_bmi = (
        read_table(release, "vital")
        .query("original_bmi > 0")
        .groupby("patid")
        .original_bmi.median()
    )
    median_bmi = median_bmi.reindex(patients.index)
    n = median_bmi.count()
    pearson_residuals = median_bmi / median_bmi.mean() - 1
    cooks_d = (
        (pearson_residuals / (1 - 1 / n)) ** 2
        / n
        / ((pearson_residuals**2).sum() / (n - 1))
    )
    status = np.select(
        [median_bmi.isna(), cooks_d >= 0.05], ["missing", "outlier"], "kept"
    )
    assert_close(
        [actual.bmi_median, actual.cooks_d, actual.sex_f_ind],
        [median_bmi, cooks_d, patients.sex == "F"],
    )
    assert list(actual.status) == list(status) and len(set(status)) == 3
    valid_bmi = median_bmi[status == "kept"]
    assert_close(actual.bmi[valid_bmi.index], valid_bmi)
    assert actual.bmi.between(valid_bmi.min(), valid_bmi.max()).all()
    assert list(actual.race_group) == [
        "unknown" if race in (None, "NI", "UN", "07") else race
        for race in patients.race
    ]

    assert (
        read_output(tmp_path, "patient_bmi_cleaned")
        .filter(like="race_group_is_")
        .sum(axis=1)
        == 1
    ).all()
    assert_close(
        read_output(tmp_path, "largest_bmi_medians").sort_values("place").bmi_median,
        median_bmi.nlargest(5),
    )
    missing_rates = (
        read_output(tmp_path, "bmi_missing_rates").set_index("column_name").missing_rate
    )
    assert_close(
        missing_rates[["bmi_median", "bmi_kept"]],
        [median_bmi.isna().mean(), (status != "kept").mean()],
    )
