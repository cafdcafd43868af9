"""Hypothesis tests, effect sizes and density curves."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cohortmill.functions.hypergeometric import (
    exact_p_values,
    median_unbiased_odds_ratio,
)
from cohortmill.operators.association import kendall
from cohortmill.operators.baseline_table import baseline_tests
from cohortmill.operators.group_tests import (
    kolmogorov_smirnov,
    kruskal_wallis,
    one_way_anova,
)
from cohortmill.plans.analysis import inference
from cohortmill.plans.analysis.description import follow_up_density
from cohortmill.plans.studies.als_analysis import als_severity_comparison
from cohortmill.plans.warehouse.measurements import lab_group_differences
from cohortmill.sources.schemas import COMORBIDITY_FLAGS
from tests import textbook
from tests.support import (
    assert_close,
    to_indexed_pandas,
    read_output,
    read_table,
    collect_sorted_rows,
    sample_release_path,
)
from tests.textbook import AGE, Z_95


def compute_numeric_test(
    rows: pd.DataFrame, column: str, arm_column: str = "riluzole_ind"
) -> list[float]:
    rows = rows.dropna(subset=[column])
    ss_between, ss_within = textbook.anova_sums_of_squares(
        rows[column], rows[arm_column]
    )
    statistic = ss_between / ss_within * (len(rows) - 2)
    arms = rows.groupby(arm_column)[column]
    smd = abs(arms.mean().diff().iloc[1]) / math.sqrt(arms.var().mean())
    return [len(rows), statistic, 1, textbook.f_p(statistic, 1, len(rows) - 2), smd]


def compute_categorical_test(
    rows: pd.DataFrame, column: str, arm_column: str = "riluzole_ind"
) -> list[float]:
    observed = pd.crosstab(rows[arm_column], rows[column]).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = observed.shape[1] - 1
    statistic = (
        np.maximum(abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
    ).sum()
    proportions = observed / observed.sum(axis=1, keepdims=True)
    diff = proportions[1] - proportions[0]
    covariance = sum(np.diag(p) - np.outer(p, p) for p in proportions) / 2
    smd = math.sqrt(diff @ np.linalg.pinv(covariance, 1e-12) @ diff)
    return [observed.sum(), statistic, dof, textbook.chi_square_p(statistic, dof), smd]


def test_baseline_tests(spark, release):
    actual = to_indexed_pandas(inference.table_one_tests(spark, release), "variable")
    patients = textbook.patients(release)
    for name in (AGE, "riluzole_dur", "ht", "wt", "bmi"):
        assert_close(actual.loc[name], compute_numeric_test(patients, name))
    for name in ("sex", "race", "ethnicity", "mort_1yr", "nutr_supp", "resp_supp"):
        assert_close(actual.loc[name], compute_categorical_test(patients, name))


def test_baseline_tests_of_degenerate_variables(spark):
    rows = pd.DataFrame(
        {
            "arm": [0, 0, 0, 1, 1, 1, 1],
            "apart": list("aabcdde"),
            "same": "x",
            "flat": 0.1,
        }
    )
    df = spark.createDataFrame(rows).withColumn("absent", lit(None).cast("string"))
    actual = to_indexed_pandas(
        baseline_tests(df, ["flat"], ["apart", "same", "absent"], "arm"), "variable"
    )
    assert_close(actual.loc["apart"], compute_categorical_test(rows, "apart", "arm"))
    assert_close(actual.loc["same"], [7, None, 0, None, 0])
    assert_close(actual.loc["flat"], [7, None, 1, None, None])
    assert_close(actual.loc["absent"], [0, None, None, None, None])


def test_severity_comparison_of_the_warehouse_cohort(spark, tmp_path):
    actual = to_indexed_pandas(
        als_severity_comparison(spark, sample_release_path("sf0.01"), tmp_path),
        "variable",
    )
    patients = read_output(tmp_path, "analytic_set")
    patients["rgs_weak"] = ~patients.rgs.isin(["Fair", "Strong"])
    assert len(actual) == 27 and len(patients) == len(
        read_output(tmp_path, "als_mortality_study")
    )
    assert_close(actual.loc["cci_tot"], compute_numeric_test(patients, "cci_tot"))
    assert_close(actual.loc["rgs_weak"], compute_categorical_test(patients, "rgs_weak"))


def test_confirmatory_tests(spark, release, tmp_path):
    actual = to_indexed_pandas(
        inference.confirmatory_test_report(spark, release, tmp_path), "test"
    )
    all_patients = textbook.patients(release)
    patients = all_patients[all_patients.sex.isin(["F", "M"])]
    n = len(patients)
    by_sex = patients.groupby("sex").riluzole_dur
    mean_diff = by_sex.mean()["F"] - by_sex.mean()["M"]
    squared_se = by_sex.var() / by_sex.count()
    t = mean_diff / math.sqrt(squared_se.sum())
    dof = squared_se.sum() ** 2 / (squared_se**2 / (by_sex.count() - 1)).sum()
    two_sided_p = textbook.t_p(t, dof)
    assert_close(actual.loc["welch"], [n, mean_diff, t, dof, two_sided_p])
    assert_close(
        actual.loc["welch_greater"],
        [n, mean_diff, t, dof, two_sided_p / 2 if t > 0 else 1 - two_sided_p / 2],
    )
    _, f, _, p, _ = compute_numeric_test(patients, "riluzole_dur", "sex")
    assert_close(actual.loc["anova"], [n, mean_diff, f, n - 2, p])
    h = textbook.kruskal_wallis_h(patients.riluzole_dur, patients.sex)
    assert_close(
        actual.loc["kruskal"], [n, mean_diff, h, 1, textbook.chi_square_p(h, 1)]
    )

    pairs = all_patients[[AGE, "riluzole_dur"]].dropna()
    for test, values in {"pearson": pairs, "spearman": pairs.rank()}.items():
        r = values.corr().iloc[0, 1]
        corr_dof = len(pairs) - 2
        statistic = r * math.sqrt(corr_dof / (1 - r * r))
        assert_close(
            actual.loc[test],
            [len(pairs), r, statistic, corr_dof, textbook.t_p(statistic, corr_dof)],
        )

    means = read_output(tmp_path, "duration_means_by_sex").iloc[0]
    assert_close([means.mean_f, means.mean_m], by_sex.mean())
    assert_close(
        textbook.t_p((means.ci_high - mean_diff) / math.sqrt(squared_se.sum()), dof),
        0.05,
    )


def test_two_by_two_association(spark, release):
    patients = textbook.patients(release)
    observed = (
        pd.crosstab(patients.sex, patients.riluzole_ind).loc[["F", "M"]].to_numpy()
    )
    (f0, f1), (m0, m1) = observed
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    odds_ratio = f0 * m1 / (f1 * m0)
    ci_factor = math.exp(Z_95 * math.sqrt((1 / observed).sum()))
    cramers_v = math.sqrt(statistic / observed.sum())
    measures = [
        odds_ratio,
        odds_ratio / ci_factor,
        odds_ratio * ci_factor,
        statistic,
        textbook.chi_square_p(statistic, 1),
    ]
    actual = inference.two_by_two_association(spark, release).first()
    assert_close(
        actual,
        [
            f0,
            f1,
            m0,
            m1,
            *measures,
            math.copysign(cramers_v, odds_ratio - 1),
            cramers_v,
        ],
    )


def noncentral_hypergeometric_pmf(
    cells: tuple, odds_ratio: float = 1.0
) -> dict[int, Fraction]:
    n11, n10, n01, n00 = map(int, cells)
    ratio = Fraction(odds_ratio).limit_denominator(10**9)
    n_treated = n11 + n01
    weights = {
        k: math.comb(n11 + n10, k) * math.comb(n01 + n00, n_treated - k) * ratio**k
        for k in range(n_treated + 1)
    }
    total = sum(weights.values())
    return {k: weight / total for k, weight in weights.items()}


def lower_tail_mid_p(cells: tuple, odds_ratio: float = 1.0) -> float:
    pmf = noncentral_hypergeometric_pmf(cells, odds_ratio)
    return (
        sum(float(p) for k, p in pmf.items() if k < cells[0]) + float(pmf[cells[0]]) / 2
    )


def test_exact_tests_agree_with_rational_arithmetic(spark, release):
    actual = to_indexed_pandas(
        inference.exact_association_tests(spark, release), "variable"
    )
    patients = textbook.patients(release)
    patients["sex_m"] = patients.sex.map({"M": 1, "F": 0})
    assert len(actual) == 18
    for name in ("sex_m", *COMORBIDITY_FLAGS):
        cells = tuple(
            ((patients[name] == a) & (patients.riluzole_ind == b)).sum()
            for a in (1, 0)
            for b in (1, 0)
        )
        pmf, lower_tail, row = (
            noncentral_hypergeometric_pmf(cells),
            lower_tail_mid_p(cells),
            actual.loc[name],
        )
        fisher_p = float(sum(p for p in pmf.values() if p <= pmf[cells[0]]))
        assert_close(
            row.iloc[:3], [cells[0], fisher_p, 2 * min(lower_tail, 1 - lower_tail)]
        )
        assert_close(
            [lower_tail_mid_p(cells, odds_ratio) for odds_ratio in row.iloc[3:]],
            [0.5, 0.975, 0.025],
        )


def test_exact_tests_with_extreme_cell_counts():
    assert exact_p_values((0, 0, 0, 0)) == (1, 1)
    assert_close(exact_p_values((4, 0, 0, 4)), [2 / 70, 1 / 70])
    assert np.isnan(median_unbiased_odds_ratio((4, 0, 0, 4))).all()
    assert exact_p_values((9 * 10**8, 10**8, 10**8, 9 * 10**8)) == (0, 0)

    cells = (10**9 + 120_000, 10**9, 10**9, 10**9)
    log_ratio = math.log(cells[0] / 10**9)
    se = math.sqrt(4e-9)
    assert_close(exact_p_values(cells), textbook.normal_p(log_ratio / se), 1e-3)
    assert_close(
        np.log(median_unbiased_odds_ratio(cells)),
        log_ratio + np.array([0, -Z_95, Z_95]) * se,
        absolute=1e-8,
    )


def compute_pairwise_kendall(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Compute Kendall's tau-b test over all pairs, using Daniels's general form of the score's permutation variance."""
    n = len(x)
    a = np.sign(np.subtract.outer(x, x))
    b = np.sign(np.subtract.outer(y, y))
    pairs = [(signs**2).sum() for signs in (a, b)]
    triples = [(signs.sum(axis=1) ** 2).sum() - (signs**2).sum() for signs in (a, b)]
    variance = 4 * triples[0] * triples[1] / (n * (n - 1) * (n - 2)) + 2 * pairs[
        0
    ] * pairs[1] / (n * (n - 1))
    score = (a * b).sum()
    tau = score / math.sqrt(pairs[0] * pairs[1])
    z = score / math.sqrt(variance)
    return [
        n,
        (a * b > 0).sum() / 2,
        (a * b < 0).sum() / 2,
        tau,
        z,
        textbook.normal_p(z),
    ]


def test_kendall(spark, release):
    pairs = textbook.patients(release)[[AGE, "riluzole_dur"]].dropna().to_numpy(float)
    assert_close(
        inference.kendall_correlation_test(spark, release).first(),
        compute_pairwise_kendall(*pairs.T),
    )


def test_kendall_with_no_ties_or_zero_variance(spark, either_plan):
    x, noise = np.random.default_rng(2).normal(size=(2, 257))
    pairs = spark.createDataFrame(pd.DataFrame({"x": x, "y": noise - x / 5}))
    assert_close(kendall(pairs).first(), compute_pairwise_kendall(x, noise - x / 5))
    assert tuple(kendall(pairs.withColumn("x", lit(3))).first()) == (
        257,
        0,
        0,
        None,
        None,
        None,
    )


def test_kolmogorov_smirnov(spark, release):
    actual = to_indexed_pandas(
        inference.ks_two_sample_test(spark, release), "comparison"
    )
    patients = textbook.patients(release)
    samples = {
        "bmi_by_arm": [
            patients.bmi[patients.riluzole_ind == arm].dropna() for arm in (0, 1)
        ],
        "age_vs_duration": [patients[AGE].dropna(), patients.riluzole_dur],
    }
    for comparison, (a, b) in samples.items():
        d = max(abs((a <= value).mean() - (b <= value).mean()) for value in {*a, *b})
        scaled = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
        p = 2 * sum(
            (-1) ** (k - 1) * math.exp(-2 * (k * scaled) ** 2) for k in range(1, 500)
        )
        assert_close(actual.loc[comparison], [len(a), len(b), d, p])


def test_undefined_statistics_are_null(spark):
    rows = [
        ("flat", "a", 0.1),
        ("flat", "b", 0.1),
        ("steps", "a", 0.1),
        ("steps", "b", 0.7),
        ("alone", "a", 1.0),
    ] * 7
    df = spark.createDataFrame(rows, "test string, arm string, value double")
    assert (
        collect_sorted_rows(one_way_anova(df, "arm", ["test"]), "f_statistic", "f_p")
        == [(None, None)] * 3
    )
    kruskal_results = collect_sorted_rows(
        kruskal_wallis(df, "arm", ["test"]), "test", "h_statistic"
    )
    assert kruskal_results == [
        ("alone", None),
        ("flat", None),
        ("steps", pytest.approx(13)),
    ]
    ks_results = collect_sorted_rows(
        kolmogorov_smirnov(df, col("arm") == "a", ["test"])
    )
    assert ks_results[:2] == [("alone", 7, 0, None, None), ("flat", 7, 7, 0.0, 1.0)]


def test_lab_group_differences(spark, release):
    actual = to_indexed_pandas(lab_group_differences(spark, release), "lab_loinc")
    labs = (
        read_table(release, "lab_result")
        .drop_duplicates()
        .merge(read_table(release, "demographic"))
    )
    labs_by_code = dict(
        list(labs.dropna(subset=["result_num", "race"]).groupby("lab_loinc"))
    )
    assert list(actual.index) == [
        code
        for code, rows in labs_by_code.items()
        if 2 <= rows.race.nunique() < len(rows)
    ]
    for code, row in actual.iterrows():
        values = labs_by_code[code].result_num
        races = labs_by_code[code].race
        n, k = len(values), races.nunique()
        ss_between, ss_within = textbook.anova_sums_of_squares(values, races)
        f = (
            ss_between / (k - 1) / (ss_within / (n - k))
            if values.groupby(races).nunique().max() > 1
            else None
        )
        h = textbook.kruskal_wallis_h(values, races) if values.nunique() > 1 else None
        f_p = None if f is None else textbook.f_p(f, k - 1, n - k)
        h_p = None if h is None else textbook.chi_square_p(h, k - 1)
        assert_close(row, [n, k, ss_between, ss_within, f, f_p, h, h_p], 1e-6, 1e-9)


def test_density_curves(spark, release):
    actual = to_indexed_pandas(
        follow_up_density(spark, release), "outcome_status", "point"
    )
    patients = textbook.patients(release).query("time > 0")
    grid = np.linspace(patients.time.min(), patients.time.max(), 512)
    for status, times in patients.groupby("status").time:
        scaled_iqr = (times.quantile(0.75) - times.quantile(0.25)) / 1.34
        bandwidth = 0.9 * min(times.std(), scaled_iqr or math.inf) * len(times) ** -0.2
        kernels = np.exp(
            -((np.subtract.outer(grid, times.to_numpy()) / bandwidth) ** 2) / 2
        )
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        curve = actual.loc[status]
        assert_close(curve.x, grid)
        assert_close(curve.bandwidth, bandwidth)
        assert_close(curve.density, exact, absolute=1e-4 * exact.max())
