"""Tests for survival curves, the log-rank test, and Cox and accelerated-failure-time models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cohortmill.models.cox import fit_cox_models
from cohortmill.models.risk_sets import efron_sums
from cohortmill.operators.survival import (
    kaplan_meier,
    build_life_table,
    log_rank,
    compute_median_survival,
)
from cohortmill.plans.analysis import survival
from cohortmill.plans.statements import load_statement
from cohortmill.plans.studies.als_analysis import als_warehouse_to_hazard
from tests import textbook
from tests.support import (
    assert_close,
    to_indexed_pandas,
    read_output,
    collect_sorted_rows,
    run_sql,
    sample_release_path,
)
from tests.textbook import AGE, Z_95

COVARIATES = [AGE, "riluzole_ind", "riluzole_dur"]

# Weeks in remission from the 6-mercaptopurine trial (Freireich et al., 1963). Negative times are censored.
TREATED_WEEKS = [
    6,
    6,
    6,
    -6,
    7,
    -9,
    10,
    -10,
    -11,
    13,
    16,
    -17,
    -19,
    -20,
    22,
    23,
    -25,
    -32,
    -32,
    -34,
    -35,
]
PLACEBO_WEEKS = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


@pytest.fixture
def remission(spark):
    rows = [
        (abs(t), int(t > 0), arm)
        for arm, weeks in enumerate([TREATED_WEEKS, PLACEBO_WEEKS])
        for t in weeks
    ]
    return spark.createDataFrame(rows, "time int, status int, placebo int")


def load_survival_data(release: str) -> pd.DataFrame:
    pdf = textbook.patients(release).query("time > 0")
    return pdf.assign(riluzole_dur_time=pdf.riluzole_dur * np.log(pdf.time))


def test_remission_trial_matches_published_results(remission, either_plan):
    curves_df = kaplan_meier(remission, ["placebo"])
    treated = to_indexed_pandas(curves_df.where("placebo = 0 AND n_event > 0"), "time")
    assert_close(
        treated.survival,
        [0.857, 0.807, 0.753, 0.690, 0.627, 0.538, 0.448],
        absolute=5e-4,
    )
    assert_close(treated[["ci_low", "ci_high"]].loc[23], [0.249, 0.807], absolute=5e-4)
    assert collect_sorted_rows(compute_median_survival(curves_df, ["placebo"])) == [
        (0, 21, 9, 23, 16, None),
        (1, 21, 21, 8, 4, 12),
    ]
    assert_close(
        log_rank(remission, col("placebo") == 1).first().chi_square,
        16.79,
        absolute=5e-3,
    )
    fit = fit_cox_models(remission, {"arm": ["placebo"]})["arm"]
    assert_close([fit.estimates[0], fit.std_errors[0]], [1.5721, 0.4124], absolute=5e-5)


def test_life_table_before_first_event_and_at_last_event(spark):
    curve_df = kaplan_meier(
        spark.createDataFrame([(15, 1), (20, 1)], "time int, status int")
    )
    assert collect_sorted_rows(build_life_table(curve_df, 10, 3)) == [
        (1, 2, 0, 1.0, 1.0, 1.0),
        (2, 1, 2, 0.0, None, None),
    ]


def test_kaplan_meier_rejects_fractional_times(remission):
    with pytest.raises(TypeError, match="whole number of days"):
        kaplan_meier(remission.withColumn("time", col("time") / 7))


def test_log_rank(spark, release):
    actual = to_indexed_pandas(survival.log_rank_tests(spark, release), "factor")
    pdf = load_survival_data(release)
    for factor in ("riluzole_ind", "sex_f"):
        expected = variance = 0.0
        for t, deaths in pdf.time[pdf.status == 1].value_counts().items():
            at_risk = pdf[factor][pdf.time >= t]
            n_risk, p = len(at_risk), at_risk.mean()
            expected += deaths * p
            variance += deaths * p * (1 - p) * (n_risk - deaths) / max(n_risk - 1, 1)
        observed = (pdf[factor] * pdf.status).sum()
        statistic = (observed - expected) ** 2 / variance
        p_value = textbook.chi_square_p(statistic, 1)
        assert_close(
            actual.loc[factor],
            [len(pdf), observed, expected, variance, statistic, p_value],
        )


@pytest.mark.parametrize("deaths", [1, 31, 32, 33, 1000, 2_000_000])
@pytest.mark.parametrize("survivors", [0.0, 0.3, 5e3, 1e13])
def test_efron_sums_match_direct_summation(deaths, survivors):
    terms = survivors + 7.5 * np.arange(1, deaths + 1) / deaths
    actual = efron_sums(
        np.array([survivors]), np.array([7.5]), np.array([float(deaths)])
    )[:, 0]
    assert_close(
        actual, [np.log(terms).sum(), (1 / terms).sum(), (terms**-2).sum()], 1e-11, 0
    )


def test_cox_hazard_ratios(spark, release):
    actual = to_indexed_pandas(
        survival.cox_hazard_ratios(spark, release), "model", "term"
    )
    models = {"riluzole": ["riluzole_ind"], "sex": ["sex_f"], "adjusted": COVARIATES}
    assert len(actual) == 9
    for model, terms in (
        models | {"time_term": [*COVARIATES, "riluzole_dur_time"]}
    ).items():
        pdf = load_survival_data(release).dropna(subset=terms)
        fit = textbook.fit_cox(pdf, terms)
        coefficients = actual.loc[model].loc[terms]
        ratios = np.exp(
            [fit.beta, fit.beta - Z_95 * fit.errors, fit.beta + Z_95 * fit.errors]
        )
        assert_close(
            coefficients.iloc[:, :6].T,
            [fit.beta, fit.errors, *ratios, fit.p_values],
            1e-6,
        )
        assert set(zip(coefficients.n, coefficients.events)) == {
            (len(pdf), pdf.status.sum())
        }


def test_cox_terms_without_finite_estimates_are_not_estimable(spark):
    rows = [(t, int(t > 1), int(t < 6), 0.1, t % 3, int(t == 1)) for t in range(1, 11)]
    subjects_df = spark.createDataFrame(
        rows,
        "time int, status int, dies_first int, constant double, fine int, early int",
    )
    fits = fit_cox_models(
        subjects_df,
        {name: ["fine", name] for name in ("dies_first", "constant", "early")},
    )
    assert {name: list(fit.estimable) for name, fit in fits.items()} == dict.fromkeys(
        fits, [True, False]
    )
    no_events_fit = fit_cox_models(
        subjects_df.withColumn("status", lit(0)), {"model": ["fine"]}
    )["model"]
    assert (no_events_fit.n, no_events_fit.events, no_events_fit.estimable.any()) == (
        10,
        0,
        False,
    )


def test_proportional_hazards_tests(spark, release, tmp_path):
    actual = to_indexed_pandas(
        survival.cox_proportional_hazards_test(spark, release, tmp_path), "term"
    )
    pdf = load_survival_data(release).dropna(subset=[AGE])
    x = pdf[COVARIATES].to_numpy(float)
    beta = textbook.fit_cox(pdf, COVARIATES).beta

    def add_time_interactions(t: float) -> np.ndarray:
        prior_event_counts = pdf.time[(pdf.status == 1) & (pdf.time < t)].value_counts()
        n_risk = len(pdf) - np.searchsorted(np.sort(pdf.time), prior_event_counts.index)
        return np.hstack(
            [x, x * (1 - np.prod(1 - prior_event_counts.to_numpy() / n_risk))]
        )

    _, score, information, _ = textbook.compute_efron_terms(
        pdf, add_time_interactions, np.append(beta, [0, 0, 0])
    )
    for term, interaction_indices in {
        **{name: [3 + j] for j, name in enumerate(COVARIATES)},
        "global": [3, 4, 5],
    }.items():
        indices = [0, 1, 2, *interaction_indices]
        statistic = score[indices] @ np.linalg.solve(
            information[np.ix_(indices, indices)], score[indices]
        )
        assert_close(
            actual.loc[term],
            [
                statistic,
                len(interaction_indices),
                textbook.chi_square_p(statistic, len(interaction_indices)),
            ],
            1e-5,
        )

    residuals = read_output(tmp_path, "schoenfeld_residuals").set_index("patid")
    assert sorted(residuals.index) == list(pdf.index[pdf.status == 1])
    assert_close(residuals[COVARIATES].sum(), [0, 0, 0], absolute=1e-4)
    for patid, t in residuals.time.drop_duplicates(keep=False).items():
        risk_scores = np.exp(x @ beta) * (pdf.time >= t).to_numpy()
        patient_covariates = pdf.loc[patid, COVARIATES].to_numpy(float)
        assert_close(
            residuals.loc[patid, COVARIATES],
            patient_covariates - risk_scores @ x / risk_scores.sum(),
            1e-6,
            1e-6,
        )


def test_aft_estimates_maximise_likelihood(spark, release):
    actual = to_indexed_pandas(
        survival.aft_survival_models(spark, release), "distribution", "term"
    )
    pdf = load_survival_data(release).dropna(subset=[AGE])
    assert len(actual) == 19
    for distribution in ("exponential", "weibull", "loglogistic", "lognormal"):
        coefficients = actual.loc[distribution].loc[
            ["intercept", *COVARIATES] + ["log_scale"] * (distribution != "exponential")
        ]
        estimates, step_sizes = (
            coefficients.estimate.to_numpy(),
            coefficients.std_error.to_numpy() / 2000,
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            return textbook.numerical_gradient(
                lambda point: textbook.aft_log_likelihood(
                    pdf, COVARIATES, distribution, point
                ),
                params,
                step_sizes,
            )

        covariance = np.linalg.inv(
            -textbook.numerical_gradient(compute_gradient, estimates, step_sizes)
        )
        assert_close(coefficients.std_error, np.sqrt(np.diag(covariance)), 1e-4)
        assert_close(
            covariance @ compute_gradient(estimates) / coefficients.std_error,
            0,
            absolute=1e-5,
        )
        assert_close(
            coefficients.p_value,
            [textbook.normal_p(z) for z in estimates / coefficients.std_error],
        )


def test_survival_model_report(spark, release, tmp_path):
    actual = to_indexed_pandas(
        survival.survival_model_report(spark, release, tmp_path), "model"
    )
    pdf = load_survival_data(release).dropna(subset=[AGE])
    coefficients = (
        read_output(tmp_path, "survival_coefficients")
        .set_index(["model", "term"])
        .estimate
    )
    expected = {"cox": textbook.fit_cox(pdf, COVARIATES).log_likelihood}
    expected["cox_time"] = textbook.fit_cox(
        pdf, [*COVARIATES, "riluzole_dur_time"]
    ).log_likelihood
    for distribution in ("exponential", "loglogistic", "lognormal", "weibull"):
        estimates = (
            coefficients[distribution]
            .reindex(["intercept", *COVARIATES, "log_scale"])
            .dropna()
            .to_numpy()
        )
        expected[distribution] = textbook.aft_log_likelihood(
            pdf, COVARIATES, distribution, estimates
        )
    assert list(actual.n_parameters) == [3, 4, 4, 5, 5, 5] and set(actual.n) == {
        len(pdf)
    }
    assert_close(actual.log_likelihood, list(expected.values()))
    assert_close(actual.aic, 2 * actual.n_parameters - 2 * actual.log_likelihood)
    assert_close(actual.aic_rank, actual.groupby("likelihood").aic.rank())

    dropped_counts = read_output(tmp_path, "survival_dropped_rows").iloc[0]
    assert dropped_counts.n_loaded - dropped_counts.iloc[1:].sum() == len(pdf)
    assert read_output(tmp_path, "survival_curve").n_risk.max() == len(
        load_survival_data(release)
    )


def test_als_warehouse_to_hazard_matches_reference_fit(spark, tmp_path):
    release = sample_release_path("sf0.01")
    terms = [AGE, "riluzole_ind"]
    actual = to_indexed_pandas(
        als_warehouse_to_hazard(spark, release, tmp_path), "term"
    )
    study_sql = load_statement("als_mortality_study")
    survival_sql = f"SELECT *, outcome_date - dx_date1 AS time, outcome_status AS status FROM ({study_sql})"
    pdf = (
        run_sql(release, survival_sql)
        .to_pandas()
        .query("time > 0")
        .dropna(subset=[AGE])
    )
    fit = textbook.fit_cox(pdf, terms)
    assert_close(
        actual.T,
        [
            fit.beta,
            fit.errors,
            np.exp(fit.beta),
            [len(pdf)] * 2,
            [pdf.status.sum()] * 2,
        ],
        1e-6,
    )
    assert len(read_output(tmp_path, "als_hazard_coefficients")) == 2


def test_whole_model_tests_and_concordance(spark, release):
    actual = to_indexed_pandas(survival.cox_whole_model_tests(spark, release), "model")
    assert len(actual) == 4
    for model, terms in {
        "sex": ["sex_f"],
        "time_term": [*COVARIATES, "riluzole_dur_time"],
    }.items():
        pdf = load_survival_data(release).dropna(subset=terms)
        x, fit, dof = (
            pdf[terms].to_numpy(float),
            textbook.fit_cox(pdf, terms),
            len(terms),
        )
        null_log_likelihood, score, information, _ = textbook.compute_efron_terms(
            pdf, lambda _: x, np.zeros(dof)
        )
        wald = fit.beta @ np.linalg.solve(fit.covariance, fit.beta)
        statistics = [
            2 * (fit.log_likelihood - null_log_likelihood),
            wald,
            score @ np.linalg.solve(information, score),
        ]
        test_results = [
            value
            for statistic in statistics
            for value in (statistic, textbook.chi_square_p(statistic, dof))
        ]
        time = pdf.time.to_numpy()
        is_event = pdf.status.to_numpy() == 1
        linear_predictor = (x * fit.beta).sum(axis=1)
        comparable_pairs = is_event[:, None] & (
            (time[:, None] < time) | (time[:, None] == time) & ~is_event
        )
        concordance = (
            1
            + np.sign(linear_predictor[:, None] - linear_predictor)[
                comparable_pairs
            ].mean()
        ) / 2
        assert_close(
            actual.loc[model],
            [
                len(pdf),
                is_event.sum(),
                dof,
                *test_results,
                comparable_pairs.sum(),
                concordance,
            ],
            1e-6,
        )


def test_whole_model_tests_match_published_results(spark, tmp_path):
    trial_pdf = pd.DataFrame(
        {
            "weeks": TREATED_WEEKS + PLACEBO_WEEKS,
            "placebo": [0] * 21 + [1] * 21,
            "site": 1,
        }
    )
    trial_pdf.to_parquet(tmp_path / "trial.parquet")
    actual, degenerate = (
        survival.cox_whole_model_tests(
            spark, tmp_path, "trial", "abs(weeks)", "weeks > 0", terms
        ).first()
        for terms in ("placebo", "placebo, site")
    )
    statistics = (
        actual.lr_statistic,
        actual.wald_statistic,
        actual.score_statistic,
        actual.concordance,
    )
    assert_close(statistics, [16.35, 14.53, 17.25, 0.69], absolute=0.005)
    assert degenerate == ("chosen", 42, 30, 2, *[None] * 6, actual.n_pairs, None)


def test_scaled_schoenfeld_residuals(spark, release, tmp_path):
    actual = to_indexed_pandas(
        survival.cox_scaled_schoenfeld_residuals(spark, release, tmp_path),
        "model",
        "term",
        "patid",
    )
    terms = [*COVARIATES, "riluzole_dur_time"]
    pdf = load_survival_data(release).dropna(subset=[AGE])
    x = pdf[terms].to_numpy(float)
    fit = textbook.fit_cox(pdf, terms)
    deaths = pdf[pdf.status == 1]
    risk_set_means = {}
    km_time = {}
    survival_prob = 1.0
    for t, n_events in deaths.time.value_counts().sort_index().items():
        is_event, at_risk = ((pdf.time == t) & (pdf.status == 1)).to_numpy(), (
            pdf.time >= t
        ).to_numpy()
        efron_weights = [
            np.exp(x @ fit.beta) * (at_risk - is_event * k / n_events)
            for k in range(n_events)
        ]
        risk_set_means[t], km_time[t] = (
            np.mean([w @ x / w.sum() for w in efron_weights], axis=0),
            1 - survival_prob,
        )
        survival_prob *= 1 - n_events / at_risk.sum()
    residuals = deaths[terms].to_numpy(float) - [risk_set_means[t] for t in deaths.time]
    scaled_residuals = fit.beta + len(deaths) * residuals @ fit.covariance
    ph_statistics = (
        read_output(tmp_path, "proportional_hazards_tests")
        .set_index(["model", "term"])
        .chi_square
    )
    assert len(actual) == 7 * len(deaths) and len(ph_statistics) == 9
    for j, term in enumerate(terms):
        term_residuals = actual.loc["time_term"].loc[term]
        expected = [
            deaths.time,
            deaths.time.map(km_time),
            residuals[:, j],
            scaled_residuals[:, j],
        ]
        assert_close(term_residuals.iloc[:, :4].T, expected, 1e-5, 1e-6)
        assert_close(term_residuals.chi_square, ph_statistics["time_term", term])
