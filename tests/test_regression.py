"""Tests for linear, Gamma and logistic regression, and for feature selection."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortmill.models import newton
from cohortmill.models.linear import fit_least_squares
from cohortmill.models.logistic import ModelSpec, logistic, logistic_data
from cohortmill.models.smoothing import local_regression
from cohortmill.models.terms import coefficient_table, build_indicator_terms
from cohortmill.plans.analysis import regression
from cohortmill.plans.analysis.description import comorbidity_principal_components
from cohortmill.sources.schemas import COMORBIDITY_FLAGS
from tests import textbook
from tests.support import (
    assert_close,
    to_indexed_pandas,
    read_output,
    collect_sorted_rows,
)
from tests.textbook import AGE, Z_95, build_design_matrix

PREDICTORS = [AGE, "sex_f", "riluzole_ind", "riluzole_dur", "bmi"]


def load_patients_with_race_indicators(release: str) -> tuple[pd.DataFrame, list[str]]:
    patients = textbook.patients(release).dropna(subset=[AGE, "bmi"])
    race_indicators = pd.get_dummies(patients.race.fillna("UN"), prefix="race").drop(
        columns="race_05"
    )
    return patients.join(race_indicators), list(race_indicators.columns)


def test_linear_regression_summary(spark, release):
    actual = to_indexed_pandas(
        regression.linear_regression_summary(spark, release), "model", "term"
    )
    patients = textbook.patients(release).dropna(subset=[AGE])
    for model, cohort in {
        "all": patients,
        "users": patients[patients.riluzole_dur > 0],
    }.items():
        x, y, n = build_design_matrix(cohort, [AGE]), cohort.riluzole_dur, len(cohort)
        beta, (deviance,), *_ = np.linalg.lstsq(x, y)
        std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * deviance / (n - 2))
        summary = actual.loc[model].loc[["intercept", AGE]]
        assert_close(summary.estimate, beta)
        assert_close(summary.std_error, std_errors)
        assert_close(summary.t_value, beta / std_errors)
        assert_close(
            summary.p_value, [textbook.t_p(t, n - 2) for t in beta / std_errors]
        )
        assert_close(
            [summary.ci_low, summary.ci_high],
            [beta - Z_95 * std_errors, beta + Z_95 * std_errors],
        )
        fit_stats = [
            n,
            deviance,
            1 - deviance / (y.var() * (n - 1)),
            n * math.log(2 * math.pi * deviance / n) + n + 6,
        ]
        assert_close(
            summary[["n", "deviance", "r_squared", "aic"]], [fit_stats, fit_stats]
        )


def test_residual_diagnostics_match_hat_matrix(spark, release):
    actual = to_indexed_pandas(
        regression.linear_residual_diagnostics(spark, release), "patid"
    )
    patients = textbook.patients(release).dropna(subset=[AGE])
    x = build_design_matrix(patients, [AGE])
    y = patients.riluzole_dur.to_numpy()
    n = len(patients)
    hat = x @ np.linalg.pinv(x)
    residuals, leverage = y - hat @ y, np.diag(hat)
    assert list(actual.index) == list(patients.index)
    assert_close(
        actual[["actual", "predicted", "residual", "leverage"]].T,
        [y, hat @ y, residuals, leverage],
    )

    leave_one_out_predictions = x @ np.linalg.lstsq(x[1:], y[1:])[0]
    assert_close(
        actual.cooks_d.iloc[0],
        ((hat @ y - leave_one_out_predictions) ** 2).sum()
        / (2 * residuals @ residuals / (n - 2)),
    )
    ranks = actual.residual.rank(method="first")
    assert_close(
        actual.normal_quantile, [NormalDist().inv_cdf((k - 0.5) / n) for k in ranks]
    )


def test_least_squares_reports_no_estimate_for_constant_or_collinear_terms(
    spark, either_plan
):
    df = spark.range(50).selectExpr("id AS x", "0.1D AS constant", "3 * id AS triple")
    model = fit_least_squares(
        df.withColumn("y", 1e9 + 2 * col("x")), "y", ["x", "constant", "triple"]
    )
    assert_close(model.fit.estimates, [1e9, 2, math.nan, math.nan])
    assert_close(model.r_squared, 1)


def test_gamma_models(spark, release):
    actual = to_indexed_pandas(
        regression.bmi_gamma_regression(spark, release), "model", "term"
    )
    for model, columns in {
        "intercept_only": [],
        "adjusted": [AGE, "sex_f", "nutr_supp", "resp_supp"],
    }.items():
        patients = textbook.patients(release).query("bmi > 0").dropna(subset=columns)
        x = build_design_matrix(patients, columns)
        y = patients.bmi.to_numpy()
        n = len(patients)
        mean = np.full(n, y.mean())
        for _ in range(30):
            beta = np.linalg.solve(x.T * mean**2 @ x, x.T @ (2 * mean - y))
            mean = 1 / (x @ beta)
        dispersion = ((y / mean - 1) ** 2).sum() / (n - len(beta))
        shape = n / (2 * (y / mean - 1 - np.log(y / mean)).sum())
        log_density = (
            shape * np.log(shape * y / mean)
            - shape * y / mean
            - np.log(y)
            - math.lgamma(shape)
        )
        summary = actual.loc[model].loc[["intercept", *columns]]
        assert_close(summary.estimate, beta)
        assert_close(
            summary.std_error,
            np.sqrt(dispersion * np.diag(np.linalg.inv(x.T * mean**2 @ x))),
        )
        assert_close(summary.aic, 2 * (len(beta) + 1) - 2 * log_density.sum())


def test_odds_ratios_and_profile_intervals(spark, release):
    patients, race_columns = load_patients_with_race_indicators(release)
    actual = to_indexed_pandas(regression.logistic_odds_ratios(spark, release), "term")
    assert len(actual) == 1 + len(PREDICTORS) + len(race_columns)
    actual = actual.loc[["intercept", *PREDICTORS, *race_columns]]
    x = build_design_matrix(patients, PREDICTORS + race_columns)
    fit = textbook.logistic(x, patients.mort_1yr)
    assert_close(
        actual[["estimate", "std_error", "odds_ratio"]].T,
        [fit.beta, fit.errors, np.exp(fit.beta)],
        1e-6,
    )
    assert_close(actual.p_value, fit.p_values, 1e-6)
    assert_close(
        actual[["n", "deviance", "aic"]].iloc[-1],
        [len(patients), -2 * fit.log_likelihood, fit.aic],
    )
    for j, bounds in enumerate(actual[["or_low", "or_high"]].to_numpy()):
        assert bounds[0] < math.exp(fit.beta[j]) < bounds[1]
        for bound in bounds:
            constrained_fit = textbook.logistic(
                np.delete(x, j, axis=1), patients.mort_1yr, x[:, j] * math.log(bound)
            )
            assert_close(
                2 * (fit.log_likelihood - constrained_fit.log_likelihood),
                3.841459,
                1e-6,
            )


@pytest.mark.parametrize("baseline", ["a", "rare"])
def test_level_without_events_does_not_affect_other_terms(spark, baseline):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"x": rng.normal(size=200), "level": ["a"] * 195 + ["rare"] * 5, "constant": 4}
    )
    pdf["y"] = (rng.random(200) < textbook.expit(pdf.x)) * (pdf.level == "a") * 1
    df = spark.createDataFrame(pdf)
    terms = ["x", *build_indicator_terms(df, "level", baseline), "constant"]
    with logistic_data(df, "y", terms) as data:
        fit = data.fit({"model": ModelSpec(terms)})["model"]
        lower_bound, _ = data.profile_intervals(fit)[fit.terms[1]]

    common_level_pdf = pdf[pdf.level == "a"]
    expected_fit = textbook.logistic(
        build_design_matrix(common_level_pdf, ["x"]), common_level_pdf.y
    )
    assert list(fit.estimable) == [baseline == "a", True, False, False]
    assert_close(
        [fit.estimates[1], fit.std_errors[1]],
        [expected_fit.beta[1], expected_fit.errors[1]],
        1e-6,
    )
    constrained_fit = textbook.logistic(
        build_design_matrix(common_level_pdf, []),
        common_level_pdf.y,
        common_level_pdf.x.to_numpy() * lower_bound,
    )
    assert_close(
        2 * (expected_fit.log_likelihood - constrained_fit.log_likelihood),
        3.841459,
        1e-5,
    )


def test_perfect_separation_has_no_estimates_but_predicts_correctly(spark):
    df = spark.range(20).select(
        col("id").alias("x"), (col("id") >= 10).cast("int").alias("y")
    )
    fit = logistic(df, "y", ["x"])
    assert not fit.estimable.any()
    assert df.where((fit.linear_predictor() > 0) != (col("y") == 1)).isEmpty()


def test_nested_models(spark, release):
    actual = to_indexed_pandas(regression.nested_model_tests(spark, release), "step")
    patients = textbook.patients(release).dropna(subset=[AGE])
    added_terms = [AGE, "sex_f", "riluzole_ind"]
    fits = [
        textbook.logistic(
            build_design_matrix(patients, added_terms[:step]), patients.mort_1yr
        )
        for step in range(4)
    ]
    deviances = [-2 * fit.log_likelihood for fit in fits]
    assert list(actual.added) == ["intercept", *added_terms]
    assert_close(
        [actual.n, actual.deviance, actual.aic],
        [[len(patients)] * 4, deviances, [fit.aic for fit in fits]],
    )
    assert_close(actual.lr_statistic, [math.nan, *-np.diff(deviances)], absolute=1e-9)
    assert_close(
        actual.p_value,
        [
            math.nan,
            *(
                textbook.chi_square_p(lr_statistic, 1)
                for lr_statistic in -np.diff(deviances)
            ),
        ],
        1e-6,
    )


def test_univariate_filter(spark, release, tmp_path):
    actual = to_indexed_pandas(
        regression.univariate_feature_filter(spark, release, tmp_path),
        "variable",
        "level",
    )
    patients = textbook.patients(release)
    expected = {}
    for name in PREDICTORS:
        complete_cases = patients.dropna(subset=[name])
        fit = textbook.logistic(
            build_design_matrix(complete_cases, [name]), complete_cases.mort_1yr
        )
        expected[name, ""] = len(complete_cases), math.exp(fit.beta[1]), fit.p_values[1]
    for name in ("race", "ethnicity"):
        indicators = pd.get_dummies(patients[name].fillna("UN"), drop_first=True)
        fit = textbook.logistic(
            build_design_matrix(indicators, list(indicators)), patients.mort_1yr
        )
        for j, level in enumerate(indicators, start=1):
            expected[name, level] = (
                len(indicators),
                math.exp(fit.beta[j]),
                fit.p_values[j],
            )
    assert sorted(expected) == list(actual.index)
    assert_close(
        actual[["n", "odds_ratio", "p_value"]],
        [expected[key] for key in actual.index],
        1e-6,
    )
    assert list(actual.selected) == list(actual.p_value <= 0.05)
    selected = {
        variable for variable, level in actual.index[actual.selected == 1] if not level
    }
    assert selected and selected <= set(
        read_output(tmp_path, "filtered_model_coefficients").term
    )


def test_stepwise_selection_minimises_aic_at_each_step(spark, release, tmp_path):
    actual = to_indexed_pandas(
        regression.stepwise_model_selection(spark, release, tmp_path),
        "direction",
        "step",
    )
    patients, race_columns = load_patients_with_race_indicators(release)
    candidates = {name: [name] for name in PREDICTORS[:-1]} | {
        "race": race_columns,
        "bmi": ["bmi"],
    }

    def get_columns(selected: set) -> list[str]:
        return [column for name in sorted(selected) for column in candidates[name]]

    def compute_aic(selected: set) -> float:
        return textbook.logistic(
            build_design_matrix(patients, get_columns(selected)), patients.mort_1yr
        ).aic

    auc_by_model = read_output(tmp_path, "stepwise_auc").set_index("model").auc
    coefficients = read_output(tmp_path, "stepwise_coefficients")
    for direction in ("forward", "backward", "both"):
        selected = set(candidates if direction == "backward" else ())
        expected_steps = [("start", None, len(selected), compute_aic(selected))]
        while True:
            ineligible = {
                "forward": selected,
                "backward": set(candidates) - selected,
                "both": set(),
            }[direction]
            eligible = [name for name in candidates if name not in ineligible]
            best_candidate = min(
                eligible, key=lambda name: compute_aic(selected ^ {name}), default=None
            )
            if best_candidate is None or compute_aic(
                selected ^ {best_candidate}
            ) >= compute_aic(selected):
                break
            selected ^= {best_candidate}
            expected_steps.append(
                (
                    "add" if best_candidate in selected else "drop",
                    best_candidate,
                    len(selected),
                    compute_aic(selected),
                )
            )
        actual_steps = actual.loc[direction]
        assert list(
            zip(actual_steps.action, actual_steps.variable, actual_steps.n_variables)
        ) == [step[:3] for step in expected_steps]
        assert_close(actual_steps.aic, [step[3] for step in expected_steps])
        assert set(coefficients.term[coefficients.model == direction]) == {
            "intercept",
            *get_columns(selected),
        }
        assert_close(
            auc_by_model[direction],
            textbook.auc(
                patients.mort_1yr,
                textbook.fit_logistic_probabilities(patients, get_columns(selected)),
            )[0],
        )


def test_clean_and_regress_report(spark, release, tmp_path):
    actual = regression.clean_and_regress_report(spark, release, tmp_path).first()
    raw_patients = textbook.patients(release)
    valid_patients = raw_patients[~(raw_patients.bmi <= 0)]
    patients = valid_patients.dropna(subset=[AGE])
    expected = [
        len(raw_patients),
        len(raw_patients) - len(valid_patients),
        raw_patients.bmi.isna().sum(),
        len(patients),
    ]
    for cohort in (patients, patients[patients.riluzole_dur > 0]):
        expected += [
            np.polyfit(cohort[AGE], cohort.riluzole_dur, 1)[0],
            cohort[AGE].corr(cohort.riluzole_dur) ** 2,
        ]
    expected.append(
        math.exp(
            textbook.logistic(
                build_design_matrix(patients, [AGE]), patients.mort_1yr
            ).beta[1]
        )
    )
    expected.append(
        textbook.auc(
            patients.mort_1yr, textbook.fit_logistic_probabilities(patients, [AGE])
        )[0]
    )
    assert_close(actual, expected)

    cleaned = read_output(tmp_path, "analytic_set_cleaned")
    assert len(cleaned) == len(valid_patients) and cleaned[
        ["bmi", "race", "ethnicity"]
    ].notna().all(axis=None)
    assert set(cleaned.bmi) <= set(valid_patients.bmi)
    for model in ("duration_all", "duration_users", "mortality"):
        assert read_output(tmp_path, f"{model}_coefficients").ci_low.notna().sum() == 2


def test_principal_components(spark, release, tmp_path):
    actual = to_indexed_pandas(
        comorbidity_principal_components(spark, release, tmp_path),
        "component",
        "variable",
    )
    flags = textbook.patients(release)[sorted(COMORBIDITY_FLAGS)]
    centred = (flags - flags.mean()).to_numpy()
    _, singular_values, directions = np.linalg.svd(centred, full_matrices=False)
    scores = (
        read_output(tmp_path, "comorbidity_component_scores")
        .set_index("patid")
        .sort_index()
    )
    assert len(actual) == 51
    for k, direction in enumerate(directions[:3]):
        loadings = direction * np.sign(max(direction, key=abs))
        component = actual.loc[k + 1]
        assert_close(component.loading, loadings, absolute=1e-9)
        assert_close(component.eigenvalue, singular_values[k] ** 2 / (len(flags) - 1))
        assert_close(
            component.variance_share,
            singular_values[k] ** 2 / (singular_values**2).sum(),
        )
        assert_close(scores[f"component_{k + 1}"], centred @ loadings, absolute=1e-8)


def test_per_patient_residuals(spark, release):
    actual = to_indexed_pandas(
        regression.model_residual_rows(spark, release), "model", "patid"
    )
    patients = textbook.patients(release).dropna(subset=[AGE])
    y = patients.mort_1yr
    p = textbook.fit_logistic_probabilities(patients, [AGE])
    deviance_residuals = np.sign(y - p) * np.sqrt(
        -2 * np.log(np.where(y == 1, p, 1 - p))
    )
    assert_close(
        actual.loc["logistic"].T,
        [y, p, y - p, (y - p) / (p * (1 - p)), deviance_residuals],
        1e-6,
    )
    riluzole_users = patients[patients.riluzole_dur > 0]
    predicted_days = np.polyval(
        np.polyfit(riluzole_users[AGE], riluzole_users.riluzole_dur, 1),
        riluzole_users[AGE],
    )
    assert_close(
        actual.loc["linear_users"].T,
        [
            riluzole_users.riluzole_dur,
            predicted_days,
            *[riluzole_users.riluzole_dur - predicted_days] * 3,
        ],
        1e-6,
    )


def test_loess_curves_match_weighted_least_squares_on_all_rows(spark, release):
    actual = to_indexed_pandas(
        regression.age_trend_curves(spark, release), "curve", "point"
    )
    patients = textbook.patients(release).dropna(subset=[AGE])
    riluzole_users = patients[patients.riluzole_dur > 0]
    assert len(actual) == 240
    for curve, cohort, outcome in [
        ("duration_users", riluzole_users, "riluzole_dur"),
        ("mortality", patients, "mort_1yr"),
    ]:
        x, y, n = cohort[AGE].to_numpy(), cohort[outcome].to_numpy(), len(cohort)

        def compute_smoother_weights(x0: float) -> np.ndarray:
            sqrt_weights = np.sqrt(
                (1 - (abs(x - x0) / np.sort(abs(x - x0))[3 * n // 4 - 1]) ** 3).clip(0)
                ** 3
            )
            return (
                np.linalg.pinv(sqrt_weights[:, None] * np.vander(x - x0, 3))[-1]
                * sqrt_weights
            )

        grid = np.linspace(x.min(), x.max(), 80)
        grid_weights = np.array(list(map(compute_smoother_weights, grid)))
        residual_matrix = np.eye(n) - list(map(compute_smoother_weights, x))
        std_errors = (
            np.linalg.norm(residual_matrix @ y)
            / np.linalg.norm(residual_matrix)
            * np.linalg.norm(grid_weights, axis=1)
        )
        assert_close(
            actual.loc[curve].T,
            [[n] * 80, grid, grid_weights @ y, std_errors],
            1e-6,
            1e-9,
        )


def test_local_regression_returns_null_with_only_two_distinct_x_values(spark):
    df = spark.range(40).selectExpr("'a' AS curve", "60 + id % 2 AS x", "id AS y")
    assert collect_sorted_rows(local_regression(df, ["curve"], points=2)) == [
        ("a", i, 40, 60 + i, None, None) for i in (0, 1)
    ]


def test_fit_reports_non_convergence_at_iteration_limit(spark, monkeypatch):
    with logistic_data(
        spark.range(50).selectExpr("id AS x", "int(id % 9 < id / 6) AS y"), "y", ["x"]
    ) as data:
        converged_fit = data.fit({"model": ModelSpec(["x"])})["model"]
        monkeypatch.setattr(newton, "_MAX_PASSES", 1)
        with pytest.warns(newton.ConvergenceWarning, match="model of intercept, x"):
            unconverged_fits = data.fit({"model": ModelSpec(["x"])})
        with pytest.warns(newton.ConvergenceWarning, match="profile interval"):
            data.profile_intervals(converged_fit)
    assert (
        collect_sorted_rows(
            coefficient_table(spark, unconverged_fits), "estimate", "n", "converged"
        )
        == [(None, 50, False)] * 2
    )
