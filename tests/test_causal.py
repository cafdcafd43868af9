"""Tests for propensity scores, weighting, matching and treatment effect estimates."""

import random

import numpy as np
import pandas as pd
import pytest

from cohortmill.operators.propensity import full_matching
from cohortmill.plans.analysis import causal
from tests import textbook
from tests.support import assert_close, to_indexed_pandas, read_output
from tests.textbook import AGE

CONFOUNDERS = ["sex_f", "cci_tot", "rgs_weak", "speech_abn", "nutr_supp"]


def load_weighted_patients(release: str) -> pd.DataFrame:
    patients = textbook.patients(release).query("time > 0")
    propensity = textbook.fit_logistic_probabilities(
        patients, CONFOUNDERS, "riluzole_ind"
    )
    return patients.assign(
        p=propensity,
        inverse=1 / propensity.where(patients.riluzole_ind == 1, 1 - propensity),
    )


def assert_is_full_matching(matched: pd.DataFrame) -> None:
    """Assert the full matching invariants on a table with riluzole_ind, propensity, subclass and weight columns."""
    ordered = matched.sort_values("propensity")
    assert ordered.subclass.iloc[0] == 1 and set(ordered.subclass.diff().dropna()) <= {
        0,
        1,
    }
    assert (matched.groupby("propensity").subclass.nunique() == 1).all()
    odds = matched.riluzole_ind.mean() / (1 - matched.riluzole_ind.mean())
    for _, members in matched.groupby("subclass"):
        arm = members.riluzole_ind
        assert arm.nunique() == 2
        for cutoff in members.propensity.unique():
            assert (
                min(
                    arm[members.propensity < cutoff].nunique(),
                    arm[members.propensity >= cutoff].nunique(),
                )
                < 2
            )
        assert_close(
            members.weight, np.where(arm == 1, 1, arm.mean() / (1 - arm.mean()) / odds)
        )


def test_propensity_weights(spark, release):
    actual = to_indexed_pandas(causal.propensity_weights(spark, release), "patid")
    expected = load_weighted_patients(release)
    assert list(actual.index) == list(expected.index)
    assert_close(
        actual,
        expected[["riluzole_ind", "sex_f", "rgs_weak", "speech_abn", "p", "inverse"]],
    )


def test_full_matching_on_analytic_set(spark, release):
    actual = to_indexed_pandas(causal.propensity_full_matching(spark, release), "patid")
    assert_close(
        actual[["riluzole_ind", "propensity"]],
        load_weighted_patients(release)[["riluzole_ind", "p"]],
    )
    assert_is_full_matching(actual)


# Each letter is one propensity score, with treated patients only (T), controls only (C), or both (B).
@pytest.mark.parametrize(
    "scores", ["B", "TCT", "TCCT", "TTBCC", "TCTCTCTCTCTCTCTCT", "random"]
)
def test_full_matching_handles_any_arm_sequence(spark, either_plan, scores):
    scores = random.Random(1).choices("TTCCCB", k=400) if scores == "random" else scores
    arms = {"T": [1], "C": [0, 0], "B": [0, 1, 1]}
    rows = [(arm, i / 500) for i, letter in enumerate(scores) for arm in arms[letter]]
    patients_df = spark.createDataFrame(rows, "riluzole_ind int, propensity double")
    matched = to_indexed_pandas(
        full_matching(patients_df, "riluzole_ind", "propensity")
    )
    assert len(matched) == len(rows)
    assert_is_full_matching(matched)


def test_covariate_balance(spark, release):
    actual = to_indexed_pandas(causal.covariate_balance(spark, release), "variable")
    patients = load_weighted_patients(release).join(
        to_indexed_pandas(
            causal.propensity_full_matching(spark, release), "patid"
        ).weight
    )
    treated, controls = (
        patients[patients.riluzole_ind == arm].assign(one=1) for arm in (1, 0)
    )
    assert list(actual.index) == sorted(CONFOUNDERS)
    for name in CONFOUNDERS:
        mean_diffs = [
            np.average(treated[name], weights=treated[weight])
            - np.average(controls[name], weights=controls[weight])
            for weight in ("one", "inverse", "weight")
        ]
        standardized_diffs = mean_diffs / np.sqrt(
            (treated[name].var() + controls[name].var()) / 2
        )
        assert_close(
            actual.loc[name],
            [*standardized_diffs, *(abs(standardized_diffs) > 0.2)],
            absolute=1e-8,
        )


def test_matched_effect_clusters_standard_errors_by_subclass(spark, release, tmp_path):
    actual = to_indexed_pandas(
        causal.matched_cox_effect(spark, release, tmp_path), "term"
    )
    matching = to_indexed_pandas(
        causal.propensity_full_matching(spark, release), "patid"
    )[["subclass", "weight"]]
    patients = load_weighted_patients(release).join(matching).dropna(subset=[AGE])
    fit = textbook.fit_cox(patients, [AGE, "riluzole_ind"], "weight", "subclass")
    assert_close(
        actual.T,
        [
            [len(patients)] * 2,
            [patients.status.sum()] * 2,
            fit.beta,
            np.exp(fit.beta),
            fit.errors,
        ],
        1e-6,
    )

    baseline = (
        read_output(tmp_path, "matched_baseline_table")
        .set_index(["stratum", "variable", "level"])
        .loc["0"]
    )
    controls = load_weighted_patients(release).join(matching).query("riluzole_ind == 0")
    mean = np.average(controls.cci_tot, weights=controls.weight)
    variance = (
        np.average((controls.cci_tot - mean) ** 2, weights=controls.weight)
        * len(controls)
        / (len(controls) - 1)
    )
    assert_close(
        baseline.loc["cci_tot", ""][["n", "mean", "sd"]],
        [len(controls), mean, np.sqrt(variance)],
    )
    assert_close(
        baseline.pct["rgs_weak", "1"],
        100 * np.average(controls.rgs_weak, weights=controls.weight),
    )


def test_crude_adjusted_and_weighted_effects(spark, release, tmp_path):
    actual = to_indexed_pandas(
        causal.causal_effect_study(spark, release, tmp_path), "method"
    )
    covariates_by_method = {
        "crude": [],
        "adjusted": [AGE, "bmi", *CONFOUNDERS[1:]],
        "weighted": [AGE],
    }
    for method, covariates in covariates_by_method.items():
        patients = load_weighted_patients(release).dropna(subset=covariates)
        fit = textbook.fit_cox(
            patients,
            ["riluzole_ind", *covariates],
            "inverse" if method == "weighted" else None,
        )
        assert_close(
            actual.loc[method],
            [len(patients), np.exp(fit.beta[0]), fit.errors[0]],
            1e-6,
        )
    assert read_output(tmp_path, "causal_coefficients").hr_low.notna().sum() == 10
    assert "rgs_weak" in read_output(tmp_path, "causal_analysis_set")
    assert "speech_abn" in set(read_output(tmp_path, "causal_baseline_table").variable)
