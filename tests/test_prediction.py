"""Tests for risk models, decision trees, random forests and their evaluation metrics."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from cohortmill.models.forests import BaggingParams, Forest
from cohortmill.operators.evaluation import (
    compute_auc,
    compute_roc_curve,
    flag_optimal_cutoffs,
)
from cohortmill.plans.analysis import prediction
from cohortmill.plans.analysis.variables import load_modelling_cohort
from cohortmill.plans.statements import load_statement
from cohortmill.plans.studies.als_analysis import als_cohort_risk_scoring
from tests import textbook
from tests.support import (
    assert_close,
    to_indexed_pandas,
    read_output,
    collect_sorted_rows,
    run_sql,
    sample_release_path,
)
from tests.textbook import AGE, Z_95, build_design_matrix

PREDICTORS = ["riluzole_dur", "riluzole_ind", AGE, "bmi"]


def load_complete_cases(release: str) -> pd.DataFrame:
    return textbook.patients(release).dropna(subset=[AGE, "bmi"])


def test_confusion_matrices(spark, release):
    actual = to_indexed_pandas(
        prediction.confusion_at_cutoffs(spark, release), "cutoff_pct"
    )
    patients = textbook.patients(release).dropna(subset=[AGE])
    risks = textbook.fit_logistic_probabilities(patients, [AGE])
    died = patients.mort_1yr == 1
    assert list(actual.index) == [20, 30]
    for cutoff_pct, metrics in actual.iterrows():
        predicted = risks >= cutoff_pct / 100
        counts = [
            (predicted & died).sum(),
            (predicted & ~died).sum(),
            (~predicted & died).sum(),
            (~predicted & ~died).sum(),
        ]
        assert_close(
            metrics,
            [
                *counts,
                predicted[died].mean(),
                1 - predicted[~died].mean(),
                died[predicted].mean(),
            ],
        )


def test_roc_curve(spark, release):
    actual = to_indexed_pandas(
        prediction.roc_curve_best_cutoffs(spark, release), "point"
    )
    patients = load_complete_cases(release)
    risks = textbook.fit_logistic_probabilities(patients, PREDICTORS)
    cutoffs = np.unique(risks)[::-1]
    sensitivity = np.array(
        [(risks[patients.mort_1yr == 1] >= cutoff).mean() for cutoff in cutoffs]
    )
    specificity = np.array(
        [(risks[patients.mort_1yr == 0] < cutoff).mean() for cutoff in cutoffs]
    )
    distances = (
        abs(sensitivity - specificity),
        (1 - sensitivity) ** 2 + (1 - specificity) ** 2,
    )
    assert list(actual.index) == list(range(1, len(cutoffs) + 1))
    assert_close(
        actual.T,
        [cutoffs, sensitivity, specificity, *(d < d.min() + 1e-14 for d in distances)],
        1e-6,
    )


def test_tied_optimal_cutoffs_are_all_flagged(spark, either_plan):
    labels = [1, 0, 1, 0, 1, 0]
    scored_df = spark.createDataFrame(
        [(y, 1 - i / 10) for i, y in enumerate(labels)] + [(1, None)], "y int, p double"
    )
    tied_scores_df = scored_df.withColumn(
        "p", when(col("p") == 0.7, 0.8).otherwise(col("p"))
    )
    actual = to_indexed_pandas(
        flag_optimal_cutoffs(compute_roc_curve(tied_scores_df, "y", "p")), "point"
    )
    assert_close(
        [3 * actual.sensitivity, 3 * actual.specificity],
        [[1, 1, 2, 3, 3], [3, 2, 1, 1, 0]],
    )
    assert list(actual.best_balance) == [0, 1, 1, 0, 0]
    assert list(actual.best_corner) == [1, 0, 0, 1, 0]


def test_auc_is_null_for_single_class(spark):
    scored_df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, p double")
    assert collect_sorted_rows(compute_auc(compute_roc_curve(scored_df, "y", "p"))) == [
        (2, 2, None, None, None, None)
    ]


def test_auc_with_delong_intervals(spark, release, tmp_path):
    actual = to_indexed_pandas(
        prediction.auc_model_comparison(spark, release, tmp_path), "model"
    )
    patients = load_complete_cases(release)
    for model, columns in {
        "age": [AGE],
        "age_sex_drug": [AGE, "sex_f", "riluzole_ind"],
        "filtered": PREDICTORS,
    }.items():
        auc, std_error = textbook.auc(
            patients.mort_1yr, textbook.fit_logistic_probabilities(patients, columns)
        )
        assert_close(
            actual.loc[model],
            [
                len(patients),
                auc,
                std_error,
                auc - Z_95 * std_error,
                auc + Z_95 * std_error,
            ],
        )
    assert set(read_output(tmp_path, "candidate_roc_curves").model) == set(actual.index)


def test_cross_validated_predictions_are_out_of_fold(spark, release):
    actual = to_indexed_pandas(
        prediction.cross_validated_predictions(spark, release), "patid"
    )
    patients = load_complete_cases(release)
    assert list(actual.index) == list(patients.index)
    assert_close(
        actual.fold.value_counts(normalize=True).loc[[1, 2, 3, 4, 5]],
        0.2,
        absolute=0.07,
    )
    for fold, held_out in actual.groupby("fold"):
        train = patients[actual.fold != fold]
        beta = textbook.logistic(
            build_design_matrix(train, PREDICTORS), train.mort_1yr
        ).beta
        assert_close(
            held_out.probability,
            textbook.expit(
                build_design_matrix(patients.loc[held_out.index], PREDICTORS) @ beta
            ),
            1e-6,
        )
        assert_close(
            held_out.fold_auc, textbook.auc(held_out.mort_1yr, held_out.probability)[0]
        )


def gini_gain(labels: pd.Series, left_mask: pd.Series) -> float:
    return len(labels) * labels.var(ddof=0) - sum(
        mask.sum() * labels[mask].var(ddof=0) for mask in (left_mask, ~left_mask)
    )


def test_tree_node_statistics_match_rows_selected_by_rules(spark, release):
    nodes = to_indexed_pandas(prediction.decision_tree_rules(spark, release), "node")
    patients = load_complete_cases(release)
    patients_by_node = {1: patients}
    for node_id, node in nodes.iterrows():
        node_patients = patients_by_node.pop(node_id)
        assert (node.n, node.events, node.depth) == (
            len(node_patients),
            node_patients.mort_1yr.sum(),
            int(np.log2(node_id)),
        )
        assert (
            node.n >= 5
            and node.depth <= 3
            and node.risk == pytest.approx(node_patients.mort_1yr.mean())
        )
        if node.variable is not None:
            left_mask = node_patients[node.variable] <= node.threshold
            assert gini_gain(node_patients.mort_1yr, left_mask) > 0
            patients_by_node |= {
                2 * node_id: node_patients[left_mask],
                2 * node_id + 1: node_patients[~left_mask],
            }
    assert not patients_by_node and nodes.depth.max() == 3

    splits = (
        patients[name] <= value
        for name in PREDICTORS
        for value in patients[name].unique()
    )
    best_gain = max(
        gini_gain(patients.mort_1yr, left_mask)
        for left_mask in splits
        if 5 <= left_mask.sum() <= len(patients) - 5
    )
    assert (
        gini_gain(patients.mort_1yr, patients[nodes.variable[1]] <= nodes.threshold[1])
        >= 0.9 * best_gain
    )


def test_forest_generalises_to_holdout_and_reproduces_scores_after_reload(
    spark, tmp_path
):
    release = sample_release_path("sf0.01")
    actual = to_indexed_pandas(
        prediction.random_forest_risk_scores(spark, release, tmp_path), "patid"
    )
    patients = load_complete_cases(release)
    held_out = actual[actual.split == "test"]
    assert (
        list(actual.index) == list(patients.index)
        and actual.probability.between(0, 1).all()
    )
    assert_close(len(held_out) / len(actual), 0.3, absolute=0.02)
    baseline_auc, _ = textbook.auc(
        patients.mort_1yr, textbook.fit_logistic_probabilities(patients, PREDICTORS)
    )
    assert (
        textbook.auc(held_out.mort_1yr, held_out.probability)[0] > baseline_auc - 0.02
    )

    forest = Forest.of(
        spark.read.parquet(str(tmp_path / "mortality_forest")), PREDICTORS
    )
    assert len(forest.roots) == 200
    rescored = to_indexed_pandas(
        load_modelling_cohort(spark, release).withColumn("risk", forest.probability()),
        "patid",
    )
    assert_close(rescored.risk, actual.probability)


def test_forest_is_independent_of_input_partitioning(spark):
    cohort_df = load_modelling_cohort(spark, sample_release_path("sf0.01"))
    forests = [
        Forest.of(BaggingParams(5).grow(df, "mort_1yr", PREDICTORS), PREDICTORS)
        for df in (cohort_df, cohort_df.repartition(5))
    ]
    scored_df = cohort_df.withColumns(
        {name: forest.probability() for name, forest in zip("ab", forests)}
    )
    assert scored_df.where("a != b").isEmpty()


def test_holdout_comparison(spark, tmp_path):
    release = sample_release_path("sf0.01")
    patients = load_complete_cases(release)
    actual = to_indexed_pandas(
        prediction.holdout_model_comparison(spark, release, tmp_path), "model", "split"
    )
    scores = (
        read_output(tmp_path, "holdout_predictions").set_index("patid").sort_index()
    )
    assert len(actual) == 10 and list(scores.index) == list(patients.index)
    baseline_auc, _ = textbook.auc(
        patients.mort_1yr, textbook.fit_logistic_probabilities(patients, PREDICTORS[:3])
    )
    for (model, split), metrics in actual.iterrows():
        split_scores = scores[scores.split == split]
        assert_close(
            metrics,
            [
                len(split_scores),
                split_scores.mort_1yr.sum(),
                textbook.auc(split_scores.mort_1yr, split_scores[model])[0],
            ],
        )
        assert metrics.auc > baseline_auc - 0.05

    train = patients[scores.split == "train"]
    beta = textbook.logistic(
        build_design_matrix(train, PREDICTORS[:3]), train.mort_1yr
    ).beta
    assert_close(
        scores.logistic,
        textbook.expit(build_design_matrix(patients, PREDICTORS[:3]) @ beta),
        1e-6,
    )
    curves = read_output(tmp_path, "holdout_roc_curves")
    assert curves.model.nunique() == 5 and set(curves.split) == {"test"}


def test_feature_importance_identifies_informative_predictor(spark):
    signal, noise = np.random.default_rng(3).random((2, 1500))
    pdf = pd.DataFrame(
        {
            "patid": range(1500),
            "signal": signal,
            "noise": noise,
            "flat": 1.0,
            "y": (signal > 0.5) * 1,
        }
    )
    actual = to_indexed_pandas(
        BaggingParams(20).importance(
            spark.createDataFrame(pdf), "y", ["flat", "noise", "signal"]
        ),
        "variable",
    )
    assert list(actual.gini_rank) == [3, 2, 1]
    assert tuple(actual.loc["flat", ["gini_share", "accuracy_decrease"]]) == (0, 0)
    assert_close(actual.accuracy_decrease, [0, 0, 0.5], absolute=0.05)


def test_feature_importance_is_deterministic(spark, messy_release):
    first_run, second_run = (
        to_indexed_pandas(
            prediction.forest_feature_importance(spark, messy_release), "variable"
        )
        for _ in range(2)
    )
    assert list(first_run.index) == sorted(PREDICTORS) and first_run.equals(second_run)
    assert_close(first_run.gini_share.sum(), 1)


def test_warehouse_cohort_is_scored_by_model_trained_on_other_sites(
    spark, release, tmp_path
):
    actual = to_indexed_pandas(
        als_cohort_risk_scoring(spark, release, tmp_path), "patid"
    )
    train = textbook.patients(release).dropna(subset=[AGE])
    beta = textbook.logistic(
        build_design_matrix(train, PREDICTORS[:3]), train.mort_1yr
    ).beta
    cohort = (
        run_sql(release, load_statement("als_mortality_study"))
        .to_pandas()
        .set_index("patid")
        .sort_index()
    )
    risks = pd.Series(
        textbook.expit(build_design_matrix(cohort, PREDICTORS[:3]) @ beta), cohort.index
    )
    assert_close(
        actual.T, [cohort.mort_1yr, risks, (risks >= 0.2).where(risks.notna())], 1e-6
    )
    scored = actual.dropna()
    assert_close(
        read_output(tmp_path, "als_cohort_auc").auc,
        textbook.auc(scored.mort_1yr, scored.probability)[0],
    )
