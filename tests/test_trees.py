"""Tests for exact-split decision trees, pruning, and random forests trained on bootstrap samples."""

import tracemalloc
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from cohortmill.models import forests, trees
from cohortmill.models.forests import BaggingParams, Forest
from cohortmill.models.trees import StoppingCriteria, Tree
from cohortmill.plans.analysis.prediction import tree_pruning_table
from cohortmill.plans.analysis.variables import RISK_FACTORS, load_modelling_cohort
from cohortmill.plans.statements import load_statement
from cohortmill.plans.studies.als_analysis import saved_forest_scoring
from cohortmill.runtime import materialize
from tests import textbook
from tests.support import (
    assert_close,
    to_indexed_pandas,
    read_output,
    collect_sorted_rows,
    run_sql,
    sample_release_path,
)


def fit_reference_tree(
    pdf: pd.DataFrame, max_depth: int, node_id: int = 1
) -> dict[int, tuple]:
    """Fit a tree by exhaustive split search in exact arithmetic, with at least 20 rows per split and 7 per leaf."""
    labels = pdf.mort_1yr.to_numpy()
    best_split = (0, None, None)
    for feature_index, feature in enumerate(
        RISK_FACTORS if len(pdf) >= 20 and node_id < 2 ** max_depth else []
    ):
        values = pdf[feature].to_numpy()
        for threshold in np.unique(values):
            child_labels = labels[values <= threshold], labels[values > threshold]
            if min(map(len, child_labels)) >= 7:
                left, right, parent = (
                    Fraction(int(y.sum()) ** 2, len(y)) for y in (*child_labels, labels)
                )
                best_split = max(
                    best_split,
                    (left + right - parent, feature_index, threshold),
                    key=lambda split: split[0],
                )
    nodes = {node_id: (node_id, len(pdf), int(labels.sum()), *best_split[1:])}
    if best_split[0]:
        left = pdf[RISK_FACTORS[best_split[1]]] <= best_split[2]
        nodes |= fit_reference_tree(
            pdf[left], max_depth, 2 * node_id
        ) | fit_reference_tree(pdf[~left], max_depth, 2 * node_id + 1)
    return nodes


def min_errors_by_split_count(
    nodes: dict[int, tuple], node_id: int = 1
) -> dict[int, int]:
    """Map each split count to the fewest misclassifications of any pruned subtree of that size."""
    _, n, events, feature_index, _ = nodes[node_id]
    min_errors = {0: min(events, n - events)}
    if feature_index is not None:
        left = min_errors_by_split_count(nodes, 2 * node_id)
        right = min_errors_by_split_count(nodes, 2 * node_id + 1)
        for n_splits, errors in (
            (a + b + 1, left[a] + right[b]) for a in left for b in right
        ):
            min_errors[n_splits] = min(errors, min_errors.get(n_splits, errors))
    return min_errors


def predict_forest_risks(spark, pdf: pd.DataFrame, **bagging_options) -> pd.Series:
    df = spark.createDataFrame(pdf.reset_index(names="patid"))
    forest = Forest.of(
        materialize(
            BaggingParams(**bagging_options).grow(df, "mort_1yr", RISK_FACTORS)
        ),
        RISK_FACTORS,
    )
    return to_indexed_pandas(
        df.select("patid", forest.probability().alias("risk")), "patid"
    ).risk


@pytest.mark.parametrize("rows_per_task", [10**6, 120])
def test_distributed_and_single_task_training_match_reference_tree(
    spark, release, monkeypatch, rows_per_task
):
    monkeypatch.setattr(trees, "_ROWS_PER_TASK", rows_per_task)
    tree = Tree.grow(
        load_modelling_cohort(spark, release),
        "mort_1yr",
        RISK_FACTORS,
        StoppingCriteria(4, 20, 7),
    )
    assert tree.nodes == fit_reference_tree(
        textbook.patients(release).dropna(subset=RISK_FACTORS), 4
    )


def test_root_split_isolates_rare_extreme_values(spark):
    df = spark.range(60_000).selectExpr(
        "id / 1000 AS bmi", "int(id >= 59980 OR id % 50 = 0) AS died"
    )
    assert Tree.grow(df, "died", ["bmi"], StoppingCriteria(1)).nodes[3][:3] == (
        3,
        20,
        20,
    )


def test_pruning_table_lists_optimal_subtree_per_complexity_parameter(
    spark, release, tmp_path
):
    errors = min_errors_by_split_count(
        fit_reference_tree(textbook.patients(release).dropna(subset=RISK_FACTORS), 30)
    )

    def find_best_size(complexity: Fraction) -> int:
        return min(
            errors,
            key=lambda n_splits: (
                errors[n_splits] + complexity * errors[0] * n_splits,
                n_splits,
            ),
        )

    candidate_cps = {
        Fraction(errors[a] - errors[b], (b - a) * errors[0])
        for b in errors
        for a in range(b)
    }
    min_cp_by_size = {
        find_best_size(cp): cp
        for cp in sorted(
            {max(cp, Fraction(1, 1000)) for cp in [0, *candidate_cps]}, reverse=True
        )
    }
    selected_size = find_best_size(Fraction(1, 100))
    assert len(min_cp_by_size) > 2 and collect_sorted_rows(
        tree_pruning_table(spark, release, tmp_path)
    ) == sorted(
        (size, float(cp), errors[size], errors[size] / errors[0], size == selected_size)
        for size, cp in min_cp_by_size.items()
    )
    assert read_output(tmp_path, "pruned_tree_rules").variable.count() == selected_size


@pytest.mark.parametrize("rates", [[0.5], [0.8, 0.2]])
def test_forest_predicts_event_rate_per_covariate_pattern(spark, rates):
    pattern_ids = np.arange(6000) % len(rates)
    died = np.random.default_rng(1).random(6000) < np.take(rates, pattern_ids)
    pdf = pd.DataFrame(
        {
            **dict.fromkeys(RISK_FACTORS, 1.0),
            "bmi": 20.0 + pattern_ids,
            "mort_1yr": died * 1,
        }
    )
    assert_close(
        predict_forest_risks(spark, pdf),
        pdf.groupby("bmi").mort_1yr.transform("mean"),
        absolute=0.005,
    )


@pytest.mark.parametrize("rows_per_tree", [10**6, 1000])
def test_forest_predicts_event_rate_for_frequent_covariate_pattern(
    spark, rows_per_tree
):
    pdf = (
        textbook.patients(sample_release_path("sf0.01"))[[*RISK_FACTORS, "mort_1yr"]]
        .dropna()
        .reset_index(drop=True)
    )
    pdf.loc[::3, RISK_FACTORS], pdf.loc[::3, "mort_1yr"], pdf.loc[::30, "mort_1yr"] = (
        [0, 0, 60, 25.05],
        1,
        0,
    )
    assert_close(
        predict_forest_risks(spark, pdf, trees=50, rows_per_tree=rows_per_tree)[::3],
        0.9,
        absolute=0.05,
    )


def test_bootstrap_samples_are_independent_across_trees():
    counts = np.array(
        [
            forests._bootstrap_counts(np.arange(50_000), tree_id, 1.0)
            for tree_id in range(4)
        ]
    )
    assert_close(
        [counts.mean(axis=1), (counts == 0).mean(axis=1) * np.e], 1, absolute=0.02
    )
    assert_close(np.cov(counts), np.eye(4), absolute=0.03)


def test_tree_training_peak_memory_is_below_twice_feature_matrix_size():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 500, (4, 200_000)).astype(float)
    counts = np.ones(200_000, np.int32)
    events = (rng.random(200_000) < features[0] / 500).astype(np.int32)
    tracemalloc.start()
    try:
        nodes = list(
            trees.grow_tree_locally(features, counts, events, StoppingCriteria())
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        nodes[0][:4] == (1, 200_000, events.sum(), 0)
        and peak_bytes < 2 * features.nbytes
    )


@pytest.mark.parametrize("rate", [1.0, 0.25])
def test_duplicate_feature_vectors_are_aggregated_without_changing_trees(spark, rate):
    df = spark.range(8000).selectExpr(
        "id AS patid", "id % 7 AS a", "id % 11 AS b", "int(id % 13 < id % 7) AS died"
    )
    bagging = BaggingParams(trees=3, rows_per_tree=int(8000 * rate))
    patients_df = bagging._patients(df, "died", ["a", "b"], "patid")
    assert (
        sum(len(batch.n) for batch in bagging._samples(patients_df, 2, rate).collect())
        == 3 * 7 * 11
    )

    table, expected = patients_df.toArrow(), []
    for tree_id in range(3):
        counts = forests._bootstrap_counts(table["lot"].to_numpy(), tree_id, rate)
        features = trees.vectors_to_matrix(table["x"])[counts > 0].T
        events = (counts * table["y"].to_numpy())[counts > 0]
        nodes = trees.grow_tree_locally(
            features,
            counts[counts > 0],
            events,
            StoppingCriteria(),
            draw=(np.random.default_rng([1, tree_id]), 1),
        )
        expected += [
            (tree_id, *node._replace(variable={0: "a", 1: "b"}.get(node.variable)))
            for node in nodes
        ]
    assert sorted(bagging.grow(df, "died", ["a", "b"]).collect()) == sorted(expected)


def test_empty_training_set_yields_no_rules_and_null_predictions(spark, messy_release):
    df = load_modelling_cohort(spark, messy_release)
    assert (
        Tree.grow(df.limit(0), "mort_1yr", RISK_FACTORS, StoppingCriteria())
        .rules(spark)
        .isEmpty()
    )
    forest = Forest.of(
        BaggingParams().grow(df.limit(0), "mort_1yr", RISK_FACTORS), RISK_FACTORS
    )
    assert df.where(forest.probability().isNotNull()).isEmpty()


def test_saved_forest_scores_new_patients_without_retraining(
    spark, messy_release, tmp_path, monkeypatch
):
    predictions = to_indexed_pandas(
        saved_forest_scoring(spark, messy_release, tmp_path / "first", trees=20),
        "cohort",
        "patid",
    )
    cohort = (
        run_sql(messy_release, load_statement("als_augmented_study"))
        .to_pandas()
        .set_index("patid")
        .sort_index()
    )
    assert list(predictions.loc["warehouse"].mort_1yr.items()) == list(
        cohort.mort_1yr.items()
    )
    assert list(predictions.loc["warehouse"].probability.isna()) == list(
        cohort[RISK_FACTORS].isna().any(axis=1)
    )
    assert_close(
        predictions.loc["training"].probability.mean(),
        predictions.loc["training"].mort_1yr.mean(),
        absolute=0.03,
    )
    auc_by_cohort = (
        read_output(tmp_path / "first", "saved_forest_auc").set_index("cohort").auc
    )
    for cohort_name, scored in predictions.dropna().groupby("cohort"):
        assert_close(
            auc_by_cohort[cohort_name],
            textbook.auc(scored.mort_1yr, scored.probability)[0],
        )

    monkeypatch.delattr(BaggingParams, "grow")
    cohort[RISK_FACTORS].to_parquet(tmp_path / "newcomers.parquet")
    rescored_df = saved_forest_scoring(
        spark,
        tmp_path,
        forest=tmp_path / "first" / "mortality_forest",
        table="newcomers",
    )
    assert_close(
        to_indexed_pandas(rescored_df, "patid").probability,
        predictions.loc["warehouse"].probability,
        0,
        0,
    )
