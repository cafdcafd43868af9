"""Train and evaluate one-year mortality prediction models."""

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from cohortmill.models.forests import ROWS_PER_TREE, BaggingParams, Forest
from cohortmill.models.logistic import (
    logistic,
    logistic_by_subset,
    fit_logistic_models,
    probability,
)
from cohortmill.models.terms import Fit
from cohortmill.models.trees import StoppingCriteria, Tree
from cohortmill.operators.evaluation import (
    compute_auc,
    compute_confusion_matrices,
    compute_roc_curve,
    flag_optimal_cutoffs,
)
from cohortmill.operators.joins import join_group_summary
from cohortmill.operators.reshape import unpivot
from cohortmill.operators.sampling import fold_number, holdout_split
from cohortmill.plans.analysis.variables import (
    AGE,
    DIED_IN_A_YEAR,
    DURATION,
    RISK_FACTORS,
    TREATED,
    load_modelling_cohort,
    load_patients,
)
from cohortmill.runtime import run_concurrently, materialize, create_small_dataframe
from cohortmill.sources.workspace import Workspace

__all__ = [
    "confusion_at_cutoffs",
    "roc_curve_best_cutoffs",
    "auc_model_comparison",
    "cross_validated_predictions",
    "holdout_model_comparison",
    "decision_tree_rules",
    "tree_pruning_table",
    "random_forest_risk_scores",
    "forest_feature_importance",
]

TRAIN_SHARE = 0.7


def confusion_at_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Compute confusion matrices for an age-only mortality model at cutoffs of 20% and 30%."""
    patients = load_patients(spark, source)
    scored = patients.withColumn(
        "risk",
        probability(logistic(patients, DIED_IN_A_YEAR, [AGE]).linear_predictor()),
    )
    matrices = compute_confusion_matrices(scored, DIED_IN_A_YEAR, "risk", [0.2, 0.3])
    return matrices.select(
        F.round(100 * col("cutoff")).cast("int").alias("cutoff_pct"),
        *matrices.columns[1:],
    )


def roc_curve_best_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mortality model's full ROC curve and flag the optimal cutoffs under two criteria."""
    cohort = load_modelling_cohort(spark, source)
    scored = cohort.withColumn(
        "risk",
        probability(logistic(cohort, DIED_IN_A_YEAR, RISK_FACTORS).linear_predictor()),
    )
    curve = flag_optimal_cutoffs(compute_roc_curve(scored, DIED_IN_A_YEAR, "risk"))
    return curve.select(
        "point", "cutoff", "sensitivity", "specificity", "best_balance", "best_corner"
    )


def auc_model_comparison(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the AUC and its confidence interval for three candidate mortality models, and save the ROC curves."""
    cohort = load_modelling_cohort(spark, source)
    models = {
        "age": [AGE],
        "age_sex_drug": [AGE, "sex_f", TREATED],
        "filtered": RISK_FACTORS,
    }
    curves = compute_model_roc_curves(
        cohort, fit_logistic_models(cohort, DIED_IN_A_YEAR, models)
    )
    return compute_auc(
        Workspace(spark, output).save("candidate_roc_curves", curves), ["model"]
    ).drop("events")


def compute_model_roc_curves(df: DataFrame, fits: Mapping[str, Fit]) -> DataFrame:
    """Compute the ROC curve of each logistic mortality model, keyed by the ``model`` column."""
    risks = {name: probability(fit.linear_predictor()) for name, fit in fits.items()}
    return compute_roc_curve(
        unpivot(df, risks, [DIED_IN_A_YEAR], "model"),
        DIED_IN_A_YEAR,
        "value",
        ["model"],
    )


def cross_validated_predictions(
    spark: SparkSession, source: str, folds: int = 5, seed: int = 1
) -> DataFrame:
    """Return each patient's out-of-fold logistic regression prediction, along with the AUC of their fold."""
    cohort = load_modelling_cohort(spark, source).withColumn(
        "fold", fold_number("patid", folds, seed)
    )
    train_filters = {fold: col("fold") != fold for fold in range(1, folds + 1)}
    fits = logistic_by_subset(cohort, DIED_IN_A_YEAR, RISK_FACTORS, train_filters)
    log_odds = coalesce(
        *[
            when(col("fold") == fold, fit.linear_predictor())
            for fold, fit in fits.items()
        ]
    )
    scored = cohort.select(
        "patid", DIED_IN_A_YEAR, "fold", probability(log_odds).alias("probability")
    )
    fold_aucs = compute_auc(
        compute_roc_curve(scored, DIED_IN_A_YEAR, "probability", ["fold"]), ["fold"]
    )
    return join_group_summary(
        scored, fold_aucs.select("fold", col("auc").alias("fold_auc")), ["fold"]
    )


def holdout_model_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_depth: int = 5,
    min_split: int = 10,
    predictors_per_split: int = 0,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 1,
) -> DataFrame:
    """Compare the train and test AUC of a logistic model, a decision tree and three random forests.

    Saves each patient's five predictions and the models' ROC curves on the test set.
    """
    workspace = Workspace(spark, output)
    cohort = _load_train_test_split(spark, source, seed)
    train = cohort.filter(col("split") == "train")
    criteria = StoppingCriteria(max_depth, min_split)
    sizes = (10, 50, 200)
    bagging = BaggingParams(
        max(sizes), criteria, predictors_per_split, rows_per_tree, seed
    )
    fit, tree, forest = run_concurrently(
        spark,
        partial(logistic, train, DIED_IN_A_YEAR, [DURATION, TREATED, AGE]),
        partial(Tree.grow, train, DIED_IN_A_YEAR, RISK_FACTORS, criteria),
        lambda: materialize(bagging.grow(train, DIED_IN_A_YEAR, RISK_FACTORS)),
    )
    # Each tree depends only on its index and the seed, so smaller forests can reuse the first trees of the largest.
    rules = {"tree": tree.rules(spark)} | {
        f"forest_{size}": forest.filter(col("tree") < size) for size in sizes
    }
    models = {"logistic": probability(fit.linear_predictor())}
    models |= {
        name: Forest.of(model_rules, RISK_FACTORS).probability()
        for name, model_rules in rules.items()
    }
    scored = cohort.withColumns(models)
    scored = workspace.save(
        "holdout_predictions", scored.select("patid", DIED_IN_A_YEAR, "split", *models)
    )
    risks = unpivot(scored, list(models), [DIED_IN_A_YEAR, "split"], "model")
    curves = compute_roc_curve(risks, DIED_IN_A_YEAR, "value", ["model", "split"])
    workspace.save("holdout_roc_curves", curves.filter(col("split") == "test"))
    return compute_auc(curves, ["model", "split"]).select(
        "model", "split", "n", "events", "auc"
    )


def decision_tree_rules(
    spark: SparkSession,
    source: str,
    max_depth: int = 3,
    min_split: int = 10,
    min_leaf: int = 5,
    complexity: float = 0.0,
) -> DataFrame:
    """Fit a shallow classification tree for one-year mortality and return each node's rule and risk.

    If ``complexity`` is positive, splits are pruned unless each removes more than that fraction of the root's errors.
    """
    criteria = StoppingCriteria(max_depth, min_split, min_leaf)
    return Tree.grow(
        load_modelling_cohort(spark, source),
        DIED_IN_A_YEAR,
        RISK_FACTORS,
        criteria,
        complexity,
    ).rules(spark)


def tree_pruning_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_depth: int = 30,
    min_split: int = 20,
    min_leaf: int = 7,
    complexity: float = 0.01,
    least_complexity: float = 0.001,
) -> DataFrame:
    """Return the size and errors of each subtree on a deep mortality tree's pruning path, for tuning ``complexity``.

    ``cp`` is the minimum complexity that yields each subtree. Saves the rules of the one selected by ``complexity``.
    """
    criteria = StoppingCriteria(max_depth, min_split, min_leaf)
    min_cp = min(least_complexity, complexity)
    selected_tree = Tree.grow(
        load_modelling_cohort(spark, source),
        DIED_IN_A_YEAR,
        RISK_FACTORS,
        criteria,
        min_cp,
    )
    records = []
    for cp, tree in selected_tree.pruning_path(Fraction(str(min_cp))):
        (errors, n_leaves), root_errors = tree.branches()[1], tree.nodes[1].errors
        rel_error = errors / root_errors if root_errors else None
        records.append(
            {
                "n_splits": n_leaves - 1,
                "cp": float(cp),
                "errors": errors,
                "rel_error": rel_error,
            }
        )
        selected_tree = tree if cp <= Fraction(str(complexity)) else selected_tree
    Workspace(spark, output).save("pruned_tree_rules", selected_tree.rules(spark))
    table = create_small_dataframe(
        spark, records, "n_splits int, cp double, errors bigint, rel_error double"
    )
    return table.withColumn(
        "chosen", (col("n_splits") == len(selected_tree.nodes) // 2).cast("int")
    )


def random_forest_risk_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trees: int = 200,
    max_depth: int = 5,
    min_split: int = 10,
    predictors_per_split: int = 0,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 1,
) -> DataFrame:
    """Score every patient's one-year mortality risk with a random forest trained on a random 70% split.

    Each tree is trained on its own bootstrap sample, capped at roughly ``rows_per_tree`` patients. The rules are saved
    as ``mortality_forest``, which ``saved_forest_scoring`` uses to score new patients.
    """
    cohort = _load_train_test_split(spark, source, seed)
    bagging = BaggingParams(
        trees,
        StoppingCriteria(max_depth, min_split),
        predictors_per_split,
        rows_per_tree,
        seed,
    )
    rules = bagging.grow(
        cohort.filter(col("split") == "train"), DIED_IN_A_YEAR, RISK_FACTORS
    )
    forest = Forest.of(
        Workspace(spark, output).save("mortality_forest", rules), RISK_FACTORS
    )
    return cohort.select(
        "patid", DIED_IN_A_YEAR, "split", forest.probability().alias("probability")
    )


def forest_feature_importance(
    spark: SparkSession,
    source: str,
    trees: int = 200,
    max_depth: int = 5,
    min_split: int = 10,
    predictors_per_split: int = 0,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 1,
) -> DataFrame:
    """Compute feature importance for a mortality random forest, as the decrease in impurity and in accuracy."""
    bagging = BaggingParams(
        trees,
        StoppingCriteria(max_depth, min_split),
        predictors_per_split,
        rows_per_tree,
        seed,
    )
    return bagging.importance(
        load_modelling_cohort(spark, source), DIED_IN_A_YEAR, RISK_FACTORS
    )


def _load_train_test_split(spark: SparkSession, source: str, seed: int) -> DataFrame:
    split = holdout_split("patid", TRAIN_SHARE, seed).alias("split")
    return load_modelling_cohort(spark, source).select(
        "patid", DIED_IN_A_YEAR, split, *RISK_FACTORS
    )
