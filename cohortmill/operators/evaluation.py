"""Evaluation of predicted probabilities against a 0/1 label: confusion matrices, exact ROC curves and AUC."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from cohortmill.functions.distributions import Z_95
from cohortmill.functions.values import clip_at_zero, flag, fill_null
from cohortmill.operators.joins import join_group_summary
from cohortmill.operators.ordered import running, sum_accumulator

# Distances within this factor of each other are treated as tied.
_DISTANCE_TIE_FACTOR = 1 + 1e-15


def compute_confusion_matrices(
    scored_df: DataFrame, label_col: str, score_col: str, cutoffs: Sequence[float]
) -> DataFrame:
    """Compute one confusion matrix row per cut-off in a single pass. Scores >= the cut-off are predicted positive."""
    actual = col(label_col) == 1

    def build_matrix(cutoff: float) -> Column:
        predicted = col(score_col) >= cutoff
        cells = {
            "tp": predicted & actual,
            "fp": predicted & ~actual,
            "fn": ~predicted & actual,
            "tn": ~predicted & ~actual,
        }
        counts = [count_if(cell).alias(name) for name, cell in cells.items()]
        return struct(lit(float(cutoff)).alias("cutoff"), *counts)

    matrices_df = scored_df.agg(
        array(*map(build_matrix, cutoffs)).alias("matrices")
    ).select(inline("matrices"))
    metrics = {
        "sensitivity": ("tp", "fn"),
        "specificity": ("tn", "fp"),
        "ppv": ("tp", "fp"),
    }
    return matrices_df.withColumns(
        {
            name: try_divide(correct, col(correct) + col(incorrect))
            for name, (correct, incorrect) in metrics.items()
        }
    )


def compute_roc_curve(
    scored_df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, numbered by descending ``cutoff``, with sensitivity and specificity.

    Each point also has its confusion matrix and the counts of ``positives`` and ``negatives`` with exactly that score.
    """
    counts_df = (
        scored_df.dropna(subset=[score_col])
        .groupBy(*by, (-col(score_col)).alias("falling"))
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
    cumulative_df = running(
        counts_df,
        by,
        ["falling"],
        before={
            "points": sum_accumulator(lit(1)),
            "hits": sum_accumulator("positives"),
            "alarms": sum_accumulator("negatives"),
        },
        overall={
            "cases": sum_accumulator("positives"),
            "controls": sum_accumulator("negatives"),
        },
    )
    tp = col("hits") + col("positives")
    fp = col("alarms") + col("negatives")
    fn = col("cases") - tp
    tn = col("controls") - fp
    return cumulative_df.select(
        *by,
        (col("points") + 1).alias("point"),
        (0 - col("falling")).alias("cutoff"),
        try_divide(tp, "cases").alias("sensitivity"),
        try_divide(tn, "controls").alias("specificity"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        "positives",
        "negatives",
    )


def compute_auc(roc_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``events`` and the exact ``auc`` with DeLong's confidence interval. Ties count as one half."""
    positives = col("positives")
    negatives = col("negatives")
    # A placement value is the proportion of the other class that a row is ranked correctly against.
    case_placement = col("specificity") + try_divide(
        negatives / 2, col("tn") + col("fp")
    )
    control_placement = col("sensitivity") - try_divide(
        positives / 2, col("tp") + col("fn")
    )
    auc = try_divide(F.sum(positives * case_placement), F.sum(positives))

    def variance_of_mean(count: Column, placement: Column) -> Column:
        biased_variance = clip_at_zero(
            try_divide(F.sum(count * placement * placement), F.sum(count)) - auc * auc
        )
        return try_divide(biased_variance, F.sum(count) - 1)

    std_error = sqrt(
        variance_of_mean(positives, case_placement)
        + variance_of_mean(negatives, control_placement)
    )
    auc_df = roc_df.groupBy(*by).agg(
        fill_null(F.sum(positives + negatives), 0).alias("n"),
        fill_null(F.sum(positives), 0).alias("events"),
        auc.alias("auc"),
        std_error.alias("std_error"),
    )
    margin = Z_95 * col("std_error")
    return auc_df.withColumns(
        {
            "ci_low": clip_at_zero(col("auc") - margin),
            "ci_high": 1 - clip_at_zero(1 - col("auc") - margin),
        }
    )


def flag_optimal_cutoffs(roc_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag the ROC points where sensitivity and specificity are closest, and those nearest the top-left corner."""
    tp, fp, fn, tn = (col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    # Scale both error rates by their common denominator to get whole numbers, which preserves exact ties.
    scaled_fnr = fn * (fp + tn)
    scaled_fpr = fp * (tp + fn)
    distances = {
        "best_balance": F.abs(scaled_fnr - scaled_fpr),
        "best_corner": scaled_fnr * scaled_fnr + scaled_fpr * scaled_fpr,
    }
    min_distances_df = roc_df.groupBy(*by).agg(
        *[F.min(distance).alias(name) for name, distance in distances.items()]
    )
    flags = {
        name: flag(distance <= col(name) * _DISTANCE_TIE_FACTOR)
        for name, distance in distances.items()
    }
    return join_group_summary(roc_df, min_distances_df, by).withColumns(flags)
