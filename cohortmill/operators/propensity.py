"""Propensity score adjustment for confounding: weighting, full matching and covariate balance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortmill.functions.values import flag, sample_variance
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.ordered import SortedRows, max_accumulator, sum_accumulator
from cohortmill.operators.reshape import unpivot
from cohortmill.runtime import materialize

IMBALANCE_THRESHOLD = 0.2


def inverse_probability_weight(treatment: str, score: str) -> Column:
    """Return the inverse probability of treatment weight (IPTW) for the average treatment effect (ATE)."""
    return try_divide(
        lit(1.0), when(F.col(treatment) == 1, F.col(score)).otherwise(1 - F.col(score))
    )


def full_matching(patients: DataFrame, treatment: str, score: str) -> DataFrame:
    """Add a ``subclass`` of similar scores from both arms, and a ``weight`` for the effect on the treated (ATT).

    No patients are dropped, tied scores share a subclass, and no subclass can be split into two that each contain
    both arms. If one arm is empty, all patients are in subclass 1 and controls have a null weight.
    """
    is_treated = F.col(treatment) == 1
    levels = patients.groupBy(score).agg(
        count_if(is_treated).alias("n1"), count_if(~is_treated).alias("n0")
    )
    subclasses = materialize(_assign_subclasses(levels, score))
    control_weight = try_divide(F.sum("n1"), F.sum("n0")) * try_divide(
        F.max("all0"), F.max("all1")
    )
    weights = subclasses.groupBy("subclass").agg(control_weight.alias("weight"))
    score_lookup = materialize(
        lookup_join(subclasses.select(score, "subclass"), weights, ["subclass"])
    )
    weight = when(is_treated, 1.0).otherwise(F.col("weight")).alias("weight")
    return lookup_join(patients, score_lookup, [score], "left").select(
        *patients.columns, "subclass", weight
    )


def _assign_subclasses(levels: DataFrame, score: str) -> DataFrame:
    """Assign subclasses greedily in ascending score order, ending each one as soon as it contains both arms.

    Any remaining scores are merged into the last subclass.

    No iteration is needed. A score with both arms always ends a subclass. A single-arm score ends one only if the
    previous score has only the opposite arm and did not end one itself, so in a chain of alternating arms every
    second score does. Three running-aggregate passes find the previous score, chain start and subclass number.
    """
    arm = signum("n1") - signum("n0")
    position = F.col("position")
    sorted_levels = SortedRows.of(levels, [], [score]).running(
        before={
            "position": sum_accumulator(lit(1)),
            "previous": max_accumulator(struct(score, arm.alias("arms"))),
        },
        overall={"all1": sum_accumulator("n1"), "all0": sum_accumulator("n0")},
    )
    is_alternating = flag(arm * F.col("previous.arms") == -1) == 1
    sorted_levels = sorted_levels.running(
        before={"chain_start": max_accumulator(when(~is_alternating, position))}
    )
    boundary_count = sum_accumulator(
        flag(
            (arm == 0) | (is_alternating & ((position - F.col("chain_start")) % 2 == 1))
        )
    )
    sorted_levels = sorted_levels.running(
        before={"closed": boundary_count}, overall={"subclasses": boundary_count}
    )
    subclass = least(F.col("closed") + 1, greatest("subclasses", lit(1)))
    return sorted_levels.rows.select(
        score, "n1", "n0", "all1", "all0", subclass.alias("subclass")
    )


def build_balance_table(
    patients: DataFrame,
    treatment: str,
    covariates: Sequence[str],
    weights: Mapping[str, Column],
    threshold: float = IMBALANCE_THRESHOLD,
) -> DataFrame:
    """Compute each covariate's standardised mean difference (SMD) under each named weighting, and flag imbalance.

    All weightings use the unweighted pooled standard deviation, so only a change in the means can improve balance.
    """
    long_df = unpivot(
        patients,
        covariates,
        [treatment, *[col.alias(f"_{name}") for name, col in weights.items()]],
    )
    treated, control = (when(F.col(treatment) == arm, F.col("value")) for arm in (1, 0))
    pooled_sd = sqrt((sample_variance(treated) + sample_variance(control)) / 2)

    def weighted_mean(value: Column, name: str) -> Column:
        weight = when(value.isNotNull(), F.col(f"_{name}"))
        return try_divide(F.sum(weight * value), F.sum(weight))

    smd_cols = [
        try_divide(
            weighted_mean(treated, name) - weighted_mean(control, name), pooled_sd
        ).alias(f"smd_{name}")
        for name in weights
    ]
    imbalance_flags = {
        f"imbalanced_{name}": flag(F.abs(f"smd_{name}") > threshold) for name in weights
    }
    return long_df.groupBy("variable").agg(*smd_cols).withColumns(imbalance_flags)
