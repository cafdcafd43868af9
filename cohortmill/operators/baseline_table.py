"""Baseline characteristics tables ("Table 1") and tests comparing their variables between two arms."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from cohortmill.functions.distributions import (
    chi_square_upper,
    apply_distribution_function,
    f_upper,
)
from cohortmill.functions.values import clip_at_zero, fill_null, sample_variance
from cohortmill.operators.joins import join_group_summary
from cohortmill.operators.reshape import complete, levels_of, unpivot, union_all

# Array column holding a row's weight in each stratum, or null for strata it does not belong to.
_WEIGHTS_COLUMN = "_weights"


def baseline_table(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    strata: Mapping[str, Column],
    weight_col: str | None = None,
) -> DataFrame:
    """Per stratum, compute the mean and SD of numeric variables and the count and percentage of categorical levels.

    Strata may overlap. Nulls are excluded per variable. Weights apply to every statistic except the counts.
    """
    weights = [
        when(condition, col(weight_col) if weight_col else 1.0)
        for condition in strata.values()
    ]
    weighted_df = df.withColumn(_WEIGHTS_COLUMN, array(*weights))
    summary_dfs = (
        [_summarise_numeric(weighted_df, numeric_cols, strata, bool(weight_col))]
        if numeric_cols
        else []
    )
    summary_dfs += (
        [_summarise_categorical(weighted_df, categorical_cols, strata)]
        if categorical_cols
        else []
    )
    schema = "stratum string, variable string, level string, n bigint, pct double, mean double, sd double"
    return union_all(summary_dfs).to(StructType.fromDDL(schema))


def _summarise_numeric(
    df: DataFrame, columns: Sequence[str], strata: Collection[str], is_weighted: bool
) -> DataFrame:
    long_df = unpivot(df, columns, [_WEIGHTS_COLUMN])
    stratum_values = [
        when(col(_WEIGHTS_COLUMN)[i].isNotNull(), col("value"))
        for i in range(len(strata))
    ]
    if is_weighted:
        # Centre on the unweighted means before squaring to avoid catastrophic cancellation with large values.
        means_df = long_df.groupBy("variable").agg(
            array(*map(avg, stratum_values)).alias("centres")
        )
        long_df = join_group_summary(long_df, means_df, ["variable"])

    def compute_weighted_moments(i: int, value: Column) -> tuple[Column, Column]:
        weight = when(value.isNotNull(), col(_WEIGHTS_COLUMN)[i])
        offset = value - col("centres")[i]
        n = count(value)
        mean, mean_offset, mean_sq_offset = (
            try_divide(F.sum(weight * term), F.sum(weight))
            for term in (value, offset, offset**2)
        )
        biased_variance = when(F.min(value) == F.max(value), 0.0).otherwise(
            clip_at_zero(mean_sq_offset - mean_offset * mean_offset)
        )
        return mean, try_divide(biased_variance * n, n - 1)

    def summarise_stratum(i: int, stratum: str) -> Column:
        value = stratum_values[i]
        mean, variance = (
            compute_weighted_moments(i, value)
            if is_weighted
            else (avg(value), sample_variance(value))
        )
        statistics = (
            count(value).alias("n"),
            mean.alias("mean"),
            sqrt(variance).alias("sd"),
        )
        return struct(lit(stratum).alias("stratum"), *statistics)

    summaries = array(
        *[summarise_stratum(i, stratum) for i, stratum in enumerate(strata)]
    ).alias("lines")
    return (
        long_df.groupBy("variable")
        .agg(summaries)
        .select("variable", lit("").alias("level"), inline("lines"))
    )


def _summarise_categorical(
    df: DataFrame, columns: Sequence[str], strata: Iterable[str]
) -> DataFrame:
    def summarise_stratum(i: int, stratum: str) -> Column:
        weight = col(_WEIGHTS_COLUMN)[i]
        return struct(
            lit(stratum).alias("stratum"),
            count(weight).alias("n"),
            F.sum(weight).alias("mass"),
        )

    stratum_total = F.sum("mass").over(Window.partitionBy("variable", "stratum"))
    return (
        unpivot(df, columns, [_WEIGHTS_COLUMN], kind="string")
        .dropna(subset=["value"])
        .groupBy("variable", col("value").alias("level"))
        .agg(
            array(
                *[summarise_stratum(i, stratum) for i, stratum in enumerate(strata)]
            ).alias("lines")
        )
        .select("variable", "level", inline("lines"))
        .withColumn("pct", try_divide(100 * fill_null("mass", 0), stratum_total))
    )


def strata_by_arm(arm: str) -> dict[str, Column]:
    """Return the standard baseline strata: all rows, and each value of a 0/1 arm column."""
    return {"all": lit(True), "0": col(arm) == 0, "1": col(arm) == 1}


def strata_by_level(rows: DataFrame, stratum: Column) -> dict[str, Column]:
    """Return baseline strata for any variable: all rows, followed by each observed level."""
    levels = levels_of(rows.select(stratum.alias("stratum")), "stratum")
    return {
        "all": lit(True),
        **{
            "'all'" if level == "all" else str(level): stratum == level
            for level in levels
        },
    }


def baseline_tests(
    rows: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    arm: str,
) -> DataFrame:
    """Compare arms 0 and 1 on each variable with an F or chi-square test and the standardised mean difference."""
    test_specs = (
        (_numeric_tests, numeric_cols),
        (_categorical_tests, categorical_cols),
    )
    results_df = union_all(
        run_tests(rows, columns, arm) for run_tests, columns in test_specs if columns
    )
    results_df = results_df.select("variable", "n", "statistic", "df", "p_value", "smd")
    return complete(results_df, "variable", [*numeric_cols, *categorical_cols], ["n"])


def _numeric_tests(rows: DataFrame, columns: Sequence[str], arm: str) -> DataFrame:
    arm_values = [when(col(arm) == arm_id, col("value")) for arm_id in (0, 1)]
    (n0, n1), (variance0, variance1) = map(count, arm_values), map(
        sample_variance, arm_values
    )
    mean_diff = F.abs(avg(arm_values[1]) - avg(arm_values[0]))
    ss_between = try_divide(mean_diff**2 * n0 * n1, n0 + n1)
    ss_within = fill_null(variance0, 0) * (n0 - 1) + fill_null(variance1, 0) * (n1 - 1)
    return (
        unpivot(rows, columns, [arm])
        .groupBy("variable")
        .agg(
            (n0 + n1).alias("n"),
            try_divide(ss_between * (n0 + n1 - 2), ss_within).alias("statistic"),
            try_divide(mean_diff, sqrt((variance0 + variance1) / 2)).alias("smd"),
        )
        .withColumns(
            {
                "df": lit(1),
                "p_value": apply_distribution_function(
                    f_upper, "statistic", lit(1), col("n") - 2
                ),
            }
        )
    )


def _categorical_tests(rows: DataFrame, columns: Sequence[str], arm: str) -> DataFrame:
    """Compute Pearson's chi-square, with Yates's correction for two levels, and Yang and Dalton's SMD."""
    variable_window = Window.partitionBy("variable")
    counts_df = (
        unpivot(rows, columns, [arm], kind="string")
        .dropna()
        .groupBy("variable", "value")
        .agg(
            *[
                count_if(col(arm) == arm_id).cast("double").alias(f"count{arm_id}")
                for arm_id in (0, 1)
            ]
        )
        .withColumns(
            {
                f"size{arm_id}": F.sum(f"count{arm_id}").over(variable_window)
                for arm_id in (0, 1)
            }
        )
        .withColumn("levels", count("*").over(variable_window))
    )
    count0, count1, size0, size1 = map(col, ("count0", "count1", "size0", "size1"))
    expected0, expected1 = (
        (count0 + count1) * size / (size0 + size1) for size in (size0, size1)
    )
    deviation = greatest(
        F.abs(count0 - expected0) - when(col("levels") == 2, 0.5).otherwise(0), lit(0)
    )
    chi_square = F.sum(
        try_divide(deviation**2, expected0) + try_divide(deviation**2, expected1)
    )

    # The squared SMD is d'Gd, where G is the pseudo-inverse of the arms' average multinomial covariance.
    # By the Sherman-Morrison formula this equals q/(1 - q/4), so no matrix is needed. If the arms share no level,
    # the covariance is block diagonal with one block per arm, and each block has its own closed form.
    proportions = try_divide(count0, size0), try_divide(count1, size1)
    q = F.sum(
        2 * (proportions[1] - proportions[0]) ** 2 / (proportions[0] + proportions[1])
    )
    inverses = [try_divide(lit(1), proportion) for proportion in proportions]
    disjoint_smd_squared = 2 * sum(
        try_divide(avg(inverse), count(inverse)) - 1 for inverse in inverses
    )
    smd_squared = when(F.max(count0 * count1) > 0, try_divide(q, 1 - q / 4)).otherwise(
        F.abs(disjoint_smd_squared)
    )
    return (
        counts_df.groupBy("variable")
        .agg(
            F.sum(count0 + count1).cast("bigint").alias("n"),
            when(count("*") > 1, chi_square).alias("statistic"),
            (count("*") - 1).cast("int").alias("df"),
            sqrt(smd_squared).alias("smd"),
        )
        .withColumn(
            "p_value", apply_distribution_function(chi_square_upper, "statistic", "df")
        )
    )
