"""Hypothesis tests for group differences. Each takes long-format data with a ``value`` column and runs per ``by``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from cohortmill.functions import distributions
from cohortmill.functions.distributions import apply_distribution_function
from cohortmill.functions.values import fill_null, sample_variance
from cohortmill.operators.joins import lookup_join
from cohortmill.operators.ordered import running, sum_accumulator
from cohortmill.operators.quantiles import centred_rank, distribution, value_counts
from cohortmill.runtime import materialize


def welch_test(
    df: DataFrame, is_first_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on the difference in means (first sample minus second), with a 95% confidence interval.

    ``p_value`` is two-sided, and ``p_greater`` tests for a higher mean in the first sample.
    """
    samples = when(is_first_sample, col("value")), when(~is_first_sample, col("value"))
    mean_vars = [sample_variance(sample) / count(sample) for sample in samples]
    dof_denominator = sum(
        try_divide(var**2, count(sample) - 1) for var, sample in zip(mean_vars, samples)
    )
    summary = df.groupBy(*by).agg(
        (count(samples[0]) + count(samples[1])).alias("n"),
        avg(samples[0]).alias("mean_first"),
        avg(samples[1]).alias("mean_second"),
        (avg(samples[0]) - avg(samples[1])).alias("estimate"),
        sqrt(sum(mean_vars)).alias("std_error"),
        try_divide(sum(mean_vars) ** 2, dof_denominator).alias("df"),
    )
    margin = apply_distribution_function(distributions.t_critical_95, "df") * col(
        "std_error"
    )
    return summary.withColumn(
        "statistic", try_divide("estimate", "std_error")
    ).withColumns(
        {
            "p_value": apply_distribution_function(
                distributions.t_two_sided, "statistic", "df"
            ),
            "p_greater": apply_distribution_function(
                distributions.t_upper, "statistic", "df"
            ),
            "ci_low": col("estimate") - margin,
            "ci_high": col("estimate") + margin,
        }
    )


def one_way_anova(df: DataFrame, group_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the between- and within-group sums of squares and the F-test for a small number of groups.

    The test result is null if there is no within-group variance.
    """
    group_stats = (
        df.dropna(subset=[group_col, "value"])
        .groupBy(*by, group_col)
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            fill_null(sample_variance("value") * (count("*") - 1), 0).alias("squares"),
        )
    )
    grand_mean = F.sum(col("size") * col("mean")) / F.sum("size")
    totals = group_stats.groupBy(*by).agg(
        fill_null(F.sum("size"), 0).alias("n"),
        grand_mean.alias("grand_mean"),
        F.sum("squares").alias("ss_within"),
        collect_list(struct("size", "mean")).alias("groups"),
    )
    ss_terms = transform(
        "groups", lambda group: group["size"] * (group["mean"] - col("grand_mean")) ** 2
    )
    ss_between = aggregate(ss_terms, lit(0.0), lambda acc, x: acc + x).alias(
        "ss_between"
    )
    anova_table = totals.select(
        *by, "n", size("groups").alias("n_groups"), ss_between, "ss_within"
    )
    dfn = col("n_groups") - 1
    dfd = col("n") - col("n_groups")
    f_statistic = try_divide(col("ss_between") * dfd, col("ss_within") * dfn)
    result = anova_table.withColumn("f_statistic", f_statistic)
    return result.withColumn(
        "f_p",
        apply_distribution_function(distributions.f_upper, "f_statistic", dfn, dfd),
    )


def kruskal_wallis(df: DataFrame, group_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the tie-corrected Kruskal-Wallis H statistic and its chi-square p-value.

    Both are null if all values are equal. The ``by`` columns must not contain nulls.
    """
    counts = materialize(
        value_counts(df.dropna(subset=[group_col]), "value", [*by, group_col])
    )
    ranks = distribution(counts, "value", by, "ties").select(
        *by, "value", centred_rank().alias("rank")
    )
    ties, rank = col("ties"), col("rank")
    group_stats = (
        lookup_join(counts, ranks, [*by, "value"])
        .groupBy(*by, group_col)
        .agg(
            F.sum(ties).alias("size"),
            (F.sum(ties * rank) ** 2 / F.sum(ties)).alias("between"),
            F.sum(ties * rank * rank).alias("squares"),
        )
    )
    # The variance of average ranks already accounts for ties, so this formula needs no further correction.
    h = try_divide((F.sum("size") - 1) * F.sum("between"), F.sum("squares"))
    stats = group_stats.groupBy(*by).agg(
        when(count("*") > 1, h).alias("h_statistic"), count("*").alias("groups")
    )
    p_value = apply_distribution_function(
        distributions.chi_square_upper, "h_statistic", col("groups") - 1
    )
    return stats.select(*by, "h_statistic", p_value.alias("h_p"))


def kolmogorov_smirnov(
    df: DataFrame, is_first_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic ``d`` and its asymptotic p-value."""
    counts = (
        df.dropna(subset=["value"])
        .groupBy(*by, "value")
        .agg(
            count_if(is_first_sample).alias("at1"),
            count_if(~is_first_sample).alias("at2"),
        )
    )
    cumulative_counts = running(
        counts,
        by,
        ["value"],
        before={"below1": sum_accumulator("at1"), "below2": sum_accumulator("at2")},
        overall={"n1": sum_accumulator("at1"), "n2": sum_accumulator("at2")},
    )
    ecdf1, ecdf2 = (
        try_divide(col(f"below{i}") + col(f"at{i}"), f"n{i}") for i in (1, 2)
    )
    sample_sizes = [fill_null(F.max(name), 0).alias(name) for name in ("n1", "n2")]
    stats = cumulative_counts.groupBy(*by).agg(
        *sample_sizes, F.max(F.abs(ecdf1 - ecdf2)).alias("d")
    )
    n1, n2 = col("n1").cast("double"), col("n2")
    scaled_d = col("d") * sqrt(try_divide(n1 * n2, n1 + n2))
    return stats.withColumn(
        "p_value", apply_distribution_function(distributions.kolmogorov_upper, scaled_d)
    )
