"""Measures of association between two variables: 2x2 tables and Pearson, Spearman and Kendall correlations."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atanh,
    col,
    count,
    count_if,
    covar_samp,
    exp,
    explode,
    expr,
    getbit,
    lit,
    nullif,
    pandas_udf,
    sequence,
    signum,
    sqrt,
    struct,
    tanh,
    try_divide,
    when,
)

from cohortmill.functions.distributions import (
    Z_95,
    chi_square_upper,
    apply_distribution_function,
    normal_two_sided,
    t_two_sided,
)
from cohortmill.functions.hypergeometric import (
    exact_p_values,
    median_unbiased_odds_ratio,
)
from cohortmill.functions.values import fill_null, sample_variance
from cohortmill.operators.joins import join_group_summary, lookup_join
from cohortmill.operators.ordered import running, sum_accumulator
from cohortmill.operators.quantiles import centred_rank, distribution, value_counts
from cohortmill.operators.reshape import unpivot
from cohortmill.runtime import materialize

CELLS = ("n11", "n10", "n01", "n00")

# Pair counts overflow a long at about four billion rows.
_WIDE_INTEGER = "decimal(38, 0)"


def two_by_two(
    df: DataFrame, first: Column, second: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build the 2x2 table of two conditions, excluding nulls. ``n10`` counts rows where only the first is true."""
    cells = (first & second, first & ~second, ~first & second, ~first & ~second)
    return df.groupBy(*by).agg(
        *[count_if(cell).alias(name) for name, cell in zip(CELLS, cells)]
    )


def with_odds_ratio(contingency_df: DataFrame) -> DataFrame:
    """Add ``odds_ratio``, the ``std_error`` of its logarithm and its Wald interval; null if any cell is 0."""
    n11, n10, n01, n00 = cells = [
        nullif(col(name), lit(0)).cast("double") for name in CELLS
    ]
    odds_ratio = n11 * n00 / (n10 * n01)
    std_error = sqrt(sum(1 / cell for cell in cells))
    factor = exp(Z_95 * std_error)
    return contingency_df.withColumns(
        {
            "odds_ratio": odds_ratio,
            "std_error": std_error,
            "ci_low": odds_ratio / factor,
            "ci_high": odds_ratio * factor,
        }
    )


def with_chi_square(contingency_df: DataFrame) -> DataFrame:
    """Add Pearson's ``chi_square`` without continuity correction, its ``p_value``, ``phi`` and ``cramers_v``."""
    n11, n10, n01, n00 = cells = [col(name).cast("double") for name in CELLS]
    phi = try_divide(
        n11 * n00 - n10 * n01,
        sqrt((n11 + n10) * (n01 + n00) * (n11 + n01) * (n10 + n00)),
    )
    stats_df = contingency_df.withColumns(
        {"chi_square": phi**2 * sum(cells), "phi": phi, "cramers_v": F.abs(phi)}
    )
    return stats_df.withColumn(
        "p_value", apply_distribution_function(chi_square_upper, "chi_square", lit(1))
    )


def with_exact_tests(contingency_df: DataFrame) -> DataFrame:
    """Add ``p_fisher``, ``p_mid`` and the median-unbiased ``odds_ratio`` with its mid-p interval."""
    output_cols = ["p_fisher", "p_mid", "odds_ratio", "ci_low", "ci_high"]

    @pandas_udf(", ".join(f"{name} double" for name in output_cols))
    def run_exact_tests(counts: pd.DataFrame) -> pd.DataFrame:
        results = [
            (*exact_p_values(table), *median_unbiased_odds_ratio(table))
            for table in counts.to_numpy().tolist()
        ]
        return pd.DataFrame(results, columns=output_cols, dtype="float64")

    return contingency_df.withColumn("_exact", run_exact_tests(struct(*CELLS))).select(
        *contingency_df.columns, "_exact.*"
    )


def _clip_correlation(r: Column) -> Column:
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def pearson(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, Pearson's ``r`` and Fisher's 95% confidence interval over rows that have both x and y."""
    sd_product = sqrt(sample_variance("x") * sample_variance("y"))
    correlations_df = (
        df.dropna(subset=["x", "y"])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            _clip_correlation(try_divide(covar_samp("x", "y"), sd_product)).alias("r"),
        )
    )
    margin = when(col("n") > 3, Z_95 / sqrt(col("n") - 3))
    return correlations_df.withColumns(
        {"ci_low": tanh(atanh("r") - margin), "ci_high": tanh(atanh("r") + margin)}
    )


def _pair_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    complete_df = df.select(*by, *[col(name).cast("double") for name in "xy"]).dropna(
        subset=["x", "y"]
    )
    return materialize(complete_df.groupBy(*by, "x", "y").count())


def spearman(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n`` and Spearman's ``r`` from the average ranks of x and y. The ``by`` columns must be non-null."""
    counts_df = _pair_counts(df, by)
    marginals_df = distribution(
        unpivot(counts_df, ["x", "y"], [*by, "count"], "side"),
        "value",
        [*by, "side"],
        "count",
    )
    ranks_df = materialize(
        marginals_df.select(*by, "side", "value", centred_rank().alias("rank"))
    )
    for side in "xy":
        side_ranks_df = ranks_df.where(col("side") == side).drop("side")
        counts_df = lookup_join(
            counts_df,
            side_ranks_df.withColumnsRenamed({"value": side, "rank": f"rank_{side}"}),
            [*by, side],
        )
    n = col("count")
    x = col("rank_x")
    y = col("rank_y")
    r = try_divide(F.sum(n * x * y), sqrt(F.sum(n * x * x) * F.sum(n * y * y)))
    return counts_df.groupBy(*by).agg(
        fill_null(F.sum(n), 0).alias("n"), _clip_correlation(r).alias("r")
    )


def with_correlation_test(correlations_df: DataFrame) -> DataFrame:
    """Add the t ``statistic``, ``df`` and two-sided ``p_value`` to a table with n and r."""
    r = col("r")
    dof = when(col("n") > 2, col("n") - 2.0)
    stats_df = correlations_df.withColumns(
        {"statistic": r * sqrt(try_divide(dof, 1 - r * r)), "df": dof}
    )
    return stats_df.withColumn(
        "p_value", apply_distribution_function(t_two_sided, "statistic", "df")
    )


def kendall(df: DataFrame) -> DataFrame:
    """Return one row with Kendall's tau-b of x and y, computed exactly over all pairs, and its tie-corrected test."""
    counts_df = _pair_counts(df, [])
    t = col("ties").cast("double")
    n = col("n").cast("double")
    tie_terms = {
        "pairs": t * (t - 1),
        "triples": t * (t - 1) * (t - 2),
        "spread": t * (t - 1) * (2 * t + 5),
    }

    def sum_tie_terms(side: str) -> Column:
        terms = {**tie_terms, "values": lit(1)}
        sums = [
            F.sum(when(col("side") == side, term)).alias(name)
            for name, term in terms.items()
        ]
        return struct(*sums).alias(side)

    marginals_df = value_counts(
        unpivot(counts_df, ["x", "y"], ["count"], "side"), "value", ["side"], "count"
    )
    sample_size = fill_null(F.sum(when(col("side") == "x", col("ties"))), 0)
    stats_df = join_group_summary(
        count_concordance_pairs(counts_df),
        marginals_df.agg(
            sample_size.alias("n"), sum_tie_terms("x"), sum_tie_terms("y")
        ),
    )

    x = col("x")
    y = col("y")
    ordered_pairs = n * (n - 1)
    score = when(
        (x["values"] > 1) & (y["values"] > 1), col("concordant") - col("discordant")
    ).cast("double")
    variance = (
        (ordered_pairs * (2 * n + 5) - x["spread"] - y["spread"]) / 18
        + try_divide(x["pairs"] * y["pairs"], 2 * ordered_pairs)
        + fill_null(
            try_divide(x["triples"] * y["triples"], 9 * ordered_pairs * (n - 2)), 0
        )
    )
    return stats_df.select(
        "n",
        *[
            col(name).try_cast("bigint").alias(name)
            for name in ("concordant", "discordant")
        ],
        try_divide(
            2 * score, sqrt((ordered_pairs - x["pairs"]) * (ordered_pairs - y["pairs"]))
        ).alias("tau_b"),
        try_divide(score, sqrt(variance)).alias("z"),
    ).withColumn("p_value", apply_distribution_function(normal_two_sided, "z"))


def count_concordance_pairs(
    counts_df: DataFrame, by: Sequence[str] = (), as_lower: str = "count"
) -> DataFrame:
    """Per group, count the pairs with different x that are concordant, discordant or tied in y, without a self-join.

    Each input row represents ``count`` observations of (x, y), of which ``as_lower`` can be a pair's lower-x member.

    Distinct x values are indexed in order. Any two indices first differ at exactly one bit, which places one row of
    the pair in the lower half of a block and the other in the upper half. Cumulative counts over y within each block
    then give the pair counts, at the cost of one copy of the input per bit.
    """
    x_index_df = materialize(
        running(
            counts_df.select("x").distinct(),
            [],
            ["x"],
            before={"number": sum_accumulator(lit(1))},
        )
    )
    num_bits = max((x_index_df.count() - 1).bit_length(), 1)
    block_counts_df = (
        lookup_join(counts_df, x_index_df, ["x"])
        .withColumn("digit", explode(sequence(lit(0), lit(num_bits - 1))))
        .withColumn("in_upper", getbit("number", "digit"))
        .groupBy(
            *by, "digit", expr("shiftright(number, digit + 1)").alias("block"), "y"
        )
        .agg(
            expr(f"sum((1 - in_upper) * {as_lower}) AS lower"),
            expr("sum(in_upper * count) AS upper"),
        )
    )
    prefix_sums = {
        "lower_below": sum_accumulator("lower"),
        "upper_below": sum_accumulator("upper"),
    }
    products = {
        "concordant": ("upper", "lower_below"),
        "discordant": ("lower", "upper_below"),
        "tied": ("lower", "upper"),
    }
    return (
        running(block_counts_df, [*by, "digit", "block"], ["y"], before=prefix_sums)
        .groupBy(*by)
        .agg(
            *[
                fill_null(
                    F.sum(col(left_col).cast(_WIDE_INTEGER) * col(right_col)), 0
                ).alias(name)
                for name, (left_col, right_col) in products.items()
            ]
        )
    )
