"""Descriptive statistics and plot data for histograms, density curves, box plots and heat maps.

Numeric operators take a long-format DataFrame with a ``value`` column and group by the ``by`` columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    kurtosis,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    skewness,
    sqrt,
    when,
)

from cohortmill.functions.normal import normal_quantile
from cohortmill.functions.values import flag, fill_null, sample_variance
from cohortmill.operators.cleaning import outlier_side, with_fences
from cohortmill.operators.joins import join_group_summary
from cohortmill.operators.ordered import running, sum_accumulator
from cohortmill.operators.quantiles import (
    QUARTILES,
    distribution,
    mode,
    quantile,
    compute_quantiles,
)
from cohortmill.operators.reshape import unpivot
from cohortmill.runtime import materialize

# Width of the bins whose values share one kernel, and the kernel truncation radius, both in bandwidths.
_KERNEL_RESOLUTION = 1 / 64
_KERNEL_RADIUS = 8


def _quartiles() -> list[Column]:
    return [quantile(p).alias(name) for name, p in QUARTILES.items()]


def numeric_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute summary statistics per group. Kurtosis is near 3 for normal data. The ``by`` columns must be non-null."""
    has_variance = F.min("value") < F.max("value")
    moments_df = df.groupBy(*by).agg(
        F.count("value").alias("n"),
        count_if(col("value").isNull()).alias("n_missing"),
        avg("value").alias("mean"),
        sample_variance("value").alias("variance"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        when(has_variance, skewness("value")).alias("skewness"),
        when(has_variance, kurtosis("value") + 3).alias("kurtosis"),
    )
    location_stats_df = (
        distribution(df, "value", by)
        .groupBy(*by)
        .agg(*_quartiles(), mode().alias("mode"))
    )
    return moments_df.join(location_stats_df, list(by), "left").select(
        *by,
        "n",
        "n_missing",
        "mean",
        "variance",
        sqrt("variance").alias("sd"),
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
        (col("q3") - col("q1")).alias("iqr"),
        "mode",
        "skewness",
        "kurtosis",
    )


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and proportion of each non-null level of each column, and flag the most frequent level."""
    long_df = unpivot(df, columns, kind="string").dropna()
    counts_df = long_df.groupBy("variable", col("value").alias("level")).agg(
        F.count("*").alias("n")
    )
    variable_window = Window.partitionBy("variable")
    rank = row_number().over(variable_window.orderBy(desc("n"), "level"))
    return counts_df.withColumns(
        {
            "share": col("n") / F.sum("n").over(variable_window),
            "is_mode": flag(rank == 1),
        }
    )


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Build a long-format contingency table, including empty cells, with overall, row and column proportions."""
    counts_df = materialize(
        df.dropna(subset=[row, column])
        .groupBy(row, column)
        .agg(F.count("*").alias("n"))
    )
    column_levels = counts_df.agg(collect_set(column)).scalar().alias("_levels")
    zero_counts_df = (
        counts_df.select(row)
        .distinct()
        .select(row, column_levels)
        .select(row, explode("_levels"), lit(0))
    )
    cells_df = (
        counts_df.union(zero_counts_df).groupBy(row, column).agg(F.sum("n").alias("n"))
    )
    n = col("n")
    return join_group_summary(cells_df, counts_df.agg(F.sum(n).alias("total"))).select(
        *cells_df.columns,
        (n / col("total")).alias("share"),
        (n / F.sum(n).over(Window.partitionBy(row))).alias("row_share"),
        (n / F.sum(n).over(Window.partitionBy(column))).alias("col_share"),
    )


def histogram(df: DataFrame, by: Sequence[str], width: float) -> DataFrame:
    """Compute the count and density of each non-empty bin. Bins are left-closed and start at multiples of ``width``."""
    bin_low = (floor(col("value") / width) * width).alias("bin_low")
    counts_df = (
        df.dropna(subset=["value"]).groupBy(*by, bin_low).agg(F.count("*").alias("n"))
    )
    return counts_df.withColumn(
        "density", col("n") / (width * F.sum("n").over(Window.partitionBy(*by)))
    )


def equal_bins(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute a histogram of ``num_bins`` equal-width bins spanning the column's range, including empty bins."""
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    low, high = values_df.agg(F.min("value"), F.max("value")).fillna(0).first()
    width = (high - low) / num_bins or 1.0
    bin_index = least(floor((col("value") - low) / width), lit(num_bins - 1))
    counts_df = values_df.groupBy(bin_index.alias("id")).agg(F.count("*").alias("n"))
    bins_df = df.sparkSession.range(num_bins)
    return bins_df.join(counts_df, "id", "left").select(
        (low + col("id") * width).alias("bin_low"),
        (low + (col("id") + 1) * width).alias("bin_high"),
        fill_null("n", 0).alias("n"),
    )


def box_statistics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and the counts of low and high outliers by Tukey's fences."""
    counts_df = distribution(df, "value", by)
    fences_df = with_fences(counts_df.groupBy(*by).agg(*_quartiles()))
    side = outlier_side("value")
    inlier_value = when(side.isNull(), col("value"))
    outlier_counts = {
        f"n_{name}": when(side == name, col("ties")).otherwise(0)
        for name in ("low", "high")
    }
    return (
        join_group_summary(counts_df.select(*by, "value", "ties"), fences_df, by)
        .groupBy(*by)
        .agg(
            F.sum("ties").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            *[F.sum(count).alias(name) for name, count in outlier_counts.items()],
        )
    )


def density_curves(
    df: DataFrame, by: Sequence[str], num_points: int = 512
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each non-constant group, on a shared grid spanning all values.

    The bandwidth follows Silverman's rule of thumb. Values are binned first, so the cost of evaluating the grid
    depends on the value range rather than the row count. The ``by`` columns must be non-null.
    """
    df = df.dropna(subset=["value"])
    group_stats_df = materialize(_bandwidths(df, by))
    low, high = group_stats_df.agg(F.min("low"), F.max("high")).fillna(0).first()
    step = (high - low) / (num_points - 1) or 1.0
    bandwidths_df = group_stats_df.filter(col("sd") > 0).select(*by, "n", "bandwidth")

    bandwidth = col("bandwidth")
    centre = col("centre")
    x = low + col("point") * step
    binned_df = (
        join_group_summary(df, bandwidths_df, by)
        .dropna(subset=["bandwidth"])
        .groupBy(
            *by, "bandwidth", floor(col("value") / (bandwidth * _KERNEL_RESOLUTION))
        )
        .agg(avg("value").alias("centre"), F.count("*").alias("mass"))
    )
    first_point = greatest(
        floor((centre - _KERNEL_RADIUS * bandwidth - low) / step), lit(0)
    )
    last_point = least(
        ceil((centre + _KERNEL_RADIUS * bandwidth - low) / step), lit(num_points - 1)
    )
    kernel_sums_df = (
        binned_df.withColumn(
            "point", explode(sequence(first_point.cast("int"), last_point.cast("int")))
        )
        .groupBy(*by, "point")
        .agg(
            F.sum(col("mass") * exp(-(((x - centre) / bandwidth) ** 2) / 2)).alias(
                "height"
            )
        )
    )
    grid_df = bandwidths_df.withColumn(
        "point", explode(sequence(lit(0), lit(num_points - 1)))
    )
    density = fill_null("height", 0) / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    curves_df = grid_df.join(kernel_sums_df, [*by, "point"], "left")
    return curves_df.select(
        *by, "point", x.alias("x"), "bandwidth", density.alias("density")
    )


def _bandwidths(df: DataFrame, by: Sequence[str]) -> DataFrame:
    moments_df = df.groupBy(*by).agg(
        F.count("*").alias("n"),
        sqrt(sample_variance("value")).alias("sd"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    group_stats_df = moments_df.join(
        compute_quantiles(df, "value", QUARTILES, by), list(by)
    )
    scale = least("sd", nullif((col("q3") - col("q1")) / 1.34, lit(0.0)))
    return group_stats_df.withColumn("bandwidth", 0.9 * scale * F.pow("n", -0.2))


def normal_scores(
    df: DataFrame, order_by: Sequence[str], output_col: str = "normal_quantile"
) -> DataFrame:
    """Add the theoretical quantile for a normal Q-Q plot, taken at (k - 0.5)/n for the k-th of n rows."""
    row_count = sum_accumulator(lit(1))
    ranked_df = running(
        df, [], order_by, before={"_earlier": row_count}, overall={"_all": row_count}
    )
    positions_df = ranked_df.withColumn("_share", (col("_earlier") + 0.5) / col("_all"))
    return positions_df.select(
        *df.columns, normal_quantile(col("_share")).alias(output_col)
    )
