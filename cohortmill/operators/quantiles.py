"""Exact quantiles, modes and ranks computed from value counts, without loading a whole group into memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, min_by, struct, when

from cohortmill.operators.joins import HotKeys
from cohortmill.operators.ordered import running, sum_accumulator

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    rows: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each group's distinct non-null values as ``value``, with their count (or total weight) as ``ties``."""
    frequency = F.sum(weight) if weight else count("*")
    non_null_df = rows.filter(col(value).isNotNull())
    return non_null_df.groupBy(*by, col(value).alias("value")).agg(
        frequency.alias("ties")
    )


def distribution(
    rows: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return value counts with ``below`` (count of smaller values in the group) and ``size`` (group total)."""
    counts = value_counts(rows, value, by, weight)
    return running(
        counts,
        by,
        ["value"],
        before={"below": sum_accumulator("ties")},
        overall={"size": sum_accumulator("ties")},
        hot=hot,
    )


def quantile(p: float) -> Column:
    """Aggregate ``distribution`` output to the linearly interpolated value at position 1 + (n - 1)p."""
    offset = (col("size") - 1) * float(p)
    low, high = (
        F.max(when(col("below") <= round_fn(offset), col("value")))
        for round_fn in (floor, ceil)
    )
    return low + (high.cast("double") - low) * F.max(offset - floor(offset))


def mode() -> Column:
    """Aggregate ``value_counts`` output to the most frequent value, breaking ties by the smallest value."""
    return min_by("value", struct(-col("ties"), "value"))


def mean() -> Column:
    """Aggregate ``value_counts`` output to the frequency-weighted mean."""
    return F.sum(col("value").cast("double") * col("ties")) / F.sum("ties")


def centred_rank() -> Column:
    """Return each value's average rank minus the mean of all ranks. Expects ``distribution`` output."""
    return col("below") + (col("ties") - col("size")) / 2


def compute_quantiles(
    rows: DataFrame, value: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one column per named quantile for each group with at least one non-null value."""
    quantile_exprs = [quantile(p).alias(name) for name, p in levels.items()]
    return distribution(rows, value, by).groupBy(*by).agg(*quantile_exprs)


def compute_medians(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the interpolated median of each group with a non-null value. See ``running`` for ``hot``."""
    return (
        distribution(rows, value, by, hot=hot)
        .groupBy(*by)
        .agg(quantile(0.5).alias(output_col))
    )
