"""Outlier detection, power transforms and scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    cbrt,
    col,
    count,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortmill.functions.values import sample_variance
from cohortmill.operators.joins import join_group_summary
from cohortmill.operators.quantiles import QUARTILES, compute_quantiles

TUKEY_FACTOR = 1.5

# A value must be beyond a fence by more than this, so floating-point error cannot create false outliers.
_FENCE_TOLERANCE = 1e-9


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add Tukey's ``lower_fence`` and ``upper_fence`` to a table with q1 and q3."""
    q1, q3 = col("q1"), col("q3")
    margin = TUKEY_FACTOR * (q3 - q1)
    return quartiles_df.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def outlier_side(value_col: str) -> Column:
    """Return 'low' or 'high' for a value outside its row's fences, otherwise null."""
    is_low = col("lower_fence") - col(value_col) > _FENCE_TOLERANCE
    is_high = col(value_col) - col("upper_fence") > _FENCE_TOLERANCE
    return when(is_low, "low").when(is_high, "high")


def tukey_outliers(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows outside their group's Tukey fences, adding both fences and the outlier ``side``."""
    fences_df = with_fences(compute_quantiles(df, value_col, QUARTILES, by)).drop(
        *QUARTILES
    )
    return (
        join_group_summary(df, fences_df, by)
        .withColumn("side", outlier_side(value_col))
        .dropna(subset=["side"])
    )


class ColumnScaler:
    """Scale and score columns using their count, mean, variance and range, computed in a single pass.

    Scores are plain column expressions, so they can also be applied to new data. They are null for constant columns.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        def summarise_column(name: str) -> Column:
            return struct(
                count(name).alias("n"),
                avg(name).alias("mean"),
                sample_variance(name).alias("variance"),
                F.min(name).alias("low"),
                F.max(name).alias("high"),
            ).alias(name)

        self._statistics = df.agg(*map(summarise_column, columns)).first()

    def z_score(self, name: str) -> Column:
        """Standardise the column using its mean and sample standard deviation."""
        return try_divide(
            col(name) - self._of(name, "mean"), sqrt(self._of(name, "variance"))
        )

    def min_max(self, name: str) -> Column:
        """Rescale the column so that its minimum maps to 0 and its maximum to 1."""
        min_value = self._of(name, "low")
        return try_divide(col(name) - min_value, self._of(name, "high") - min_value)

    def cooks_distance(self, name: str) -> Column:
        """Return Cook's distance for an intercept-only model, which is the same for Gamma and normal errors."""
        n = self._of(name, "n")
        return self.z_score(name) ** 2 * try_divide(n, (n - 1) ** 2)

    def _of(self, name: str, statistic: str) -> Column:
        return lit(self._statistics[name][statistic]).cast("double")


def power_transforms(name: str) -> dict[str, Column]:
    """Return a column's log, square root and cube root. All are null for negative values, as is the log for zero."""
    value = col(name)
    return {
        f"{name}_log": when(value > 0, log(value)),
        f"{name}_sqrt": when(value >= 0, sqrt(value)),
        f"{name}_cubert": when(value >= 0, cbrt(value)),
    }
