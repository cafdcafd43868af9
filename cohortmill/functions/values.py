"""Indicator flags, bucketing and other column expression helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    var_samp,
    when,
)

# Conversion factor from pounds per square inch to kilograms per square metre.
BMI_FACTOR = 703

# WHO cutoffs between underweight, normal weight, overweight and obesity.
BMI_CUTOFFS = (18.5, 25, 30)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so names with dots (common in statistics tools) resolve literally."""
    return col(f"`{name.replace('`', '``')}`")


def literal_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one JVM call; ``lit`` would need several calls per element."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, lit(True))


def fill_null(value: Column | str, default: object) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def bucketize(
    value: Column | str, cutoffs: Sequence[float], labels: Sequence[str]
) -> Column:
    """Map each value to its bucket label. Buckets are left-closed intervals, and nulls are preserved."""
    if len(labels) != len(cutoffs) + 1:
        raise ValueError("there must be one more label than cut points")
    value = as_column(value)
    bucket_expr = when(value.isNull(), None)
    for cutoff, label in zip(cutoffs, labels):
        bucket_expr = bucket_expr.when(value < cutoff, label)
    return bucket_expr.otherwise(labels[-1])


def merge_categories(
    value: Column | str, categories: Sequence[str | None], label: str
) -> Column:
    """Replace the given categories with a single label. Include None in ``categories`` to replace nulls too."""
    value = as_column(value)
    return when(
        any_of(value.eqNullSafe(category) for category in categories), label
    ).otherwise(value)


def body_mass_index(weight_pounds: Column | str, height_inches: Column | str) -> Column:
    """Compute unrounded BMI from weight and height. Returns null if the height is 0."""
    height_inches = as_column(height_inches)
    return try_divide(weight_pounds, height_inches * height_inches) * BMI_FACTOR


def sample_variance(value: Column | str) -> Column:
    """Return a sample variance aggregate that is exactly 0 for constant values, regardless of partitioning."""
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(var_samp(value))
