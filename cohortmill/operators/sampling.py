"""Deterministic sampling based on a hash of the row key and a seed.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    first,
    floor,
    lead,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

# Expected number of rows per hash bucket. Values are permuted by a cyclic shift within each bucket.
_RING_SIZE = 1000


def random_order(key: Column | str, *seeds: Column | int | str) -> Column:
    """Return a pseudo-random long for each key. Different seeds give independent orderings."""
    return xxhash64(*map(lit, seeds), key)


def uniform(key: Column | str, *seeds: Column | int | str) -> Column:
    """Return a pseudo-random number in [0, 1) for each key."""
    return shiftrightunsigned(random_order(key, *seeds), 11) / float(2**53)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer. Each task keeps only its local top ``size`` rows."""
    return df.orderBy(random_order(key, "sample", seed), key).limit(size)


def holdout_split(key: str, train_fraction: float, seed: int) -> Column:
    """Assign each key to 'train' with probability ``train_fraction``, otherwise to 'test'."""
    return when(uniform(key, "holdout", seed) < train_fraction, "train").otherwise(
        "test"
    )


def fold_number(key: str, num_folds: int, seed: int) -> Column:
    """Assign each key to a fold from 1 to ``num_folds`` inclusive, with equal probability."""
    return (floor(uniform(key, "fold", seed) * num_folds) + 1).cast("int")


def with_permuted_columns(
    df: DataFrame, key: str, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a ``shuffled`` struct containing the given columns, randomly permuted across rows.

    Rows are hashed into buckets of similar size. Each row takes the values of the next in its bucket, wrapping around.
    """
    num_buckets = df.count() // _RING_SIZE + 1
    window = Window.partitionBy(pmod(random_order(key, "ring", seed), lit(num_buckets)))
    window = window.orderBy(random_order(key, "seat", seed), key)
    values = struct(*columns)
    return df.withColumn(
        "shuffled", coalesce(lead(values).over(window), first(values).over(window))
    )
