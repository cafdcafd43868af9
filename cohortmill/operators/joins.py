"""Skew-resistant joins for data where one patient, code or stratum accounts for a large share of the rows."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cohortmill.runtime import materialize

_SALT = "_salt"
_GROUP = "_summary_group"
_SUMMARY = "_summary"

# Salt buckets are much smaller than a partition so that they distribute evenly. The two limits cap the total number
# of replicated lookup rows.
_SALT_BUCKETS_PER_PARTITION = 16
_MAX_SALT_BUCKETS = 2**16
_MAX_HOT_KEYS = 2048

# Tracking this many items per potential hot key keeps the count error below a fifth of the hot-key threshold.
_TRACKED_PER_HOT_KEY = 16

# Both the number of partitions per task that merges the top-k sketches, and the maximum number of such tasks.
_MERGE_PARTITIONS = 256

_LARGEST_DIMENSION_BYTES = 16 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate. It is close for materialized tables, but often far too high after a filter."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def dimension_join(
    events: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join events to a table that does not grow with patient count, such as a code list or stratum summary.

    If the size estimate exceeds the limit, the dimension is materialized and checked again. If it is still too
    large, this falls back to ``lookup_join``.
    """
    if estimate_size_bytes(dimension) > _LARGEST_DIMENSION_BYTES:
        dimension = materialize(dimension)
        if estimate_size_bytes(dimension) > _LARGEST_DIMENSION_BYTES:
            return lookup_join(events, dimension, on, how)
    return events.join(broadcast(dimension), list(on), how)


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that could overload a task, detected lazily in a single pass."""

    rows: DataFrame
    on: Sequence[str]

    @cached_property
    def ways_by_hash(self) -> dict[int, int]:
        """The number of salt buckets per hot key hash, proportional to its row count. Empty for a small table."""
        if fits_broadcast(self.rows):
            return {}
        n_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        k = min(2 * n_partitions, _MAX_HOT_KEYS)
        top_keys = expr(f"approx_top_k(key, {k}, {_TRACKED_PER_HOT_KEY * k})")
        merge_group = spark_partition_id() % min(
            math.ceil(n_partitions / _MERGE_PARTITIONS), _MERGE_PARTITIONS
        )
        keys = self.rows.select(
            xxhash64(*self.on).alias("key"), merge_group.alias("merger")
        )
        total, counts = 0, Counter()
        for _, partial_total, partial_counts in (
            keys.groupBy("merger").agg(F.count("*"), top_keys).collect()
        ):
            total += partial_total
            counts.update(dict(partial_counts))
        n_buckets = min(_SALT_BUCKETS_PER_PARTITION * n_partitions, _MAX_SALT_BUCKETS)
        return {
            key: math.ceil(n_buckets * count / total)
            for key, count in counts.items()
            if count > max(total / k, 1)
        }

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot. The key columns must have the same data types as in ``rows``."""
        return xxhash64(*self.on).isin(list(self.ways_by_hash))

    @property
    def ways(self) -> Column:
        """The number of salt buckets for a row's key, or 1 if the key is not hot."""
        if not self.ways_by_hash:
            return lit(1)
        bucket_map = expr(
            f"map({', '.join(f'{key}L, {n_buckets}' for key, n_buckets in self.ways_by_hash.items())})"
        )
        return when(self.is_hot, bucket_map[xxhash64(*self.on)]).otherwise(1)


def lookup_join(
    events: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join many events per key to a lookup with few rows per key, salting hot keys if needed.

    Spark broadcasts a lookup within the broadcast threshold, so the events are not shuffled. Otherwise, events with
    hot keys are salted by row hash, and only their lookup rows are replicated. Pass only the required columns, with
    exact duplicates removed. Pass ``hot`` to reuse hot-key detection across joins, or to run it on a table that is
    cheaper to scan than the events, such as their source.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    hot = hot or HotKeys(events, on)
    if fits_broadcast(lookup) or not hot.ways_by_hash:
        return events.join(lookup, list(on), how)

    salted = events.withColumn(
        _SALT, when(hot.is_hot, pmod(F.hash(*events.columns), hot.ways)).otherwise(0)
    )
    cast_lookup = lookup.withColumns(
        {name: col(name).try_cast(events.schema[name].dataType) for name in on}
    )
    replicated = cast_lookup.withColumn(_SALT, explode(sequence(lit(0), hot.ways - 1)))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def prefilter_by_cohort(
    events: DataFrame, cohort: DataFrame, key: str = "patid"
) -> DataFrame:
    """Filter events to the cohort's patients if that can be done without a shuffle.

    This is only an optimisation, and the caller must still join the cohort later: when the cohort is too large to
    broadcast, it is cheaper to aggregate all events first.
    """
    cohort_keys = cohort.select(key)
    return (
        events.join(cohort_keys, key, "left_semi")
        if fits_broadcast(cohort_keys)
        else events
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    by: Sequence[str] = (),
    join_fn: Callable[..., DataFrame] = dimension_join,
) -> DataFrame:
    """Join each row to its group's single summary row. The join is null-safe.

    Pass ``lookup_join`` as ``join_fn`` when the number of groups grows with the row count.
    """
    summary_struct = struct(
        *[name for name in summary.columns if name not in by]
    ).alias(_SUMMARY)
    if by:
        key = struct(*by).alias(_GROUP)
        joined = join_fn(
            df.select("*", key),
            materialize(summary.select(key, summary_struct)),
            [_GROUP],
            "left",
        )
    else:
        joined = df.withColumn(_SUMMARY, summary.select(summary_struct).scalar())
    return joined.select(*df.columns, f"{_SUMMARY}.*")


def join_features(
    spine: DataFrame,
    *feature_dfs: DataFrame,
    on: Sequence[str] = ("patid",),
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join feature tables with at most one row per key to a spine, and fill nulls with ``defaults``."""
    for feature_df in feature_dfs:
        spine = spine.join(feature_df, list(on), "left")
    return spine.fillna(dict(defaults)) if defaults else spine
