"""Single imputation: stratified, time series and k-nearest neighbours."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from cohortmill.functions.dates import days_between
from cohortmill.functions.values import flag, fill_null
from cohortmill.operators.joins import HotKeys, join_group_summary, lookup_join
from cohortmill.operators.ordered import (
    max_accumulator,
    min_accumulator,
    running,
    sum_accumulator,
)
from cohortmill.operators.quantiles import (
    distribution,
    mean,
    mode,
    quantile,
    value_counts,
)
from cohortmill.runtime import materialize

_STATISTICS = {"mean": mean, "median": lambda: quantile(0.5), "mode": mode}


def compute_stratum_statistics(
    df: DataFrame, column: str, strata: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    """Compute a column's statistics per stratum. ``statistics`` maps output names to 'mean', 'median' or 'mode'.

    Null is a valid stratum value. A stratum with no observed values falls back to the overall statistic.
    """
    counts = df.groupBy(*strata, column).count()
    # Also count every value under a null scope, which represents the whole table.
    scoped = counts.withColumn("scope", explode(array(struct(*strata), lit(None))))
    summarise = distribution if "median" in statistics.values() else value_counts
    stats_struct = struct(
        *[_STATISTICS[stat]().alias(name) for name, stat in statistics.items()]
    ).alias("own")
    scope_stats = materialize(
        summarise(scoped, column, ["scope"], "count").groupBy("scope").agg(stats_struct)
    )
    overall_stats = scope_stats.filter(col("scope").isNull()).select("own").scalar()
    all_strata = df.select(struct(*strata).alias("scope")).distinct()
    filled = all_strata.join(scope_stats, "scope", "left").withColumn(
        "own", coalesce("own", overall_stats)
    )
    return filled.select("scope.*", "own.*")


def impute_by_stratum(
    df: DataFrame, strata: Sequence[str], strategies: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Add imputed copies of columns. ``strategies`` maps each source column to ``{output name: statistic}``."""
    imputed = df
    for column, statistics in strategies.items():
        imputed = join_group_summary(
            imputed, compute_stratum_statistics(df, column, strata, statistics), strata
        )
        imputed = imputed.withColumns(
            {name: coalesce(column, name) for name in statistics}
        )
    return imputed


def fill_nulls_from_lookup(
    df: DataFrame, lookup: DataFrame, column: str, key: str = "patid"
) -> DataFrame:
    """Fill a column's nulls from a lookup table with one value per key. Only rows with a null are joined."""
    null_rows = df.filter(col(column).isNull()).drop(column)
    return df.dropna(subset=[column]).unionByName(
        null_rows.join(lookup.select(key, column), key, "left")
    )


def impute_time_series(
    df: DataFrame, column: str, date_col: str, tiebreaker: str, key: str = "patid"
) -> DataFrame:
    """Impute nulls in each patient's time series by forward fill and by linear interpolation.

    ``<column>_locf`` carries the last observation forward. ``<column>_linear`` interpolates by days between the
    previous and next observations, and takes their mean if they share a date.
    """
    observation = when(col(column).isNotNull(), struct(date_col, tiebreaker, column))
    dated = df.dropna(subset=[date_col])
    before = {"_last": max_accumulator(observation)}
    after = {"_next": min_accumulator(observation)}
    with_neighbours = running(
        dated, [key], [date_col, tiebreaker], before, after, hot=HotKeys(dated, [key])
    )
    prev, next_ = col("_last"), col("_next")
    fraction = try_divide(
        days_between(prev[date_col], date_col),
        days_between(prev[date_col], next_[date_col]),
    )
    interpolated = prev[column] + (next_[column] - prev[column]) * fill_null(
        fraction, 0.5
    )
    return with_neighbours.select(
        *df.columns,
        coalesce(column, prev[column]).alias(f"{column}_locf"),
        coalesce(column, interpolated).alias(f"{column}_linear"),
    )


def compute_knn_means(
    df: DataFrame,
    target: str,
    numeric: str,
    categorical: Sequence[str],
    k: int = 5,
    key: str = "patid",
) -> DataFrame:
    """For each row with a null target, compute ``imputed``: the mean over its exact k nearest complete rows.

    Also returns ``n_donors`` and ``max_distance``. The metric is Gower distance scaled by the numeric column's range:
    the absolute numeric difference, plus the range for each categorical mismatch. Features that are null in the
    recipient contribute zero, and ties are broken by the lowest key.

    Blocking avoids a pairwise comparison. For each subset of the categorical columns, the donors that match a
    recipient on that subset form a pool. A true neighbour is among the k numerically closest in the pool for the
    columns it matches on, since any donor ranked ahead of it there also ranks ahead of it overall. It is therefore
    enough to consider k donors per pool and search direction.
    """
    features = [numeric, *categorical]
    numeric_range = df.agg(F.max(numeric) - F.min(numeric)).first()[0] or 1
    recipients = df.filter(col(target).isNull()).select(key, *features)
    donors = _limit_per_group(
        df.select(key, target, *features).dropna(), features, key, k
    )
    pairs = _find_candidate_donors(
        recipients.select(*features).distinct(), donors, numeric, categorical, key, k
    )

    recipient = col("receiver")
    donor = col("donor")
    mismatches = sum(flag(recipient[name] != donor[name]) for name in categorical)
    distance = (
        fill_null(F.abs(recipient[numeric] - donor[numeric]), 0)
        + numeric_range * mismatches
    )
    candidate = struct(
        distance.alias("distance"),
        donor[key].alias("key"),
        donor[target].alias("value"),
    )
    nearest = pairs.groupBy("receiver").agg(
        F.slice(sort_array(collect_set(candidate)), 1, k).alias("nearest")
    )
    means = nearest.select(
        "receiver.*",
        (
            aggregate("nearest.value", lit(0.0), lambda acc, x: acc + x)
            / size("nearest")
        ).alias("imputed"),
        size("nearest").alias("n_donors"),
        array_max("nearest.distance").alias("max_distance"),
    )
    return (
        join_group_summary(recipients, means, features, lookup_join)
        .drop(*features)
        .fillna({"n_donors": 0})
    )


def _limit_per_group(
    df: DataFrame, by: Sequence[str], order_col: str, k: int
) -> DataFrame:
    """Keep at most k rows per group. Spark applies this limit in every task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_col))
    return df.withColumn("_place", row_number).filter(col("_place") <= k).drop("_place")


def _find_candidate_donors(
    profiles: DataFrame,
    donors: DataFrame,
    numeric: str,
    categorical: Sequence[str],
    key: str,
    k: int,
) -> DataFrame:
    """Pair each ``receiver`` profile with the k closest ``donor`` rows per pool and search direction."""

    def assign_pools(df: DataFrame, role: str, directions: Column) -> DataFrame:
        # In a pool key, null marks an ignored categorical column. Direction 0 ignores the numeric column.
        choices = [
            (col(name).cast("string"), lit(None).cast("string")) for name in categorical
        ]
        pool_keys = array_distinct(
            array(*[md5(to_json(array(*subset))) for subset in product(*choices)])
        )
        exploded = df.withColumn("pool", explode(pool_keys)).withColumn(
            "direction", explode(directions)
        )
        position = fill_null(col(numeric) * col("direction"), 0)
        return exploded.select(
            "pool",
            "direction",
            position.alias("position"),
            struct(*df.columns).alias(role),
        )

    by = ["pool", "direction"]
    candidates = assign_pools(donors, "donor", lit([-1, 0, 1])).withColumn(
        "tie", col("donor")[key]
    )
    queries = assign_pools(
        profiles,
        "receiver",
        when(col(numeric).isNull(), lit([0])).otherwise(lit([-1, 1])),
    )
    # Recipients have a null tiebreaker, so they sort before donors at the same position.
    combined = _limit_per_group(candidates, [*by, "position"], "tie", k).unionByName(
        queries, allowMissingColumns=True
    )
    is_donor = col("donor").isNotNull()
    ranked = materialize(
        running(
            combined,
            by,
            ["position", "tie"],
            before={"rank": sum_accumulator(flag(is_donor))},
        )
    )
    donor_ranks = explode(sequence("rank", col("rank") + (k - 1))).alias("rank")
    recipients = ranked.filter(~is_donor).select(*by, donor_ranks, "receiver")
    return lookup_join(
        recipients, ranked.filter(is_donor).select(*by, "rank", "donor"), [*by, "rank"]
    )
