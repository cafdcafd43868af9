"""Select and group patient events by date.

Events are aggregated to one row per patient and day before any window function runs, so window size is bounded by
the number of days, regardless of how many rows a patient has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    least,
    min_by,
    struct,
    unix_date,
    when,
)

from cohortmill.functions.dates import days_between
from cohortmill.functions.values import as_column, flag


def first_row(
    columns: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Build an aggregate that returns the first row as a struct, in ascending order with nulls last."""
    sort_keys = [
        part for key in map(as_column, order_by) for part in (key.isNull(), key)
    ]
    return min_by(struct(*columns), struct(*sort_keys))


def get_first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row in ascending order, nulls last. ``order_by`` should end with a tiebreaker."""
    value_cols = [name for name in df.columns if name not in by]
    return (
        df.groupBy(*by)
        .agg(first_row(value_cols, order_by).alias("_first"))
        .select(*by, "_first.*")
    )


def descending_date_key(date: Column | str) -> Column:
    """Return a sort key that orders dates from latest to earliest."""
    return -unix_date(date)


def join_nearest_event(
    spine: DataFrame,
    anchor_date: Column | str,
    events: DataFrame,
    date: str,
    tie: str,
    earlier_only: bool = False,
    key: str = "patid",
) -> DataFrame:
    """Join each spine row to the patient's event nearest the anchor date. Event columns are null if none matches.

    The lowest ``tie`` value breaks ties, and undated events are only a fallback. With ``earlier_only``, only events
    dated on or before the anchor match. The spine holds index dates or episodes, at most one per patient and day.
    """
    # Aggregating each column separately, rather than as a struct, lets Spark avoid a sort for numeric events.
    event_cols = [
        tie,
        *[name for name in events.columns if name not in (key, date, tie)],
    ]
    daily = events.groupBy(key, date).agg(
        *[min_by(name, tie).alias(name) for name in event_cols]
    )
    daily = daily.select(
        key, col(date).alias("_day"), struct(*event_cols, date).alias("_event")
    )
    timeline = spine.withColumn("_day", as_column(anchor_date)).unionByName(
        daily, allowMissingColumns=True
    )

    day = col("_day")
    is_spine = col("_event").isNull()
    patient_window = Window.partitionBy(key)

    def get_last_dated_event(sort_order: Column) -> Column:
        running_window = patient_window.orderBy(sort_order, is_spine).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return last(when(day.isNotNull(), col("_event")), ignorenulls=True).over(
            running_window
        )

    def build_distance_key(event_col: str) -> Column:
        distance = F.abs(days_between(day, col(event_col)[date]))
        return when(
            distance.isNotNull(),
            struct(distance.alias("days"), col(event_col).alias("event")),
        )

    candidates = {"_earlier": get_last_dated_event(day.asc_nulls_first())}
    nearest = col("_earlier")
    if not earlier_only:
        candidates["_later"] = get_last_dated_event(day.desc_nulls_first())
        candidates["_undated"] = F.max(when(day.isNull(), col("_event"))).over(
            patient_window
        )
        nearest = coalesce(
            least(build_distance_key("_earlier"), build_distance_key("_later"))[
                "event"
            ],
            "_undated",
        )
    matched = timeline.withColumns(candidates).filter(is_spine)
    return matched.withColumn("_chosen", nearest).select(*spine.columns, "_chosen.*")


def assign_episodes(
    patient_days: DataFrame, date: str, max_gap_days: int, key: str = "patid"
) -> DataFrame:
    """Add ``episode`` to a table with one row per patient and day.

    Episodes are numbered from 1. A new one starts when the gap since the previous date exceeds ``max_gap_days``.
    """
    patient_window = Window.partitionBy(key).orderBy(date)
    is_same_episode = days_between(lag(date).over(patient_window), date) <= max_gap_days
    start_flags = patient_days.withColumn("episode", 1 - flag(is_same_episode))
    return start_flags.withColumn(
        "episode", F.sum("episode").over(patient_window).cast("int")
    )
