"""Running aggregates over groups of any size.

A window function sorts each group in one task. Here the rows are range-partitioned into slices instead, so a large
group spans many tasks. Windows run within a slice, and the carry (the aggregate over the group's other slices) is
joined from a table with at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from cohortmill.functions.values import fill_null
from cohortmill.operators.joins import HotKeys
from cohortmill.runtime import materialize

_SLICE = "_slice"
_ONE_GROUP = "_one_group"
_CARRY = "_carry"
_CARRY_KEY = "_carry_key"


@dataclass(frozen=True)
class Accumulator:
    """An aggregate of a value, with a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_accumulator(value: Column | str) -> Accumulator:
    """Return an accumulator for the sum, which is 0 for an empty frame."""
    return Accumulator(
        value, F.sum, lambda left, right: fill_null(left, 0) + fill_null(right, 0)
    )


def max_accumulator(value: Column | str) -> Accumulator:
    """Return an accumulator for the maximum non-null value, which is null for an empty frame."""
    return Accumulator(value, F.max, greatest)


def min_accumulator(value: Column | str) -> Accumulator:
    """Return an accumulator for the minimum non-null value, which is null for an empty frame."""
    return Accumulator(value, F.min, least)


Accumulators = Mapping[str, Accumulator] | None


class _WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    AFTER = auto()
    OVERALL = auto()

    def window(self, by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        if self is _WindowFrame.OVERALL:
            return Window.partitionBy(*by)
        # Spark evaluates an unbounded-following frame in quadratic time, so reverse the sort order instead.
        direction = asc if self is _WindowFrame.BEFORE else desc
        return (
            Window.partitionBy(*by)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class SortedRows:
    """Rows range-partitioned by group and sort key into materialized slices, for one or more aggregation passes."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[str]
    slices: int

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> "SortedRows":
        """Sort ascending by ``order``, which should be unique within a group. Null is a valid group key.

        Range bounds are sampled, so the slices are materialized to keep them identical across later reads.
        """
        partitioned = df.repartitionByRange(*by, *order).sortWithinPartitions(
            *by, *order
        )
        sliced = materialize(
            partitioned.withColumns(
                {_SLICE: spark_partition_id(), _ONE_GROUP: lit(True)}
            )
        )
        return cls(sliced, by or [_ONE_GROUP], order, len(sliced.inputFiles()))

    @property
    def rows(self) -> DataFrame:
        """The rows with the aggregates added so far, without the internal columns."""
        return self.sliced.drop(_SLICE, _ONE_GROUP)

    def running(
        self,
        before: Accumulators = None,
        after: Accumulators = None,
        overall: Accumulators = None,
    ) -> "SortedRows":
        """Add aggregates over the group's rows strictly before or after the current row, or over the whole group."""
        agg_specs = [
            (name, accumulator, frame)
            for frame, accumulators in zip(_WindowFrame, (before, after, overall))
            for name, accumulator in (accumulators or {}).items()
        ]
        df = self.sliced
        has_multiple_slices = self.slices > 1
        if has_multiple_slices:
            df = df.repartitionById(self.slices, col(_SLICE))
            df = df.join(
                broadcast(self._carries(agg_specs)),
                self._carry_key() == col(_CARRY_KEY),
                "left",
            )

        agg_cols = {}
        for name, accumulator, frame in agg_specs:
            slice_agg = accumulator.aggregate(accumulator.value).over(
                frame.window([*self.by, _SLICE], self.order)
            )
            carry = col(_CARRY)[name] if has_multiple_slices else lit(None)
            if frame is _WindowFrame.OVERALL:
                # A carry over the whole group already includes this slice.
                slice_agg = when(carry.isNull(), slice_agg)
            agg_cols[name] = accumulator.combine(slice_agg, carry)
        return replace(self, sliced=df.withColumns(agg_cols).drop(_CARRY, _CARRY_KEY))

    def _carry_key(self) -> Column:
        return struct(*self.by, _SLICE)

    def _carries(
        self, agg_specs: Sequence[tuple[str, Accumulator, _WindowFrame]]
    ) -> DataFrame:
        """Compute the cross-slice aggregates. Only a slice's first and last groups can span multiple slices."""
        partial_aggs = self.sliced.groupBy(*self.by, _SLICE).agg(
            *[
                accumulator.aggregate(accumulator.value).alias(name)
                for name, accumulator, _ in agg_specs
            ]
        )
        cross_slice_aggs = [
            accumulator.aggregate(name)
            .over(frame.window(self.by, [_SLICE]))
            .alias(name)
            for name, accumulator, frame in agg_specs
        ]
        n_slices = count("*").over(Window.partitionBy(*self.by))
        return (
            partial_aggs.withColumns(
                {_CARRY: struct(*cross_slice_aggs), "_spanned": n_slices}
            )
            .filter(col("_spanned") > 1)
            .select(self._carry_key().alias(_CARRY_KEY), _CARRY)
        )


def running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    before: Accumulators = None,
    after: Accumulators = None,
    overall: Accumulators = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Sort the rows and compute one pass of running aggregates. See ``SortedRows.running``.

    Pass ``hot`` when most groups are small, as when grouping by patient. Only the hot keys are then range-partitioned,
    and all other groups use a regular window.
    """
    if hot is None:
        return SortedRows.of(df, by, order).running(before, after, overall).rows
    single_slice = SortedRows(
        df.filter(~hot.is_hot).withColumn(_SLICE, lit(0)), by, order, slices=1
    )
    non_hot_df = single_slice.running(before, after, overall).rows
    if not hot.ways_by_hash:
        return non_hot_df
    return non_hot_df.unionByName(
        running(df.filter(hot.is_hot), by, order, before, after, overall)
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return running(df, by, order, before={name: sum_accumulator(lit(1))}).withColumn(
        name, col(name) + 1
    )


def get_top_rows(
    df: DataFrame, order: Sequence[Column], n: int, ascending: bool = True
) -> DataFrame:
    """Return the top n rows in the given order, with their rank as ``place``. Each task emits only its local top n."""
    top_rows = df.orderBy(*order, ascending=ascending).limit(n)
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    ranking = top_rows.agg(sort_array(collect_list(entry), ascending).alias("entries"))
    return ranking.select(posexplode("entries.row")).select(
        (col("pos") + 1).alias("place"), "col.*"
    )
