"""Tests for the generic operators, using data small enough to verify by hand or in pandas."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    min_by,
    nullif,
    spark_partition_id,
    when,
)

from cohortmill.models import blocks
from cohortmill.operators import joins, quality, sampling
from cohortmill.operators.baseline_table import baseline_table
from cohortmill.operators.describe import crosstab, equal_bins
from cohortmill.operators.disclosure import (
    DisclosureError,
    require_releasable,
    suppress_small_cells,
)
from cohortmill.operators.joins import join_group_summary, lookup_join
from cohortmill.operators.ordered import (
    max_accumulator,
    min_accumulator,
    with_row_number,
    running,
    sum_accumulator,
)
from cohortmill.operators.quantiles import compute_quantiles
from cohortmill.operators.reshape import MAX_LEVELS, levels_of, one_hot
from cohortmill.operators.timelines import (
    get_first_per_group,
    join_nearest_event,
    assign_episodes,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_close,
    parse_date,
    to_indexed_pandas,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def skewed(spark):
    """Return 6,000 skewed rows: a third have key 0 and about a tenth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 != 0, col("id") % 500)
    return spark.range(6000).select(
        "id", key.alias("key"), nullif(F.hash("id") % 9, lit(0)).alias("value")
    )


def get_max_partition_fraction(df) -> float:
    fractions = to_indexed_pandas(
        df.withColumn("task", spark_partition_id())
    ).task.value_counts(normalize=True)
    return fractions.max()


def test_running_aggregates_match_pandas(skewed, either_plan):
    accumulators = {
        "before": {"sum": sum_accumulator("value"), "max": max_accumulator("value")},
        "after": {"min": min_accumulator("value")},
    }
    actual = to_indexed_pandas(
        running(
            skewed,
            ["key"],
            ["id"],
            **accumulators,
            overall={"all": sum_accumulator("value")},
        ),
        "id",
    )
    for _, group in actual.groupby("key", dropna=False):
        assert_close(group["sum"], group.value.fillna(0).cumsum().shift(fill_value=0))
        assert_close(group["max"], group.value.cummax().ffill().shift())
        assert_close(group["min"][::-1], group.value[::-1].cummin().ffill().shift())
        assert_close(group["all"], group.value.sum())


def test_running_aggregates_are_unchanged_when_only_hot_keys_are_split(
    spark, skewed, either_plan
):
    accumulators = (
        {"sum": sum_accumulator("value")},
        {"min": min_accumulator("value")},
        {"all": sum_accumulator("value")},
    )
    hot_keys = joins.HotKeys(skewed, ["key"])
    with settings(spark, LARGE_DATA_SETTINGS):
        assert len(hot_keys.ways_by_hash) == 2
    expected, actual = (
        collect_sorted_rows(running(skewed, ["key"], ["id"], *accumulators, hot=keys))
        for keys in (None, hot_keys)
    )
    assert actual == expected


def test_row_numbering_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            get_max_partition_fraction(
                with_row_number(skewed, ["key"], ["id"], "number")
            )
            < 0.2
        )


def test_quantiles_are_exact(skewed, either_plan):
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "greatest": 1}
    actual = to_indexed_pandas(
        compute_quantiles(skewed, "id", probabilities, ["key"]), "key"
    )
    expected = (
        to_indexed_pandas(skewed)
        .groupby("key", dropna=False)
        .id.apply(lambda ids: np.quantile(ids, list(probabilities.values())))
    )
    assert_close(actual, list(expected))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_plan, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d"), (999, "e")], "key int, label string"
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**5, True), (10, False)])
def test_dimension_is_broadcast_only_if_actual_size_is_within_limit(
    spark, skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "_LARGEST_DIMENSION_BYTES", limit)
    overestimated_df = spark.range(10**5).toDF("key").where("key < 3")
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = joins.dimension_join(skewed, overestimated_df, ["key"])
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(overestimated_df, "key")
        )
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(500).toDF("key")
    with settings(spark, LARGE_DATA_SETTINGS):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(lookup_join(skewed, lookup_df, ["key"], "left"))
            < 0.22
        )


def test_join_group_summary_is_null_safe(skewed, either_plan):
    actual = to_indexed_pandas(
        join_group_summary(skewed, skewed.groupBy("key").count(), ["key"])
    )
    assert list(actual["count"]) == list(
        actual.groupby("key", dropna=False).id.transform("size")
    )


def test_block_summaries_merge_in_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    with settings(spark, LARGE_DATA_SETTINGS), blocks.cached_blocks(
        spark.range(0, 100, numPartitions=20)
    ) as id_blocks:
        assert id_blocks.summarise(lambda block: {"sum": block.sum()}) == {"sum": 4950}


def test_first_per_group_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", 5, 3), ("a", 5, 2), ("b", None, 9)],
        "k string, x int, id int",
    )
    assert collect_sorted_rows(get_first_per_group(df, ["k"], ["x", "id"])) == [
        ("a", 5, 2),
        ("b", None, 9),
    ]


def test_join_nearest_event(spark):
    offsets = {
        "tie": [(7, -2), (3, 2), (9, 2)],
        "same_day": [(5, 0), (1, 1)],
        "undated": [(8, None), (4, None)],
    }
    offsets |= {"far": [(2, None), (6, 4000)], "none": []}
    events = [
        (p, i, None if d is None else parse_date("2020-06-01", d))
        for p, patient_offsets in offsets.items()
        for i, d in patient_offsets
    ]
    events = spark.createDataFrame(events, "patid string, id int, date date")
    spine_df = spark.createDataFrame(
        [(patid, parse_date("2020-06-01")) for patid in offsets],
        "patid string, anchor date",
    )

    def get_nearest_event_ids(**options) -> list:
        event_id_by_patient = dict(
            collect_sorted_rows(
                join_nearest_event(spine_df, "anchor", events, "date", "id", **options),
                "patid",
                "id",
            )
        )
        return [event_id_by_patient[patid] for patid in offsets]

    assert get_nearest_event_ids() == [3, 5, 4, 6, None]
    assert get_nearest_event_ids(earlier_only=True) == [7, 5, None, None, None]


def test_new_episode_starts_only_when_gap_exceeds_211_days(spark):
    events_df = spark.createDataFrame(
        [("a", parse_date("2020-01-01", n)) for n in (0, 211, 422, 634)],
        "patid string, date date",
    )
    assert [
        episode
        for *_, episode in collect_sorted_rows(assign_episodes(events_df, "date", 211))
    ] == [1, 1, 1, 2]


def test_small_cells_are_protected_by_complementary_suppression(spark):
    counts = {
        "lone": [10, 11, 11],
        "enough": [5, 6, 40],
        "clear": [11, 33],
        "tiny": [3],
    }
    cells = [
        (name, label, n)
        for name, group_counts in counts.items()
        for label, n in zip("abc", group_counts)
    ]
    cells = spark.createDataFrame(cells, "name string, label string, n int")
    suppressed_df = suppress_small_cells(cells, "n", ["name"], "label")
    assert collect_sorted_rows(
        suppressed_df.dropna(how="all", subset=["n", "pct"]), "name", "label", "n"
    ) == [
        *[
            ("clear", "a", 11),
            ("clear", "b", 33),
            ("enough", "c", 40),
            ("lone", "c", 11),
        ]
    ]
    require_releasable(suppressed_df, "n")
    with pytest.raises(DisclosureError):
        require_releasable(cells, "n")


def test_grain_checks_raise_without_leaking_patient_ids(spark):
    df = spark.createDataFrame([("P1",), ("P1",), ("P2",)], "patid string")
    with pytest.raises(quality.GrainError) as exc_info:
        quality.require_unique(df, ["patid"], "cohort")
    assert "P1" not in str(exc_info.value)
    quality.require_same_keys(df, df, ["patid"], "cohort")
    for modified_df in (df.distinct(), df.replace("P2", "P3")):
        with pytest.raises(quality.GrainError):
            quality.require_same_keys(df, modified_df, ["patid"], "cohort")


def test_step_counts_include_empty_steps(spark):
    df = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("a", "2"), ("b", None)], "patid string, visit string"
    )
    counts_df = quality.count_by_step({"all": df, "none": df.limit(0)}, "visit")
    assert collect_sorted_rows(counts_df) == [("all", 2, 2, 4), ("none", 0, 0, 0)]


def test_one_hot_avoids_column_name_collisions(spark):
    encoded_df = one_hot(
        spark.createDataFrame([("UN",), ("un",), ("a.b",), (None,)], "race string"),
        "race",
    )
    assert encoded_df.columns == ["race", "race_is_un", "race_is_a_b", "race_is_un_2"]
    assert collect_sorted_rows(encoded_df) == [
        (None, 0, 0, 0),
        ("UN", 1, 0, 0),
        ("a.b", 0, 1, 0),
        ("un", 0, 0, 1),
    ]


def test_levels_of_enforces_cardinality_limit(spark):
    with pytest.raises(ValueError, match="levels"):
        levels_of(spark.range(MAX_LEVELS + 1), "id")
    assert levels_of(spark.range(1100), "id", max_levels=1100) == list(range(1100))


def test_crosstab_has_no_cardinality_limit(spark):
    cells = to_indexed_pandas(
        crosstab(spark.range(1100).withColumn("half", col("id") % 2), "half", "id")
    )
    assert (len(cells), cells.n.sum()) == (2200, 1100)


@pytest.mark.parametrize("weight", [None, "w"])
def test_standard_deviation_is_numerically_stable_for_large_values(spark, weight):
    df = spark.range(5000).selectExpr("1e9 + randn(1) AS x", "double(1 + id % 3) AS w")
    pdf = to_indexed_pandas(df)
    variance = (
        np.cov(pdf.x - 1e9, ddof=0, aweights=pdf.w if weight else None) * 5000 / 4999
    )
    assert_close(
        baseline_table(df, ["x"], [], {"all": lit(True)}, weight).first().sd,
        np.sqrt(variance),
        1e-6,
    )


def test_equal_bins_include_empty_bins_and_max_value(spark):
    df = spark.createDataFrame([(0,), (1,), (9,), (None,)], "x int")
    assert collect_sorted_rows(equal_bins(df, "x", 3)) == [
        (0, 3, 2),
        (3, 6, 0),
        (6, 9, 1),
    ]


def test_sample_depends_on_seed_but_not_partitioning(skewed):
    sample = collect_sorted_rows(sampling.sample_rows(skewed, "id", 5, seed=1))
    assert len(set(sample)) == 5 and set(sample) <= set(collect_sorted_rows(skewed))
    assert (
        collect_sorted_rows(
            sampling.sample_rows(skewed.repartition(3), "id", 5, seed=1)
        )
        == sample
    )
    assert collect_sorted_rows(sampling.sample_rows(skewed, "id", 5, seed=2)) != sample


def test_random_order_selects_first_row_uniformly_across_seeds(spark):
    draws_df = spark.range(200_000).select(
        (col("id") % 10).alias("row"), floor(col("id") / 10).alias("seed")
    )
    first_rows_df = draws_df.groupBy("seed").agg(
        min_by("row", sampling.random_order("row", col("seed"))).alias("row")
    )
    assert_close(
        to_indexed_pandas(first_rows_df).row.value_counts(), [2000] * 10, absolute=150
    )


def test_permuted_column_keeps_values_and_is_uncorrelated_with_original(skewed):
    permuted = to_indexed_pandas(
        sampling.with_permuted_columns(skewed, "id", ["id"], 1).select(
            "id", col("shuffled.id").alias("other")
        )
    )
    assert sorted(permuted.other) == list(range(6000))
    assert abs(permuted.id.corr(permuted.other)) < 0.05
