"""Area deprivation and rurality indices for patient addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, substring, when

from cohortmill.functions.values import flag
from cohortmill.operators.joins import dimension_join, prefilter_by_cohort
from cohortmill.operators.timelines import join_nearest_event
from cohortmill.sources.release import Release

__all__ = ["address_area_indices"]

# FIPS code of the state that the Area Deprivation Index (ADI) ranks refer to.
HOME_STATE = "29"

# ADI ranks by tertile, and the suppression codes for unranked areas (group quarters or too few households).
DEPRIVATION_GROUPS = {
    "low": ["1", "2", "3"],
    "mid": ["4", "5", "6", "7"],
    "high": ["8", "9", "10"],
}
UNRANKED = ["GQ", "GQ-PH", "PH"]

# Code list label for fully rural counties.
RURAL_COUNTY = "Fully FORHP Rural"

AREA_COLUMNS = ["adi_staterank", "adi_staterank_grp", "rural_ruca", "rural_hrsa"]

_BLOCK_GROUP = "fips_block_group_id_2020"
_TRACT = "fips_tract_id_2020"


def address_area_indices(
    spark: SparkSession, source: str, state: str = HOME_STATE
) -> DataFrame:
    """Return the deprivation group and two rurality flags for each in-state address with an ADI rank."""
    release = Release(spark, source)
    addresses = (
        _get_addresses_in_state(release, state)
        .select("addressid", "patid", _BLOCK_GROUP, _TRACT)
        .distinct()
    )
    return with_area_indices(release, addresses).select(
        "addressid", "patid", *AREA_COLUMNS
    )


def with_nearest_address(
    release: Release, df: DataFrame, date: str, state: str = HOME_STATE
) -> DataFrame:
    """Join the in-state address whose start date is nearest to ``date``, dropping patients without one."""
    addresses = _get_addresses_in_state(release, state).select(
        "patid", "addressid", "address_period_start", _BLOCK_GROUP, _TRACT
    )
    nearest = join_nearest_event(
        df,
        date,
        prefilter_by_cohort(addresses, df),
        "address_period_start",
        "addressid",
    )
    return nearest.dropna(subset=["addressid"])


def with_area_indices(release: Release, addresses: DataFrame) -> DataFrame:
    """Add the area index columns, dropping rows whose block group has no ADI rank.

    Conflicting code list entries resolve to the lexicographically greatest rank and the more rural value. Tracts
    default to rural unless listed as urban core; counties default to non-rural unless listed as rural.
    """
    ranked = release.code_list("adi").filter(~col("label").isin(UNRANKED))
    adi_ranks = ranked.groupBy(col("code").alias(_BLOCK_GROUP)).agg(
        F.max("label").alias("adi_staterank")
    )
    tracts = (
        release.code_list("ruca")
        .groupBy(col("code").alias(_TRACT))
        .agg(F.min("score").alias("urban_core"))
    )
    counties = release.code_list("county").groupBy(col("code").alias("county"))
    counties = counties.agg(bool_or(col("label") == RURAL_COUNTY).alias("rural_county"))

    enriched = dimension_join(addresses, adi_ranks, [_BLOCK_GROUP])
    enriched = dimension_join(enriched, tracts, [_TRACT], "left").withColumn(
        "county", substring(_TRACT, 1, 5)
    )
    enriched = dimension_join(enriched, counties, ["county"], "left")
    tertiles = [
        when(col("adi_staterank").isin(ranks), name)
        for name, ranks in DEPRIVATION_GROUPS.items()
    ]
    return enriched.select(
        *addresses.columns,
        "adi_staterank",
        coalesce(*tertiles, lit("NI")).alias("adi_staterank_grp"),
        (1 - flag(col("urban_core") == 1)).alias("rural_ruca"),
        flag(col("rural_county")).alias("rural_hrsa"),
    )


def _get_addresses_in_state(release: Release, state: str) -> DataFrame:
    return release["geocoded_address"].filter(col(_TRACT).startswith(state))
