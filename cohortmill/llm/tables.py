"""Spark utilities shared by the operators: text input, checkpointing, bounded sampling and per-worker caching."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from cohortmill.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Built = TypeVar("Built")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text``, so other input columns cannot collide with an operator's own."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, letting Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest key hashes. Most other rows are filtered out before any shuffle."""
    hash_fraction = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    return (
        df.filter(hash_fraction < (1.1 * size + 100) / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(size)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a function that lazily builds and caches ``factory(source)`` on each Python worker.

    The object is built once per worker and lives as long as the broadcast does there, so tasks reuse its caches.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build
