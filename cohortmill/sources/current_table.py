"""A versioned table that stores a new snapshot for each load."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources import filesystem


class SnapshotTable:
    """A single-writer Parquet table with atomic, idempotent updates.

    Each update writes a new snapshot and commits it with an empty marker file named after the load. A failure before
    the commit leaves the previous snapshot current. Old snapshots are retained so that in-flight reads can finish.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def loads(self) -> list[str]:
        """Return the names of the applied loads, oldest first."""
        markers = filesystem.list_folder(self.spark, f"{self.folder}/applied")
        return [marker.partition("-")[2] for marker in markers]

    def read(self) -> DataFrame | None:
        """Return the current snapshot, or None before the first load."""
        return self._read(len(self.loads()))

    def apply(
        self, load_name: str, update_fn: Callable[[DataFrame | None], DataFrame]
    ) -> None:
        """Commit ``update_fn(current snapshot)`` as a new version, unless this load has already been applied."""
        if not re.fullmatch(r"[\w.-]+", load_name):
            raise ValueError(f"{load_name!r} is not a valid load name")
        applied_loads = self.loads()
        if load_name in applied_loads:
            return
        version = len(applied_loads) + 1
        filesystem.publish(
            self.spark,
            self._copy(version),
            update_fn(self._read(version - 1)).write.parquet,
        )
        filesystem.create_marker(
            self.spark, f"{self.folder}/applied/{version:010d}-{load_name}"
        )

    def _read(self, version: int) -> DataFrame | None:
        return self.spark.read.parquet(self._copy(version)) if version else None

    def _copy(self, version: int) -> str:
        return f"{self.folder}/version-{version:010d}"
