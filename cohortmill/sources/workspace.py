"""A job's output directory, which stores intermediate tables, reports and results by name."""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.quality import require_unique
from cohortmill.runtime import run_concurrently, new_scratch_path
from cohortmill.sources import filesystem

_LOG = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class Workspace:
    """Named Parquet tables under ``folder``, which defaults to a new scratch path in the shared directory.

    Saving replaces any table of the same name, so an interrupted job is safe to rerun. The previous version is
    retained under ``_superseded``. Downstream steps read the saved table, so executor loss only requires recomputing
    the current step.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        self._may_hold_other_data = bool(folder)

    def path(self, name: str) -> str:
        """Return the table's path. Names must be plain identifiers to prevent path traversal."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name")
        return f"{self.folder}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return the table's output path. Raise FileExistsError if it holds data not written by a job."""
        path = self.path(name)
        claim_marker = f"{self.folder}/_claimed/{name}"
        if self._may_hold_other_data and not filesystem.exists(
            self.spark, claim_marker
        ):
            if filesystem.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by a job; choose another output folder or name"
                )
            filesystem.create_marker(self.spark, claim_marker)
        return path

    def names(self) -> list[str]:
        """Return the names of all fully written tables."""
        entries = filter(
            _TABLE_NAME.fullmatch, filesystem.list_folder(self.spark, self.folder)
        )
        return [
            name
            for name in entries
            if filesystem.exists(self.spark, f"{self.path(name)}/_SUCCESS")
        ]

    def save(self, name: str, df: DataFrame, unique: Sequence[str] = ()) -> DataFrame:
        """Write a table and read it back, validating that the ``unique`` key has no duplicates."""
        filesystem.publish(self.spark, self.claim(name), df.write.parquet)
        _LOG.info("saved %s", self.path(name))
        saved_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        if unique:
            require_unique(saved_df, unique, name)
        return saved_df

    def save_all(
        self, tables: Mapping[str, DataFrame], unique: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Save independent tables concurrently and return the saved DataFrames in input order."""
        writes = [partial(self.save, name, df, unique) for name, df in tables.items()]
        return run_concurrently(self.spark, *writes)

    def load(self, name: str) -> DataFrame:
        """Read a previously saved table."""
        return self.spark.read.parquet(self.path(name))

    def mark_finished(self, name: str, fingerprint: str) -> None:
        """Mark a table as complete and validated for the given input fingerprint.

        The marker name also hashes the table's file names, so losing or replacing a file invalidates it.
        """
        filesystem.create_marker(self.spark, self._marker(name, fingerprint))

    def is_finished(self, name: str, fingerprint: str) -> bool:
        """Return whether the table is marked finished for this input fingerprint and can be reused."""
        return filesystem.exists(self.spark, self._marker(name, fingerprint))

    def _marker(self, name: str, fingerprint: str) -> str:
        files = [
            entry
            for entry in filesystem.list_folder(self.spark, self.path(name))
            if entry.endswith(".parquet")
        ]
        return f"{self.path(name)}/_FINISHED_{filesystem.digest([fingerprint, *files])}"
