"""Reader for a warehouse release: a directory of tables stored by name."""

from collections.abc import Iterable, Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortmill.functions.values import quoted_col
from cohortmill.sources import filesystem
from cohortmill.sources.delimited import Dialect, TextLayout
from cohortmill.sources.schemas import SCHEMAS

# Paths without a suffix are read as Parquet, matching job output, so one job's output can be another's input release.
_TEXT_SUFFIXES = (".csv", ".txt")
_SUFFIXES = (".parquet", *_TEXT_SUFFIXES, "")


class ReleaseError(ValueError):
    """Raised when a release is missing a required table or column."""


class Release:
    """Tables stored as files or directories at ``<folder>/<name>`` with a .parquet, .csv or .txt suffix."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read only a table's declared columns, to avoid column name collisions in joins.

        Missing columns are omitted rather than filled with nulls, so jobs that depend on them fail fast.
        """
        df = self.whole(name)
        declared_cols = _get_declared_schema(name).names
        return (
            df
            if df.columns == declared_cols
            else df.select([name for name in declared_cols if name in df.columns])
        )

    def whole(self, name: str) -> DataFrame:
        """Read all columns of any table: declared columns first, cast to their types, followed by extra columns."""
        path = self._path(name)
        if path.endswith(_TEXT_SUFFIXES):
            return read_text_table(
                self.spark, path, name, Dialect.of_session(self.spark)
            )
        stored_schema = _read_stored_schema(
            self.spark, path, filesystem.get_modification_time(self.spark, path)
        )
        return _cast_to_declared_schema(
            self.spark.read.schema(stored_schema).parquet(path),
            stored_schema,
            _get_declared_schema(name),
        )

    def code_list(self, name: str) -> DataFrame:
        """Return the code, code_type, label and score columns for the named list in ``ref_lookup``."""
        return self["ref_lookup"].filter(col("list_name") == name).drop("list_name")

    def require(self, required_cols: Mapping[str, Iterable[str]]) -> None:
        """Validate that the required tables and columns exist, raising a ReleaseError that lists all missing ones."""
        missing = [name for name in required_cols if name not in self]
        for name in sorted(required_cols.keys() - set(missing)):
            available_cols = self[name].columns
            missing += [
                f"{name}.{column}"
                for column in required_cols[name]
                if column not in available_cols
            ]
        if missing:
            raise ReleaseError(f"{self.folder} lacks {', '.join(missing)}")

    def fingerprint(self, table_names: Iterable[str]) -> str:
        """Return a short hash that changes when any of the given tables is moved, replaced or appended to."""
        return filesystem.digest(
            filesystem.get_path_signature(self.spark, self._path(name))
            for name in sorted(table_names)
        )

    def _find(self, name: str) -> str | None:
        paths = (f"{self.folder}/{name}{suffix}" for suffix in _SUFFIXES)
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )

    def _path(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise ReleaseError(f"{self.folder} lacks {name}")
        return path


def read_text_table(
    spark: SparkSession, path: str, name: str, dialect: Dialect
) -> DataFrame:
    """Read delimited text using the named table's declared schema, appending extra columns as strings."""
    layout = _detect_text_layout(
        spark,
        str(path),
        name,
        dialect,
        filesystem.get_modification_time(spark, str(path)),
    )
    return _cast_to_declared_schema(
        layout.read(spark, str(path)), layout.schema, _get_declared_schema(name)
    )


def _cast_to_declared_schema(
    df: DataFrame, stored_schema: StructType, declared_schema: StructType
) -> DataFrame:
    if stored_schema == declared_schema:
        return df
    matched_fields = [
        field
        for field in declared_schema
        if field.name in map(str.lower, stored_schema.names)
    ]
    extra_cols = [
        quoted_col(name)
        for name in stored_schema.names
        if name.lower() not in declared_schema.names
    ]
    return df.select(
        *[
            col(field.name).cast(field.dataType).alias(field.name)
            for field in matched_fields
        ],
        *extra_cols,
    )


@lru_cache
def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else StructType()


@lru_cache
def _read_stored_schema(spark: SparkSession, path: str, _modified: int) -> StructType:
    """Read the Parquet schema. This triggers a Spark job, so it is cached until the modification time changes."""
    return spark.read.parquet(path).schema


@lru_cache
def _detect_text_layout(
    spark: SparkSession, path: str, name: str, dialect: Dialect, _modified: int
) -> TextLayout:
    return TextLayout.detect(spark, path, _get_declared_schema(name), dialect)
