"""File export and import for the analytic dataset."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortmill.operators.reshape import union_labelled
from cohortmill.runtime import run_concurrently
from cohortmill.sources.delimited import read_delimited, write_delimited
from cohortmill.sources.filesystem import publish
from cohortmill.sources.release import Release
from cohortmill.sources.workspace import Workspace

__all__ = ["analytic_set_file_roundtrip"]


def analytic_set_file_roundtrip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the analytic dataset as Parquet, CSV and pipe-delimited text, and read each copy back.

    Returns the columns of each copy most prone to corruption in text formats: codes, dates, decimals and free text.
    """
    df = Release(spark, source).whole("analytic_set")
    workspace = Workspace(spark, output)

    def roundtrip_delimited(name: str, separator: str) -> DataFrame:
        publish(
            spark,
            workspace.claim(name),
            partial(write_delimited, df, separator=separator),
        )
        return read_delimited(spark, workspace.path(name), df.schema, separator)

    exports = {
        "parquet": partial(workspace.save, "analytic_set_parquet", df),
        "csv": partial(roundtrip_delimited, "analytic_set_csv", ","),
        "pipe": partial(roundtrip_delimited, "analytic_set_pipe", "|"),
    }
    copies = union_labelled(
        dict(zip(exports, run_concurrently(spark, *exports.values()))), "file_format"
    )
    format_sensitive_cols = [
        "dx_date1",
        "race",
        "age_at_dx_date1",
        "outcome_date",
        "bmi",
        "lgs",
        "rgs",
        "speech",
    ]
    return copies.select("file_format", "patid", *format_sensitive_cols)
