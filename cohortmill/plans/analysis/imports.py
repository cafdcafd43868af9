"""Import delimited text files exported by external tools."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.sources.delimited import Dialect
from cohortmill.sources.release import read_text_table
from cohortmill.sources.workspace import Workspace

__all__ = ["external_export_import"]


def external_export_import(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "analytic_set",
    separator: str = ",",
    escape: str = '"',
    null_marker: str = "NA",
) -> DataFrame:
    """Load a file or directory exported by a desktop statistics tool and save it as a typed table.

    Accepts LF or CRLF line endings, matches headers case-insensitively and drops row labels. The output directory
    can then be used as the source for any analysis job.
    """
    df = read_text_table(spark, source, table, Dialect(separator, escape, null_marker))
    return Workspace(spark, output).save(table, df)
