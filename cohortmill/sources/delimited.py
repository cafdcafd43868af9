"""Lossless reading and writing of delimited text files with a header row.

Quoting follows RFC 4180. Nulls are written as empty fields, and empty strings as a pair of quotes.
"""

import csv
import uuid
from dataclasses import dataclass, fields, replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cohortmill.functions.values import any_of, quoted_col

# Prefix of the session settings that override dialect detection, such as spark.cohortmill.text.null_marker.
DIALECT_SETTINGS = "spark.cohortmill.text."

_COMMON_SEPARATORS = ",|\t;"
_COMMON_NULL_MARKER = "NA"
_ROW_LABEL = "_row_label"
_SAMPLE_LINE_COUNT = 1000

_DIALECT = {
    "header": True,
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write one delimited file per partition to a new directory, each with a header."""
    rows.write.csv(
        path, sep=separator, lineSep="\n", escape='"', emptyValue='""', **_DIALECT
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = ",",
    line_end: str = "\n",
    null_marker: str | None = None,
    escape: str = '"',
    check_header: bool = True,
) -> DataFrame:
    """Read delimited files, by default validating headers against ``schema``. Without a schema, infer the types.

    Set ``null_marker`` for files that encode nulls as a string, such as NA. Values may contain line breaks, so files
    are not splittable and each is read by a single task. Store large tables as multiple files.
    """
    # Spark parses the null marker as null even when quoted, so default to a random string that won't occur in the data.
    null_marker = null_marker or uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=not check_header,
        escape=escape,
        charToEscapeQuoteEscaping=escape,
        mode="FAILFAST",
        sep=separator,
        lineSep=line_end,
        multiLine=True,
        nullValue=null_marker,
        emptyValue="",
        **_DIALECT,
    )


@dataclass(frozen=True)
class Dialect:
    """CSV dialect of an external file. Options set to None are auto-detected; an empty null marker disables it."""

    separator: str | None = None
    escape: str | None = None
    null_marker: str | None = None

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Dialect":
        """Build a dialect from the session config, leaving unset options as None."""
        return cls(
            *(
                spark.conf.get(DIALECT_SETTINGS + field.name, None)
                for field in fields(cls)
            )
        )


@dataclass(frozen=True)
class TextLayout:
    """Schema and parsing options for a file, or a directory of files in the same format."""

    schema: StructType
    dialect: Dialect
    line_end: str = "\n"
    has_row_labels: bool = False

    @classmethod
    def detect(
        cls,
        spark: SparkSession,
        path: str,
        declared_schema: StructType,
        dialect: Dialect,
    ) -> "TextLayout":
        """Infer the layout from the header and first record. Undeclared columns are read as strings.

        An empty or missing first header field indicates row labels. A missing field also implies backslash-escaped
        quotes. NA is treated as null if the header is quoted or if NA appears in a non-string column.
        """
        lines = [
            f"{line}\n"
            for (line,) in spark.read.text(path, lineSep="\n").head(_SAMPLE_LINE_COUNT)
        ]
        if not lines:
            return cls(declared_schema, Dialect(",", '"'))
        separator = dialect.separator or max(_COMMON_SEPARATORS, key=lines[0].count)
        header, *sample_records = _parse_first_records(
            lines, separator, dialect.escape or '"'
        )
        is_ragged = any(len(record) != len(header) for record in sample_records)
        escape = dialect.escape or ("\\" if is_ragged else '"')
        header, *sample_records = _parse_first_records(lines, separator, escape)

        declared_types = {field.name: field.dataType for field in declared_schema}
        column_names = header if header[0] else header[1:]
        layout = cls(
            StructType(
                [
                    StructField(name, declared_types.get(name.lower(), StringType()))
                    for name in column_names
                ]
            ),
            Dialect(separator, escape, dialect.null_marker),
            "\r\n" if lines[0].endswith("\r\n") else "\n",
            not header[0]
            or any(len(record) == len(column_names) + 1 for record in sample_records),
        )
        if dialect.null_marker is None and (
            lines[0].startswith('"') or layout._has_marked_values(spark, path)
        ):
            return replace(
                layout, dialect=Dialect(separator, escape, _COMMON_NULL_MARKER)
            )
        return layout

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the data using this layout, dropping the row label column if present."""
        schema = StructType(
            [StructField(_ROW_LABEL, StringType())] * self.has_row_labels
            + self.schema.fields
        )
        options = {
            **vars(self.dialect),
            "line_end": self.line_end,
            "check_header": not self.has_row_labels,
        }
        return read_delimited(spark, path, schema, **options).drop(_ROW_LABEL)

    def _has_marked_values(self, spark: SparkSession, path: str) -> bool:
        string_layout = replace(
            self,
            schema=StructType(
                [StructField(name, StringType()) for name in self.schema.names]
            ),
        )
        na_conditions = [
            quoted_col(field.name) == _COMMON_NULL_MARKER
            for field in self.schema
            if field.dataType != StringType()
        ]
        return (
            not string_layout.read(spark, path).filter(any_of(na_conditions)).isEmpty()
        )


def _parse_first_records(
    lines: list[str], separator: str, escape: str
) -> list[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), sum(map(len, lines))))
    return list(
        islice(
            csv.reader(
                lines, delimiter=separator, escapechar=None if escape == '"' else escape
            ),
            2,
        )
    )
