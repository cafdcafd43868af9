"""Reshape tables between wide and long formats."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cohortmill.functions.values import flag
from cohortmill.runtime import create_small_dataframe

# Default cardinality limit. Above it, a column is assumed to be an ID or free text and is not expanded into columns.
MAX_LEVELS = 1000


def unpivot(
    rows: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    id_cols: Sequence[Column | str] = (),
    name: str = "variable",
    kind: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, with the column name and its ``value`` cast to ``kind``."""
    values = (
        columns
        if isinstance(columns, Mapping)
        else {column: col(column) for column in columns}
    )
    pairs = [
        struct(lit(label).alias(name), value.cast(kind).alias("value"))
        for label, value in values.items()
    ]
    return rows.select(*id_cols, inline(array(*pairs)))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_labelled(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union tables, prepending a label column that identifies each row's source table."""
    return union_all(
        df.select(lit(label).alias(name), "*") for label, df in tables.items()
    )


def complete(
    df: DataFrame, name: str, labels: Iterable[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a row for each label. Rows added for missing labels have 0 in ``count_cols`` and null elsewhere."""
    labels_df = create_small_dataframe(
        df.sparkSession, [{name: label} for label in labels], f"{name} string"
    )
    return labels_df.join(df, name, "left").fillna(0, list(count_cols))


def levels_of(rows: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Return a categorical column's sorted distinct non-null values. Raise if there are more than ``max_levels``."""
    level_rows = (
        rows.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .limit(max_levels + 1)
        .collect()
    )
    if len(level_rows) > max_levels:
        raise ValueError(
            f"{column} has more than {max_levels} levels; group them or raise max_levels"
        )
    return [level for (level,) in level_rows]


def one_hot(rows: DataFrame, column: str, levels: Sequence | None = None) -> DataFrame:
    """Add a 0/1 indicator column ``<column>_is_<level>`` for each level, defaulting to all observed levels.

    Invalid column name characters are replaced with underscores, and colliding names get a numeric suffix.
    """
    used_names = {name.lower() for name in rows.columns}
    indicators = {}
    for level in levels_of(rows, column) if levels is None else levels:
        base_name = name = re.sub(r"[^a-z0-9]", "_", f"{column}_is_{level}".lower())
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        indicators[name] = flag(col(column) == level)
    return rows.withColumns(indicators)


def pivot_aggregates(
    pivot_col: str, value: Column, columns: Mapping[str, str]
) -> list[Column]:
    """Build aggregates for a single-pass pivot. Each output column is the maximum value among rows with its label."""
    return [
        F.max(when(col(pivot_col) == label, value)).alias(name)
        for name, label in columns.items()
    ]
