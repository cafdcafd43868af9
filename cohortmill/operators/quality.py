"""Data quality checks and metrics: duplicates, attrition and missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    length,
    lit,
    pmod,
    row_number,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from cohortmill.functions.values import any_of, flag, quoted_col, fill_null
from cohortmill.operators.joins import join_group_summary, lookup_join
from cohortmill.operators.reshape import complete, unpivot, union_labelled

_DIGEST = ["_digest0", "_digest1"]


class GrainError(ValueError):
    """Raised when a table has duplicate keys or has unexpectedly gained or lost rows."""


def require_unique(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise ``GrainError`` on duplicate keys. The message reports only a count, to keep patient IDs out of logs."""
    duplicate_keys = df.groupBy(*key_cols).count().filter(col("count") > 1)
    if not duplicate_keys.isEmpty():
        raise GrainError(
            f"{table_name}: {duplicate_keys.count()} values of ({', '.join(key_cols)}) come more than once"
        )


def require_same_keys(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str], table_name: str
) -> None:
    """Raise ``GrainError`` unless every key has the same row count in ``before`` and ``after``."""
    deltas = before.select(*key_cols, lit(-1).alias("change")).union(
        after.select(*key_cols, lit(1))
    )
    changed = (
        deltas.groupBy(*key_cols)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    if not changed.isEmpty():
        raise GrainError(
            f"{table_name}: {changed.count()} values of ({', '.join(key_cols)}) were dropped or repeated"
        )


def count_by_step(
    steps: Mapping[str, DataFrame], visit_col: str | None = None
) -> DataFrame:
    """Count patients and rows in each step table, plus distinct visits if ``visit_col`` is given."""
    grain = ["patid", visit_col] if visit_col else ["patid"]
    combined = union_labelled(
        {name: df.select(*grain) for name, df in steps.items()}, "step"
    )
    counts = combined.groupBy("step", *grain).agg(count("*").alias("n_rows"))
    sum_cols = ["n_rows"]
    if visit_col:
        sum_cols = ["n_visits", "n_rows"]
        per_patient = counts.groupBy("step", "patid")
        counts = per_patient.agg(
            count(visit_col).alias("n_visits"), F.sum("n_rows").alias("n_rows")
        )
    totals = counts.groupBy("step").agg(
        count("*").alias("n_patients"), *[F.sum(c).alias(c) for c in sum_cols]
    )
    return complete(totals, "step", steps, ["n_patients", *sum_cols])


def split_by_value(
    df: DataFrame, column: str, values: Sequence
) -> dict[str, DataFrame]:
    """Return one filtered DataFrame per value, keyed by ``<column>=<value>`` for use in ``count_by_step``."""
    return {f"{column}={value}": df.filter(col(column) == value) for value in values}


def compute_attrition(visits: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the visits and patients remaining after each successive rule, in one pass. Expects one row per visit."""
    n_passed = coalesce(
        *[when(flag(rule) == 0, i) for i, rule in enumerate(rules.values())],
        lit(len(rules)),
    )
    remaining_cols = [f"left_{step}" for step in range(len(rules) + 1)]
    per_patient = (
        visits.select("patid", n_passed.alias("passed"))
        .groupBy("patid")
        .agg(
            *[
                count_if(col("passed") >= step).alias(name)
                for step, name in enumerate(remaining_cols)
            ]
        )
    )
    step_summaries = [
        struct(
            lit(step).alias("step"),
            lit(rule).alias("rule"),
            fill_null(F.sum(remaining_cols[step]), 0).alias("visits"),
            count_if(col(remaining_cols[step]) > 0).alias("patients"),
            fill_null(
                F.sum(remaining_cols[step - 1]) - F.sum(remaining_cols[step]), 0
            ).alias("visits_lost"),
        )
        for step, rule in enumerate(rules, start=1)
    ]
    return per_patient.agg(array(*step_summaries).alias("lines")).select(
        inline("lines")
    )


def count_duplicates(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Return a single row counting rows, distinct rows, distinct facts (ignoring the row ID) and patients.

    Facts are compared by a 128-bit digest to avoid shuffling wide rows. Patients are counted in an earlier pass
    with map-side aggregation, so patient IDs do not have to be shuffled with the digests.
    """
    fact_cols = [quoted_col(name) for name in df.columns if name != row_id]
    profile = _profile_group_sizes(df, fact_cols)
    # xxhash64 skips nulls, so include each column's null indicator in the hash.
    hash_inputs = [part for column in fact_cols for part in (column, column.isNull())]
    digest = [
        xxhash64(lit(seed), *hash_inputs).alias(name)
        for seed, name in enumerate(_DIGEST)
    ]
    if row_id and profile.facts_spread_evenly:
        counts = _flag_first_occurrences(df.select(*digest, row_id), row_id)
    else:
        # count_distinct costs a second shuffle but avoids skew from heavily duplicated facts.
        versions = count_distinct(row_id) if row_id else lit(1)
        counts = df.groupBy(*digest).agg(
            versions.alias("versions"), lit(1).alias("facts")
        )
    totals = {
        "n_rows": profile.n_rows,
        "n_distinct_rows": F.sum("versions"),
        "n_distinct_facts": F.sum("facts"),
        "n_patients": profile.n_patients,
        "n_repeat_patients": profile.n_repeat_patients,
        "max_rows_per_patient": profile.max_rows_per_patient,
    }
    return counts.agg(
        *[lit(total).cast("bigint").alias(name) for name, total in totals.items()]
    ).fillna(0)


def _profile_group_sizes(df: DataFrame, fact_cols: Sequence[Column]) -> Row:
    """In one pass, count patients and check that shuffling by fact keeps partitions within twice the mean size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(
        "patid", pmod(xxhash64(*fact_cols), num_partitions).alias("bucket")
    )
    group_sizes = keys.groupingSets([["patid"], ["bucket"]], "patid", "bucket").agg(
        count("*").alias("rows")
    )
    rows_per_patient = when(col("bucket").isNull(), col("rows"))
    rows_per_bucket = when(col("bucket").isNotNull(), col("rows"))
    return group_sizes.agg(
        F.sum(rows_per_patient).alias("n_rows"),
        count(rows_per_patient).alias("n_patients"),
        count_if(rows_per_patient > 1).alias("n_repeat_patients"),
        F.max(rows_per_patient).alias("max_rows_per_patient"),
        (F.max(rows_per_bucket) <= 2 * F.sum(rows_per_bucket) / num_partitions).alias(
            "facts_spread_evenly"
        ),
    ).first()


def _flag_first_occurrences(df: DataFrame, row_id: str) -> DataFrame:
    """Flag the first row per fact (``facts``) and per non-null ID within a fact (``versions``), in one shuffle."""
    fact_window = Window.partitionBy(*_DIGEST).orderBy(asc_nulls_first(row_id))
    is_new_id = ~col(row_id).eqNullSafe(lag(row_id).over(fact_window))
    return df.select(
        flag(is_new_id).alias("versions"),
        flag(row_number().over(fact_window) == 1).alias("facts"),
    )


def find_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Return the IDs and keys of rows whose key occurs under multiple IDs, with ``n_copies`` and ``first_id``."""
    distinct = df.select(row_id, *key_cols).distinct()
    groups = distinct.groupBy(*key_cols).agg(
        count("*").alias("n_copies"), F.min(row_id).alias("first_id")
    )
    return join_group_summary(
        distinct, groups.filter(col("n_copies") > 1), key_cols, lookup_join
    ).dropna(subset=["n_copies"])


def complete_cases(df: DataFrame) -> DataFrame:
    """Return the rows that contain no nulls."""
    return df.filter(~any_of(quoted_col(name).isNull() for name in df.columns))


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column. The ``*`` entry counts the rows that listwise deletion would drop."""
    null_checks = {name: quoted_col(name).isNull() for name in df.columns}
    null_checks["*"] = any_of(list(null_checks.values()))
    counts = df.agg(
        count("*").alias("n_rows"),
        array(*map(count_if, null_checks.values())).alias("nulls"),
    )
    per_column = {name: col("nulls")[i] for i, name in enumerate(null_checks)}
    return unpivot(counts, per_column, ["n_rows"], "column_name", "bigint").select(
        "column_name",
        "n_rows",
        col("value").alias("n_missing"),
        try_divide("value", "n_rows").alias("missing_rate"),
    )


def count_null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per null pattern, encoded as one character per column: 1 for null and 0 otherwise."""
    pattern = concat(
        *[when(col(name).isNull(), "1").otherwise("0") for name in columns]
    )
    counts = df.groupBy(pattern.alias("pattern")).agg(count("*").alias("n"))
    return join_group_summary(counts, counts.agg(F.sum("n").alias("total"))).select(
        "pattern",
        length(translate("pattern", "0", "")).alias("n_missing"),
        "n",
        (col("n") / col("total")).alias("share"),
    )
