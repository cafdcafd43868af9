"""Ad hoc SQL extracts and incremental upserts of the patient follow-up table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortmill.operators.outcomes import compute_contact_spans, merge_contact_spans
from cohortmill.runtime import create_isolated_session
from cohortmill.sources.current_table import SnapshotTable
from cohortmill.sources.release import Release
from cohortmill.sources.schemas import SCHEMAS
from cohortmill.sources.workspace import Workspace

__all__ = ["adhoc_sql_extract", "follow_up_table_upsert"]

COMA_SCORES = "SELECT * FROM obs_clin WHERE raw_obsclin_name RLIKE '(?i)glasgow'"

_MIN_LOAD_DATE = datetime.date(1600, 1, 1)


def adhoc_sql_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    sql: str = COMA_SCORES,
    table: str = "adhoc_sql_extract",
) -> DataFrame:
    """Run a Spark SQL query and save the result as ``table``. The default query selects all Glasgow coma scores.

    The query can reference release tables and other tables in the output folder, so one extract can build on
    another. These are registered as temp views in an isolated session, leaving the caller's views unaffected.
    """
    workspace = Workspace(spark, output)
    session = create_isolated_session(spark)
    release = Release(session, source)
    session_workspace = Workspace(session, workspace.folder)
    for name in session_workspace.names():
        if name != table and name.lower() in sql.lower():
            session_workspace.load(name).createOrReplaceTempView(name)
    for name in SCHEMAS:
        if name in sql.lower() and name in release:
            release.whole(name).createOrReplaceTempView(name)
    return workspace.save(table, session.sql(sql))


def follow_up_table_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    last_release: datetime.date = datetime.date(2024, 12, 31),
    through: datetime.date = datetime.date(2025, 8, 1),
) -> DataFrame:
    """Save each patient's first and last contact as of ``last_release``, then upsert from encounters loaded since.

    The table tracks its latest load date as a watermark. Later runs with the same output folder merge only encounters
    loaded after the watermark, and ignore ``last_release``. Every load date in a release must be complete.
    """
    encounters = Release(spark, source)["encounter"]
    table = SnapshotTable(spark, Workspace(spark, output).claim("follow_up"))
    load_date = col("load_date")
    if not table.loads():
        initial_encounters = encounters.filter(load_date <= last_release)
        initial_spans = compute_contact_spans(initial_encounters, through).withColumn(
            "change", lit("unchanged")
        )
        table.apply(
            f"{_get_last_load_date(initial_encounters) or _MIN_LOAD_DATE}_{through}",
            lambda _: initial_spans,
        )

    watermark, stored_through = map(
        datetime.date.fromisoformat, table.loads()[-1].split("_")
    )
    if stored_through != through:
        raise ValueError(
            f"the stored table counts visits through {stored_through}; use a new output folder for {through}"
        )
    new_encounters = encounters.filter(load_date > watermark)
    if new_watermark := _get_last_load_date(new_encounters):
        table.apply(
            f"{new_watermark}_{through}",
            lambda existing: merge_contact_spans(
                existing, compute_contact_spans(new_encounters, through)
            ),
        )
    return table.read()


def _get_last_load_date(encounters: DataFrame) -> datetime.date | None:
    return encounters.agg(F.max("load_date")).first()[0]
