"""File stream ingestion and exactly-once table updates from micro-batches.

Clinical records can arrive years late and must still be processed, so no watermarks are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, lit, rank, struct

from cohortmill.operators.joins import lookup_join
from cohortmill.runtime import new_scratch_path, create_isolated_session
from cohortmill.sources.batch_log import BatchLog
from cohortmill.sources.schemas import SCHEMAS

Step = Callable[[DataFrame], DataFrame]

# Maximum number of patient IDs to push down as an IN filter for Parquet page skipping. Larger sets use a semi join.
_MAX_PUSHDOWN_PATIENTS = 100

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(
    spark: SparkSession, state_partitions: int = 0
) -> SparkSession:
    """Create a session that defaults to the RocksDB state store, keeping unbounded state off the executor heap.

    Every micro-batch commits every state partition, and Spark cannot coalesce small ones as it does in batch jobs.
    Use ``state_partitions`` to set their count separately; it defaults to the session's shuffle partition count.
    """
    session = create_isolated_session(spark, _ROCKSDB_STATE_SETTINGS)
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def read_table_stream(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream a warehouse table from Parquet files arriving in ``source_dir`` or its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(source_dir)


def maintain_totals(
    spark: SparkSession,
    events: DataFrame,
    key_cols: Sequence[str],
    aggregate: Step,
    combine: Step,
    output_dir: str,
) -> DataFrame:
    """Update and return per-key totals over deduplicated events, however late a duplicate arrives.

    Each micro-batch stores only the partial aggregates that ``aggregate`` computes from its new events. ``combine``
    merges partial aggregates and must also accept its own output.
    """
    totals_log = BatchLog(
        spark, f"{output_dir}/table", aggregate(events).schema, key_cols, combine
    )
    # Unlike streaming deduplication, aggregation collapses heavily duplicated rows before the shuffle. In a stream,
    # current_timestamp() is the micro-batch timestamp and is stable across replays.
    timestamped = events.withColumn("_seen", current_timestamp())
    flagged_events = timestamped.groupBy(*events.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully evaluate the batch even on replay; otherwise Spark cannot commit the aggregation state.
        totals_log.add(
            batch_id, _stage_to_parquet(spark, aggregate(batch_df.filter("_is_new")))
        )

    _process_available_batches(flagged_events, "update", write_batch, output_dir)
    return combine(totals_log.read())


def maintain_patient_summaries(
    events: DataFrame, to_facts: Step, summarise: Step, output_dir: str
) -> DataFrame:
    """Incrementally maintain and return a table equal to ``summarise(to_facts(all events so far))``.

    Use this for results that late data can change retroactively, such as episodes. Each micro-batch is reduced to
    facts and appended to a log, and summaries are recomputed only for patients in that batch. Patient history stays
    in a distributed table, whereas a state store would hold it as a single value in a single task.
    ``summarise`` must process each patient independently and tolerate duplicate facts across batches.
    """
    spark = events.sparkSession
    facts = to_facts(events)
    pushdown_session = create_isolated_session(spark)
    pushdown_session.conf.set(
        "spark.sql.parquet.pushdown.inFilterThreshold", _MAX_PUSHDOWN_PATIENTS
    )
    fact_log = BatchLog(
        pushdown_session,
        f"{output_dir}/facts",
        facts.schema,
        ["patid"],
        lambda df: df.distinct(),
    )
    versions = _build_batch_version(
        fact_log.read().select("patid"), summarise(fact_log.read()), 0
    )
    summary_log = BatchLog(
        spark, f"{output_dir}/table", versions.schema, ["patid"], _get_latest_versions
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_facts = _stage_to_parquet(pushdown_session, to_facts(batch_df))
        fact_log.add(batch_id, batch_facts)
        affected_patients = batch_facts.select("patid").distinct()
        summary_log.add(
            batch_id,
            _build_batch_version(
                affected_patients,
                summarise(get_patient_history(affected_patients, fact_log.read())),
                batch_id,
            ),
        )

    _process_available_batches(events, "append", write_batch, output_dir)
    return (
        _get_latest_versions(summary_log.read())
        .filter(col("row").isNotNull())
        .select("row.*")
    )


def get_patient_history(patients: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the facts for distinct ``patients``. Small sets use predicate pushdown to skip pages in sorted files."""
    patient_ids = [patid for (patid,) in patients.head(_MAX_PUSHDOWN_PATIENTS + 1)]
    if len(patient_ids) <= _MAX_PUSHDOWN_PATIENTS:
        return facts.filter(col("patid").isin(patient_ids))
    return lookup_join(facts, patients, ["patid"], "left_semi")


def _build_batch_version(
    patients: DataFrame, summaries: DataFrame, batch_id: int
) -> DataFrame:
    """Version summaries by batch ID. Patients with no summary get a null tombstone that supersedes earlier rows."""
    summary_structs = summaries.select("patid", struct("*").alias("row"))
    return patients.join(summary_structs, "patid", "left").withColumn(
        "batch", lit(batch_id).cast("long")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version_rank = rank().over(Window.partitionBy("patid").orderBy(desc("batch")))
    return versions.withColumn("age", version_rank).filter("age = 1").drop("age")


def _stage_to_parquet(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = new_scratch_path(spark, "batch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _process_available_batches(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
) -> None:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{output_dir}/progress"
    ).start().awaitTermination()
