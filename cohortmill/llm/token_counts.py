"""Token counting with a persistent cache, so that no text is encoded twice by the same tokenizer."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex

from cohortmill.llm.arrays import split_batches
from cohortmill.llm.tables import (
    checkpoint_to_storage,
    select_id_and_text,
    sanitize_text,
)
from cohortmill.llm.tokenization import TokenizerFile
from cohortmill.operators.joins import lookup_join, prefilter_by_cohort
from cohortmill.sources import filesystem

_COUNTS_SCHEMA = "digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenCountCache:
    """A Parquet table of token counts, keyed by the SHA-256 of the text and partitioned by tokenizer version digest.

    The table is append-only. Duplicate entries, for example from an interrupted job, are harmless.
    """

    spark: SparkSession
    folder: str
    tokenizer: TokenizerFile

    def entries(self) -> DataFrame:
        """Return the cached digests and token counts for this tokenizer version."""
        if not filesystem.exists(self.spark, self._partition):
            return self.spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        return self.spark.read.schema(_COUNTS_SCHEMA).parquet(self._partition)

    def count(
        self, docs: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return doc_id, n_bytes and n_tokens for every row, after tokenizing and storing the distinct cache misses.

        Text is normalised before it is hashed and counted: null becomes empty (0 tokens), invalid UTF-8 is replaced,
        and ``normalise`` is applied if given. Nothing else is normalised by default, since case, whitespace and Unicode
        form all affect the count. Texts are never truncated. Rows with a null or duplicate doc_id are counted
        normally. Other columns are ignored, and empty input gives empty output.
        """
        texts = select_id_and_text(docs)
        if normalise:
            texts = texts.withColumn("text", sanitize_text(normalise(col("text"))))
        texts = texts.withColumn("digest", unhex(sha2("text", 256)))
        digests = checkpoint_to_storage(
            texts.select(
                "doc_id", octet_length("text").cast("long").alias("n_bytes"), "digest"
            )
        )
        cache_misses = checkpoint_to_storage(
            digests.select("digest")
            .distinct()
            .join(self.entries(), "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            distinct_texts = prefilter_by_cohort(
                texts.select("digest", "text"), cache_misses, "digest"
            ).dropDuplicates(["digest"])
            self._append(distinct_texts.join(cache_misses, "digest", "left_semi"))
        counts = (
            self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        return lookup_join(digests, counts, ["digest"], "left").select(
            "doc_id", "n_bytes", "n_tokens"
        )

    @property
    def _partition(self) -> str:
        return f"{self.folder}/tokenizer_version={self.tokenizer.version}"

    def _append(self, texts: DataFrame) -> None:
        get_encoder = self.tokenizer.on_workers(self.spark)

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                n_tokens = get_encoder()(batch["text"]).value_lengths().cast(pa.int64())
                yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

        texts.mapInArrow(count_tokens, _COUNTS_SCHEMA).write.parquet(
            self._partition, mode="append"
        )
