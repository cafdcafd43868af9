"""Jobs that run each operator with its production settings on a full table in a corpus directory.

The directory contains ``documents.parquet`` and, for jobs that need them, ``labels.parquet`` and
``embeddings.parquet``. Each job's report covers every input row. Generated text and token ids are reported as digests,
which can be used to compare two runs or two copies of a corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from cohortmill.llm.bpe import encode_documents
from cohortmill.llm.embeddings import EmbeddingSearch
from cohortmill.llm.merkle import fingerprint_documents
from cohortmill.llm.packing import tokenize_and_chunk, pack_chunks
from cohortmill.llm.repeats import WINDOW_BYTES, find_duplicate_spans
from cohortmill.llm.sharding import assign_shards, generate_shard_names, write_shards
from cohortmill.llm.simhash import (
    MAX_DISTANCE,
    SHINGLE_WORDS,
    find_near_duplicate_groups,
)
from cohortmill.llm.tables import read_table, sanitize_text
from cohortmill.llm.token_counts import TokenCountCache
from cohortmill.llm.token_store import TokenStore
from cohortmill.llm.tokenization import BYTE_BPE, WORD_BPE, TokenizerFile
from cohortmill.llm.toxicity import SeverityModel
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.workspace import Workspace

__all__ = [
    "toxicity_severity",
    "embedding_near_duplicates",
    "simhash_near_duplicates",
    "repeated_passages",
    "document_fingerprints",
    "document_shards",
    "sequence_packing",
    "token_id_store",
    "cached_token_counts",
    "bpe_round_trip",
]


def fit_severity_model(
    spark: SparkSession, source: str, max_labelled: int = 20_000
) -> SeverityModel:
    """Fit a severity model on the labelled documents. Grade 0 is non-toxic, 1 is toxic, 2 is toxic and low quality."""
    grade = when(col("toxic") == 0, 0).when(
        col("toxic") == 1, when(col("quality") == 0, 2).otherwise(1)
    )
    grades = read_table(spark, source, "labels").select("doc_id", grade.alias("grade"))
    return SeverityModel.fit(
        read_table(spark, source, "documents"), grades, max_labelled
    )


def toxicity_severity(
    spark: SparkSession, source: str, max_labelled: int = 20_000
) -> DataFrame:
    """Predict each document's expected severity and toxicity flag, training on at most ``max_labelled`` documents."""
    return fit_severity_model(spark, source, max_labelled).predict(
        read_table(spark, source, "documents")
    )


def embedding_near_duplicates(
    spark: SparkSession,
    source: str,
    threshold: float = 0.93,
    target_recall: float = 0.99,
) -> DataFrame:
    """Group each label's embeddings by cosine similarity, and mark the smallest vec_id in each group as kept."""
    return EmbeddingSearch(threshold, target_recall).near_duplicates(
        read_table(spark, source, "embeddings")
    )


def simhash_near_duplicates(
    spark: SparkSession,
    source: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(
    spark: SparkSession, source: str, width: int = WINDOW_BYTES
) -> DataFrame:
    """Report how many bytes of each document duplicate an earlier document, and the digest of the remaining bytes."""
    return find_duplicate_spans(
        read_table(spark, source, "documents"), width
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(lengths, 0L, (total, length) -> total + length) AS n_removed",
        "CAST(size(lengths) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash, for comparison with a later version of the corpus."""
    return fingerprint_documents(read_table(spark, source, "documents"))


def document_shards(
    spark: SparkSession, source: str, output: str | None = None, shards: int = 64
) -> DataFrame:
    """Write the documents to a new ``shards`` directory, and report their shard assignments from the written files."""
    assigned = assign_shards(
        read_table(spark, source, "documents"), generate_shard_names(shards)
    )
    written = write_shards(assigned, Workspace(spark, output).path("shards"))
    return written.select(
        "doc_id",
        "slot",
        "shard",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


def tokenize_and_pack(
    docs: DataFrame,
    tokenizer: str = BYTE_BPE,
    capacity: int = 2048,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack documents, and return each chunk's sequence id, offset and the CRC-32 of its token ids."""
    chunks = tokenize_and_chunk(
        docs, TokenizerFile.load(tokenizer), capacity, end_id
    ).withColumn("ids_crc32", crc32("ids"))
    metadata_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_columns = ["ids"] if with_ids else []
    return pack_chunks(
        chunks.select(*metadata_columns, *token_columns), capacity
    ).select(*metadata_columns, "sequence_id", "offset", *token_columns)


def sequence_packing(
    spark: SparkSession, source: str, tokenizer: str = BYTE_BPE, capacity: int = 2048
) -> DataFrame:
    """Pack all documents into training sequences, and report each chunk's sequence id and offset."""
    return tokenize_and_pack(
        read_table(spark, source, "documents"), tokenizer, capacity, with_ids=False
    )


def token_id_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = BYTE_BPE,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to a new compressed ``tokens`` store, then read it back and report on each document."""
    token_store = TokenStore(spark, Workspace(spark, output).path("tokens"))
    stored = token_store.write(
        read_table(spark, source, "documents"), TokenizerFile.load(tokenizer), end_id
    ).read()
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "frame_bytes"
    )


def cached_token_counts(
    spark: SparkSession,
    source: str,
    cache: str = "",
    tokenizer: str = BYTE_BPE,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's tokens and flag those over the limit. Pass a ``cache`` directory to reuse counts later."""
    count_cache = TokenCountCache(
        spark,
        cache or new_scratch_path(spark, "token-counts"),
        TokenizerFile.load(tokenizer),
    )
    return count_cache.count(read_table(spark, source, "documents")).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """Encode and decode each document, and report the digests of its token ids and of the decoded text."""
    encoded = encode_documents(
        read_table(spark, source, "documents"),
        TokenizerFile.load(tokenizer),
        and_decode=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
