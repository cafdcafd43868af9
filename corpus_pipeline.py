"""Build training sequences from raw documents: toxicity filtering, fuzzy and substring deduplication, and packing.

``sf_dir`` is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output
of the previous one, and all stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.llm.jobs import tokenize_and_pack, fit_severity_model
from cohortmill.llm.repeats import remove_duplicate_spans
from cohortmill.llm.simhash import drop_near_duplicates
from cohortmill.llm.tables import read_table, checkpoint_to_storage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a severity model trained on the corpus labels."""
    return fit_severity_model(spark, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster connected by SimHash Hamming distances of at most four."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more bytes that occur in an earlier document, and drop documents left empty."""
    return remove_duplicate_spans(docs, width=50)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize documents and pack the chunks, with their IDs, into sequences of at most 2,048 tokens."""
    return tokenize_and_pack(docs, capacity=2048)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, checkpointing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
