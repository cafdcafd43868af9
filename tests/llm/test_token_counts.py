"""Tests for the token count cache, which is keyed by text digest."""

import hashlib
from collections import Counter

import sentencepiece
from pyspark.sql.functions import lower

from cohortmill.llm.token_counts import TokenCountCache
from cohortmill.llm.tokenization import BYTE_BPE, TokenizerFile
from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_docs,
)
from tests.support import collect_sorted_rows


def expected_token_counts(docs, token_ids):
    return Counter(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(docs, token_ids)
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, either_plan, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path), TokenizerFile.load(BYTE_BPE))
    docs = make_edge_case_docs()
    for batch in ([], docs[:20], docs):
        assert Counter(
            collect_sorted_rows(cache.count(create_documents_df(spark, batch)))
        ) == expected_token_counts(batch, reference_token_ids(BYTE_BPE, batch))
        assert cache.entries().count() == len({text or "" for _, text in batch})


def test_cache_hits_are_scoped_to_tokenizer_version(spark, tmp_path):
    bpe_tokenizer = TokenizerFile.load(BYTE_BPE)
    sp_tokenizer = TokenizerFile.load("piece_bpe_32k.model")
    # Seed the cache with duplicate entries holding a sentinel count that no tokenizer would produce.
    seed_df = spark.createDataFrame(
        [(hashlib.sha256(b"one").digest(), 999)] * 2, "digest binary, n_tokens long"
    )
    seed_df.write.parquet(f"{tmp_path}/tokenizer_version={bpe_tokenizer.version}")
    counts_df = TokenCountCache(spark, str(tmp_path), bpe_tokenizer).count(
        create_documents_df(spark, [(1, "one"), (2, "ONE")]), lower
    )
    assert collect_sorted_rows(counts_df) == [(1, 3, 999), (2, 3, 999)]

    docs = make_edge_case_docs()
    expected_ids = sentencepiece.SentencePieceProcessor(
        model_proto=sp_tokenizer.contents
    ).encode([text or "" for _, text in docs])
    counts_df = TokenCountCache(spark, str(tmp_path), sp_tokenizer).count(
        create_documents_df(spark, docs)
    )
    assert Counter(collect_sorted_rows(counts_df)) == expected_token_counts(
        docs, expected_ids
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tmp_path):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'6162FF' AS string) AS text")
    counts_df = TokenCountCache(
        spark, str(tmp_path), TokenizerFile.load(BYTE_BPE)
    ).count(docs_df)
    assert collect_sorted_rows(counts_df) == [
        (1, 5, len(reference_token_ids(BYTE_BPE, [(1, "ab�")])[0]))
    ]
