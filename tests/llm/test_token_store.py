"""Tests for the compressed token id store."""

import shutil
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from cohortmill.llm.token_store import TokenStore
from cohortmill.llm.tokenization import BYTE_BPE, TokenizerFile
from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_docs,
    generate_text,
)
from tests.support import LARGE_DATA_SETTINGS, settings

SHORT_DOCS = [(1000 + i, generate_text(15, i)) for i in range(500)]


def write_token_store(spark, folder, docs, end_id=2):
    return TokenStore(spark, str(folder)).write(
        create_documents_df(spark, docs), TokenizerFile.load(BYTE_BPE), end_id
    )


def contents(df):
    return sorted(
        (row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in df.collect()
    )


def expected_store_entries(docs, end_id=2):
    docs = sorted(
        docs, key=lambda doc: (doc[0] is None, doc[0], (doc[1] or "").encode())
    )
    token_ids = [[*ids, end_id] for ids in reference_token_ids(BYTE_BPE, docs)]
    return list(
        zip(
            accumulate(map(len, token_ids), initial=0),
            (doc_id for doc_id, _ in docs),
            token_ids,
        )
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    with settings(spark, LARGE_DATA_SETTINGS):
        return write_token_store(
            spark, tmp_path_factory.mktemp("tokens"), make_edge_case_docs() + SHORT_DOCS
        )


def test_edge_case_documents_round_trip_in_doc_id_order(store):
    assert contents(store.read()) == expected_store_entries(
        make_edge_case_docs() + SHORT_DOCS
    )


def test_index_lookup_returns_requested_documents(store):
    doc_ids = [100, 1003, 1499, 77_777]
    assert contents(store.read(doc_ids)) == [
        row
        for row in expected_store_entries(make_edge_case_docs() + SHORT_DOCS)
        if row[1] in doc_ids
    ]
    assert store.read([]).count() == 0


def test_dictionary_compression_shrinks_short_documents_and_is_readable_without_spark(
    store,
):
    dictionary = pq.read_table(f"{store.folder}/dictionary")["dictionary"][0].as_py()
    block = next(
        row
        for row in pq.read_table(f"{store.folder}/blocks").to_pylist()
        if 1250 in row["doc_ids"]
    )
    index = block["doc_ids"].index(1250)
    frame = block["frames"][block["offsets"][index] : block["offsets"][index + 1]]
    raw = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert (
        np.frombuffer(raw, "<u2").tolist()
        == expected_store_entries([SHORT_DOCS[250]])[0][2]
    )
    assert len(frame) < 0.8 * len(zstandard.compress(raw))


def test_32_bit_ids_round_trip_and_mismatched_dictionary_is_rejected(
    spark, store, tmp_path
):
    docs = [(1, "hello"), (2, None)]
    assert contents(
        write_token_store(spark, tmp_path / "own", docs, 70_000).read()
    ) == expected_store_entries(docs, 70_000)
    for name, source_dir in [
        ("blocks", tmp_path / "own"),
        ("parts", tmp_path / "own"),
        ("dictionary", store.folder),
    ]:
        shutil.copytree(f"{source_dir}/{name}", tmp_path / "mixed" / name)
    with pytest.raises(PythonException, match="another dictionary"):
        TokenStore(spark, str(tmp_path / "mixed")).read().collect()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert write_token_store(spark, tmp_path, []).read().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(spark, tmp_path, [(1, "hello")])
