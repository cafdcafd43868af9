"""End-to-end tests for the corpus pipeline and job reports."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortmill import cli
from cohortmill.llm import jobs
from cohortmill.llm.__main__ import JOBS
from cohortmill.llm.tables import read_table, checkpoint_to_storage
from cohortmill.llm.tokenization import BYTE_BPE, WORD_BPE
from tests.llm.corpus import reference_token_ids, generate_text, with_colliding_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    read_output,
    collect_sorted_rows,
    sample_release_path,
    settings,
)
from tests.test_lost_executors import simulate_executor_loss

PASSAGE = generate_text(70, 900)

# "zorblax" is a made-up placeholder for an insult.
TOXIC = {
    doc_id: f"zorblax {generate_text(40, doc_id)} zorblax" for doc_id in range(100, 130)
}
CLEAN = {doc_id: generate_text(60, doc_id) for doc_id in range(60)} | {
    60: generate_text(3000, 60),
    61: f"<{PASSAGE}>{generate_text(90, 61)}",
}
DUPLICATES = {200: CLEAN[5], 201: CLEAN[60].replace(" ", " ka ", 1), 203: ""}
EDGE_CASES = {
    202: None,
    204: f"{generate_text(80, 204)}[{PASSAGE}]",
    None: generate_text(50, 205),
}


def write_corpus(folder, docs):
    ids = pa.array([doc_id for doc_id, _ in docs], pa.int64())
    texts = pa.array([t for _, t in docs], pa.string())
    char_counts = pa.array([len(text or "") for _, text in docs], pa.int64())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "n_chars": char_counts}),
        folder / "documents.parquet",
    )
    toxic = pa.array(
        [None if doc_id == 129 else int(doc_id in TOXIC) for doc_id, _ in docs],
        pa.int32(),
    )
    labels = pa.table(
        {"doc_id": ids, "quality": pa.nulls(len(docs), pa.int32()), "toxic": toxic}
    )
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def token_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    source = write_corpus(
        tmp_path, [*(CLEAN | TOXIC | DUPLICATES | EDGE_CASES).items(), (7, CLEAN[7])]
    )
    results = [with_colliding_columns(read_table(spark, source, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], source)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    non_toxic, deduplicated, trimmed = (
        collect_sorted_rows(result, "doc_id", "text") for result in results[1:-1]
    )
    assert dict(non_toxic) == CLEAN | DUPLICATES | EDGE_CASES
    assert dict(deduplicated) == CLEAN | EDGE_CASES and len(deduplicated) == len(
        CLEAN | EDGE_CASES
    )
    assert dict(trimmed) == CLEAN | EDGE_CASES | {204: f"{generate_text(80, 204)}[]"}
    assert set(collect_sorted_rows(results[-1], "doc_id", "start", "ids_crc32")) == {
        (doc_id, start, token_crc32([*ids, 1][start : start + 2048]))
        for (doc_id, _), ids in zip(trimmed, reference_token_ids(BYTE_BPE, trimmed))
        for start in range(0, len(ids) + 1, 2048)
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed_df.columns[:-1] == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 0


@pytest.fixture(scope="module")
def two_copies(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("copies"), [(2, PASSAGE), (1, PASSAGE), (3, None)]
    )


def test_token_jobs_report_counts_and_checksums(spark, two_copies):
    (ids,), (word_ids,) = (
        reference_token_ids(name, [(1, PASSAGE)]) for name in (BYTE_BPE, WORD_BPE)
    )
    store_rows = collect_sorted_rows(
        jobs.token_id_store(spark, two_copies),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert store_rows[1:] == [
        (2, len(ids) + 1, len(ids) + 1, token_crc32([*ids, 2])),
        (3, 2 * len(ids) + 2, 1, token_crc32([2])),
    ]
    count_rows = collect_sorted_rows(
        jobs.cached_token_counts(spark, two_copies, limit=0)
    )
    assert count_rows[1:] == [
        (2, len(PASSAGE.encode()), len(ids), True),
        (3, 0, 0, False),
    ]
    round_trip_rows = collect_sorted_rows(jobs.bpe_round_trip(spark, two_copies))
    assert round_trip_rows[0][:3] == (
        1,
        len(word_ids),
        sha256_hex(" ".join(map(str, word_ids))),
    )
    assert round_trip_rows[2] == (3, 0, sha256_hex(""), sha256_hex(""))


def test_text_jobs_report_on_every_document(spark, two_copies):
    num_bytes = len(PASSAGE.encode())
    repeats = collect_sorted_rows(jobs.repeated_passages(spark, two_copies))
    assert repeats == [
        (1, num_bytes, 0, 0, sha256_hex(PASSAGE)),
        (2, num_bytes, num_bytes, 1, sha256_hex("")),
        (3, 0, 0, 0, sha256_hex("")),
    ]
    first, second, empty = collect_sorted_rows(
        jobs.simhash_near_duplicates(spark, two_copies)
    )
    assert first[1:] == second[1:] and empty == (3, "0" * 16, 3)
    assert collect_sorted_rows(
        jobs.document_shards(spark, two_copies), "doc_id", "n_bytes"
    ) == [(1, num_bytes), (2, num_bytes), (3, 0)]


@pytest.mark.parametrize("name", ["sequence_packing", "repeated_passages"])
def test_result_is_unchanged_after_losing_all_shuffle_files(spark, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = JOBS[name](spark, sample_release_path("sf0.001"))
        before = result_df.toArrow()
        simulate_executor_loss(spark)
        assert_tables_equal(result_df, before)


def test_cli_runs_corpus_job(spark, two_copies, tmp_path):
    cli.main(["document_fingerprints", two_copies, str(tmp_path)], JOBS)
    assert (
        read_output(tmp_path, "document_fingerprints_result").fingerprint.nunique() == 2
    )
