"""Tests for shortest-pack-first sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortmill.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_patterns,
)
from cohortmill.llm.tokenization import BYTE_BPE, TokenizerFile
from tests.llm.corpus import (
    create_documents_df,
    reference_token_ids,
    make_edge_case_docs,
)
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, settings


@given(st.lists(st.integers(1, 32), max_size=80))
def test_plan_matches_sequential_greedy_packing(lengths):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 32:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    patterns = plan_patterns(Counter(lengths), 32)
    assert sorted(
        sum(pattern.lengths) for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_lengths)
    assert sorted(
        length for pattern in patterns for length in pattern.lengths * pattern.count
    ) == sorted(lengths)


def test_plan_for_trillion_chunks_is_compact_with_little_padding():
    rng = random.Random(1)
    patterns = plan_patterns(
        {length: rng.randint(1, 10**12 // (length + 300)) for length in range(1, 2049)},
        2048,
    )
    assert len(patterns) <= 3 * 2048
    assert sum(p.used * p.count for p in patterns) > 0.99 * 2048 * sum(
        p.count for p in patterns
    )


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    docs = make_edge_case_docs()
    packed_df = pack_chunks(
        tokenize_and_chunk(
            create_documents_df(spark, docs),
            TokenizerFile.load(BYTE_BPE),
            200,
            end_id=1,
        ),
        200,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 200, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, *ids.tolist()] += 1
    assert actual == Counter(
        (doc_id, start, len(ids) + 1, *[*ids, 1][start : start + 200])
        for (doc_id, _), ids in zip(docs, reference_token_ids(BYTE_BPE, docs))
        for start in range(0, len(ids) + 1, 200)
    )
    for sequence_id, row in sequences.items():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (200 - row.n_tokens)
        assert sequence_lengths[sequence_id] == row.n_tokens <= 200
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding


def test_skewed_chunks_pack_tightly_regardless_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS rank", "if(id < 2000, 5, 1 + id % 60) AS length"
    )
    packed = collect_sorted_rows(
        pack_chunks(chunks_df, 64), "sequence_id", "offset", "length", "rank"
    )
    assert len({row[:2] for row in packed}) == 3000
    assert sum(row[2] for row in packed) > 0.97 * 64 * (packed[-1][0] + 1)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(
                pack_chunks(chunks_df.repartition(5), 64),
                "sequence_id",
                "offset",
                "length",
                "rank",
            )
            == packed
        )


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                create_documents_df(spark, []), TokenizerFile.load(BYTE_BPE), 8, 1
            ),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(spark.range(1, 10).toDF("length"), 8)
