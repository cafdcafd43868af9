"""Tests for duplicate span removal against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cohortmill.llm.arrays import sizes_to_offsets, concat_ranges
from cohortmill.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from cohortmill.llm.suffixes import find_anchor_spans, multikey_ranks
from tests.llm.corpus import create_documents_df, make_edge_case_docs, generate_text
from tests.support import collect_sorted_rows


def brute_force_dedup(docs, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_by_window.setdefault(text[start : start + width], doc_id)
    for doc_id, text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + width]] < doc_id
            ):
                is_duplicate[start : start + width] = True
        spans = tuple(
            (run.start(), len(run[0]))
            for run in re.finditer(b"\x01+", is_duplicate.tobytes())
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~is_duplicate
        ].tobytes()


def assert_matches_brute_force(spark, docs, width, **options):
    rows = find_duplicate_spans(
        create_documents_df(spark, docs), width, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(zip(row.starts, row.lengths)), bytes(row.kept))
        for row in rows
    )
    assert actual == Counter(brute_force_dedup(docs, width))


@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.lists(st.sampled_from([0, 255]), min_size=3, max_size=3),
        )
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(rows):
    rows = sorted(
        ((group, np.repeat(byte_values, 7).tolist()) for group, byte_values in rows),
        key=lambda row: row[0],
    )
    strings = np.array([string for _, string in rows], np.uint8).reshape(-1, 21)
    ranks = multikey_ranks(strings, np.array([group for group, _ in rows]))
    assert ranks.tolist() == [sorted(rows).index(row) for row in rows]


@pytest.mark.parametrize("width", [1, 2, 9, 50])
def test_each_window_has_one_span_and_equal_windows_have_equal_anchors(width):
    texts = [
        generate_text(12_000, 1).encode(),
        b"",
        b"short",
        b"a" * 200,
        generate_text(12_000, 1)[5:].encode(),
        b"b" * width,
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    batches = find_anchor_spans(
        np.frombuffer(data, np.uint8), offsets, width, at_once=99
    )
    _, starts, stops, anchors = map(np.concatenate, zip(*batches))
    window_counts = stops - starts - width + 1
    assert np.array_equal(
        concat_ranges(starts, window_counts),
        concat_ranges(offsets[:-1], (np.diff(offsets) - width + 1).clip(0)),
    )
    anchor_offsets = {
        (data[pos : pos + width], anchor - pos)
        for pos, anchor in zip(
            concat_ranges(starts, window_counts), np.repeat(anchors, window_counts)
        )
    }
    assert len(anchor_offsets) == len(dict(anchor_offsets))


def test_edge_case_documents_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_docs(), 50)


def test_finds_duplicate_spans_across_bucket_boundaries(spark, either_plan):
    shared_text = generate_text(12, 1)
    rng = random.Random(1)
    docs = [
        (
            rng.randrange(10**6),
            generate_text(3, n)
            + shared_text[rng.randrange(30) :]
            + generate_text(3, -n),
        )
        for n in range(600)
    ]
    assert_matches_brute_force(
        spark,
        docs + [(n, "-" * rng.randint(45, 90)) for n in range(100)],
        50,
        bucket_suffixes=350,
    )


def test_finds_overlapping_duplicates_in_binary_alphabet(spark):
    rng = random.Random(2)
    docs = [
        (i // 2, "".join(rng.choices("a\0", k=rng.randrange(120)))) for i in range(200)
    ]
    assert_matches_brute_force(spark, docs, 15, bucket_suffixes=400)


def test_removal_keeps_valid_utf8_and_drops_only_fully_duplicated_documents(spark):
    shared = "".join(map(chr, range(48, 97)))
    docs = [
        (1, f"{shared}é"),
        (2, f"ü{shared}è!"),
        (3, f"{shared}é"),
        (4, f"{shared}?"),
        (5, None),
        (6, ""),
    ]
    docs_df = create_documents_df(spark, docs).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    deduplicated_df = remove_duplicate_spans(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_chars", "kept"
    ) == [
        (1, f"{shared}é", -1, "kept"),
        (2, "ü!", 2, "kept"),
        (4, f"{shared}?", -1, "kept"),
        (5, None, -1, "kept"),
        (6, "", -1, "kept"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 50)
