"""Tests for Merkle fingerprints against a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter

from cohortmill.llm.merkle import compare_versions, fingerprint_documents, locate_edits
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_docs,
    get_physical_plan,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows


def reference_merkle_root(text):
    def hash_node(level, children):
        return hashlib.sha256(":".join([level, *children]).encode()).hexdigest()

    def hash_paragraph(line):
        return hash_node(
            "sentences",
            [
                hash_node("text", [sentence])
                for sentence in re.split(r"(?<=[.!?]) ", line)
            ],
        )

    section_hashes = [
        hash_node("paragraphs", map(hash_paragraph, section.split("\n")))
        for section in (text or "").split("\n\n")
    ]
    return hash_node("sections", section_hashes)


def test_roots_uniquely_identify_texts_without_python_udfs_or_shuffle(spark):
    similar_texts = [
        "a. b",
        "a.  b",
        "a.\nb",
        "a.\n\nb",
        "a.\n\n\nb",
        "a. b\n",
        "b\na.",
        "a.b",
        "\n",
        "\n\n",
    ]
    docs = make_edge_case_docs() + list(enumerate(similar_texts))
    trees_df = fingerprint_documents(create_documents_df(spark, docs))
    actual = collect_sorted_rows(trees_df, "doc_id", "fingerprint")
    assert Counter(actual) == Counter(
        (doc_id, reference_merkle_root(text)) for doc_id, text in docs
    )
    assert len({root for _, root in actual}) == len({text or "" for _, text in docs})
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(trees_df))
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0


def test_similarity_is_fraction_of_shared_nodes(spark):
    rows = [
        (1, "A. B.\nC.", "A. B.\nC."),
        (2, "A. B.\nC.", "A. B.\nD."),
        (3, "A. B.", "A. C."),
        (4, "A.", "B."),
    ]
    rows += [(5, None, ""), (6, "A.\nB.", "B.\nA.")]
    df = with_colliding_columns(
        spark.createDataFrame(rows, "doc_id long, text string, draft string")
    )
    comparison_df = compare_versions(df, ["draft"])
    assert comparison_df.columns == [
        "doc_id",
        "fingerprint",
        "draft_fingerprint",
        "near_draft",
    ]
    assert collect_sorted_rows(comparison_df, "doc_id", "near_draft") == [
        (1, 1),
        (2, 3 / 7),
        (3, 1 / 5),
        (4, 0),
        (5, 1),
        (6, 4 / 6),
    ]


def test_tree_diff_locates_edits(spark):
    before = [
        (1, "same"),
        (2, "a\nb\n\nc\nd\n\ne"),
        (2, "a\nb\n\nc\nd\n\ne"),
        (3, "gone"),
        (4, "x\ny"),
    ]
    after = [(1, "same"), (2, "new\n\na\nb\n\nc\nD\n\ne"), (4, "y\nx"), (None, None)]
    edits_df = locate_edits(
        *(
            fingerprint_documents(create_documents_df(spark, docs))
            for docs in (before, after)
        )
    )
    assert collect_sorted_rows(edits_df) == [
        (None, "added", 0, 0),
        (2, "added", 0, 0),
        (2, "added", 2, 1),
        (2, "removed", 1, 1),
        (3, "removed", 0, 0),
    ]
