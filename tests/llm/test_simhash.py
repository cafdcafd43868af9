"""Tests for SimHash fingerprints and the trie self-join against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cohortmill.llm.hamming import Tries, hamming_links
from cohortmill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_docs,
    get_physical_plan,
    reference_connected_components,
)
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def make_clustered_fingerprints(seed):
    """Generate one dense cluster of fingerprints and many small clusters at varying Hamming distances."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))] * 4 + [
        rng.getrandbits(64)
    ] * 400
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for centre in centres
    }
    return np.array(sorted(fingerprints), np.uint64)


def expected_groups(docs):
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    fingerprints = [reference_simhash(text) for _, text in docs]
    roots = reference_connected_components(len(docs), close_pairs(fingerprints, 4))
    return docs, fingerprints, roots


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_traversal_finds_each_close_pair_once(budget):
    fingerprints = make_clustered_fingerprints(budget)
    root = np.array([0])
    batches = Tries.over(fingerprints, np.array([0, len(fingerprints)])).close_pairs(
        root, root, budget
    )
    pairs = [
        sorted(pair) for batch in batches for pair in np.column_stack(batch).tolist()
    ]
    assert sorted(pairs) == close_pairs(fingerprints, budget)


@pytest.mark.parametrize("budget, largest_node", [(0, 1000), (4, 1000), (3, 60)])
def test_preserves_connectivity_with_and_without_splitting_skewed_nodes(
    spark, budget, largest_node
):
    fingerprints = make_clustered_fingerprints(7)
    index_by_node = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges = hamming_links(
        spark.createDataFrame(pa.table({"node": list(index_by_node)})),
        budget,
        largest_node,
    ).collect()
    actual = reference_connected_components(
        len(fingerprints),
        [(index_by_node[edge.node], index_by_node[edge.root]) for edge in edges],
    )
    assert actual == reference_connected_components(
        len(fingerprints), close_pairs(fingerprints, budget)
    )


def test_edge_case_fingerprints_and_groups_match_reference(spark, either_plan):
    docs, fingerprints, roots = expected_groups(make_edge_case_docs())
    assert len(set(roots)) < len(set(fingerprints))
    actual = find_near_duplicate_groups(
        create_documents_df(spark, make_edge_case_docs())
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (doc_id, fingerprint, docs[root][0])
        for (doc_id, _), fingerprint, root in zip(docs, fingerprints, roots)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    (docs, _, roots), docs_df = expected_groups(
        make_edge_case_docs()
    ), create_documents_df(spark, make_edge_case_docs())
    with settings(spark, LARGE_DATA_SETTINGS):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert get_physical_plan(deduplicated_df).count("Exchange") == 2
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "row")
    ) == Counter((*docs[root], "row") for root in set(roots))


def test_empty_input_produces_no_groups(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )
