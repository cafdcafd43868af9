"""Tests for the inverted multi-index against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortmill.llm.embeddings import EmbeddingSearch
from cohortmill.llm.multi_index import MultiIndex
from tests.llm.corpus import reference_connected_components, with_colliding_columns
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, settings


def make_clustered_vectors(seed):
    """Generate labelled random vectors, neighbours on both sides of the threshold, and a dense cluster of a third of all rows."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((1000, 32))
    neighbours = base + rng.standard_normal(base.shape) * rng.uniform(
        0.25, 0.45, (1000, 1)
    )
    cluster = base[0] + 0.05 * rng.standard_normal((800, 32))
    labels = np.concatenate([np.arange(2000) % 2, np.zeros(1000, int)])
    return (
        np.concatenate([base, neighbours, cluster, cluster[:200]]).astype(np.float32),
        labels,
    )


def run_near_duplicate_search(spark, vectors, labels, **options):
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    return collect_sorted_rows(
        EmbeddingSearch(**options).near_duplicates(
            with_colliding_columns(spark.createDataFrame(table))
        )
    )


def expected_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_multi_sequence_probes_cells_in_distance_order():
    vectors = np.random.default_rng(1).standard_normal((200, 7))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected_order = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for num_probes in (1, 4, 15, 36):
        assert np.array_equal(
            index.nearest_cells(vectors, num_probes), expected_order[:, :num_probes]
        )


def test_meets_target_recall_without_false_positives(spark):
    vectors, labels = make_clustered_vectors(1)
    actual = np.array(
        [row[1] for row in run_near_duplicate_search(spark, vectors, labels)]
    )
    expected = expected_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.99 * expected.sum()
    assert (expected == 1).sum() > 1000 and actual[expected == 1].mean() >= 0.98


def test_tiling_skewed_cell_counts_each_edge_once(spark):
    vectors, labels = make_clustered_vectors(2)
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = run_near_duplicate_search(
            spark, vectors, labels, target_recall=1.0, tile_size=100
        )
    adjacency = expected_adjacency_matrix(vectors, labels)
    roots = reference_connected_components(
        len(adjacency), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e200, 1e200], 1),
        (3, [4e-200, 3e-200], 1),
    ]
    rows += [
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ]
    rows += [(7, [1.0], 1), (8, [2.0], 1), (9, [-1.0], 1), (10, [1.0, 0.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    matched = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 3, 1, False),
        (3, 1, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 9, 10, *range(20, 32))
    ]
    assert collect_sorted_rows(EmbeddingSearch().near_duplicates(df)) == [
        (None, 0, None, True),
        *sorted(matched + singletons),
    ]
    assert EmbeddingSearch().near_duplicates(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        EmbeddingSearch(threshold=1.5).near_duplicates(df)
