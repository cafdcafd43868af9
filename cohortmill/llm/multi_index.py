"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_KMEANS_ITERATIONS = 12
_DISTANCE_BATCH_SIZE = 2**20


def unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into a float64 matrix. Rescaling first prevents overflow in the norm."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of ``side`` centroids. Cell ``i * side + j`` pairs centroid i of the first with j of the second."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "MultiIndex":
        """Run k-means on each half of the sampled unit vectors, which must be in random order."""
        return cls(
            *(
                _k_means(half, n_centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    @property
    def side(self) -> int:
        """The number of centroids in each codebook."""
        return len(self.first)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells, ordered by distance. The first is its home cell."""
        n_batches = math.ceil(
            len(vectors) * max(self.side, n_probes) / _DISTANCE_BATCH_SIZE
        )
        return np.concatenate(
            [
                self._multi_sequence(batch, n_probes)
                for batch in np.array_split(vectors, n_batches)
            ]
        )

    def _multi_sequence(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Merge the two sorted lists of distances. The frontier holds the nearest unvisited cell of each grid row."""
        halves = np.hsplit(vectors, [self.first.shape[1]])
        row_dists, column_dists = (
            _distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        )
        rows, columns = (
            np.argsort(distances, axis=1, kind="stable")[:, :n_probes]
            for distances in (row_dists, column_dists)
        )
        row_dists = np.take_along_axis(row_dists, rows, axis=1)
        column_dists = np.pad(
            np.take_along_axis(column_dists, columns, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )

        vector_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), n_probes), np.int32)
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros_like(rows)
        for probe in range(n_probes):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, probe] = (
                rows[vector_idx, row] * self.side + columns[vector_idx, column]
            )
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )
        return cells

    def recall_at(self, cosine: float, sample: np.ndarray, n_probes: int) -> float:
        """Estimate recall on the hardest pairs: sampled vectors and random rotations at exactly this cosine similarity.

        A pair is retrieved if either vector probes the other's home cell.
        """
        orthogonal = np.random.default_rng(0).standard_normal(sample.shape)
        orthogonal -= sample * np.einsum("ij,ij->i", sample, orthogonal)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = cosine * sample + math.sqrt(1 - cosine**2) * orthogonal
        sample_cells = self.nearest_cells(sample, n_probes)
        rotated_cells = self.nearest_cells(rotated, n_probes)
        return (
            (
                (sample_cells == rotated_cells[:, :1])
                | (rotated_cells == sample_cells[:, :1])
            )
            .any(axis=1)
            .mean()
        )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's squared norm because it does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    batches = np.array_split(
        points, math.ceil(len(points) * n_centroids / _DISTANCE_BATCH_SIZE)
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=n_centroids)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
