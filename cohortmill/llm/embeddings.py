"""Near-duplicate detection for embeddings using an inverted multi-index.

Each vector is assigned to one home cell and probes as many of its nearest cells as needed to reach the target recall.
Candidates in those cells are verified by cosine similarity in double precision, so no match is below the threshold.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from cohortmill.llm.arrays import list_array
from cohortmill.llm.components import find_component_representatives, merge_labels
from cohortmill.llm.multi_index import MultiIndex, unit_vectors
from cohortmill.llm.tables import bounded_sample, checkpoint_to_storage
from cohortmill.operators.joins import dimension_join, lookup_join
from cohortmill.operators.reshape import union_all

_LOG = logging.getLogger(__name__)

_VECTORS_PER_CELL = 16
_SAMPLE_PER_CENTROID = 8
_NUM_HARD_PAIRS = 4000
_COSINE_BATCH_SIZE = 2**20

_MATCHES_SCHEMA = "node long, root long, n_links long"


@dataclass(frozen=True)
class EmbeddingSearch:
    """Configuration for a near-duplicate embedding search.

    The codebooks are fitted on at most ``sample_size`` vectors, and recall is measured by comparing ``recall_queries``
    of them with all vectors. Each task compares about ``tile_size`` indexed vectors with eight times as many queries.
    """

    threshold: float = 0.93
    target_recall: float = 0.99
    sample_size: int = 20_000
    recall_queries: int = 500
    tile_size: int = 1024

    def near_duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Return vec_id, n_links, component_id (the smallest vec_id in the connected component) and kept for each row.

        Vectors are linked if they have the same label and dimension, and a cosine similarity of at least the threshold.
        A vector that is null, empty or zero, has a null or non-finite element, or has a null label or id is never
        linked and always kept. Each row counts as a vector: exact duplicates are always linked, even if they share a
        vec_id, and are deduplicated before the search. Other columns are ignored, and empty input gives empty output.
        """
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "the threshold and the target recall must be above 0 and at most 1"
            )
        is_valid = expr(
            """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
            AND forall(embedding, x -> abs(x) < double('inf'))"""
        )
        digest = when(is_valid, unhex(md5(to_json(struct("label", "embedding")))))
        hashed = embeddings.select(
            "vec_id", "label", "embedding", digest.alias("digest")
        )
        points = checkpoint_to_storage(
            hashed.filter(is_valid)
            .groupBy("digest", "label", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
            .withColumn("node", monotonically_increasing_id())
        )
        matches_by_dim = [
            self._search(points.filter(size("embedding") == dim), n)
            for dim, n in _estimate_bucket_sizes(points)
        ]
        matches = checkpoint_to_storage(
            union_all(
                [
                    points.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0),
                    *matches_by_dim,
                ]
            )
        )

        representatives = find_component_representatives(
            points.select("node", "first"), matches.filter("node != root")
        )
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        results = (
            points.select("digest", "node", "copies")
            .join(representatives, "node")
            .join(degrees, "node", "left")
        )
        return lookup_join(
            checkpoint_to_storage(hashed.select("vec_id", "digest")),
            checkpoint_to_storage(results),
            ["digest"],
            "left",
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies, 1) - 1 AS n_links",
            "coalesce(leader, vec_id) AS component_id",
            "coalesce(leader, vec_id) <=> vec_id AS kept",
        )

    def _search(self, points: DataFrame, bucket_size: float) -> DataFrame:
        """Search distinct vectors of equal dimension, and return each matched node's root and link count per tile."""
        sample_table = (
            bounded_sample(points, "digest", self.sample_size)
            .select("embedding")
            .toArrow()
        )
        sample = unit_vectors(sample_table["embedding"].combine_chunks())
        n_centroids = min(
            math.ceil(math.sqrt(bucket_size / _VECTORS_PER_CELL)),
            math.ceil(len(sample) / _SAMPLE_PER_CENTROID),
        )
        index = MultiIndex.fit(sample, n_centroids)
        n_probes = self._visits_needed(index, sample, points)

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            cells = index.nearest_cells(unit_vectors(vectors), n_probes)
            return list_array(cells.ravel(), np.arange(len(cells) + 1) * n_probes)

        assigned = checkpoint_to_storage(
            points.select(
                "node",
                "label",
                "copies",
                "embedding",
                find_nearest_cells("embedding").alias("cells"),
            )
        )
        cells_per_area = math.ceil(
            n_centroids**2 * min(self.tile_size / 2 / bucket_size, 1)
        )
        tiles = self._tiles(assigned, cells_per_area).groupBy(
            "label", "area", "resident_part", "visitor_part"
        )
        threshold = self.threshold
        return tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, threshold), _MATCHES_SCHEMA
        )

    def _visits_needed(
        self, index: MultiIndex, sample: np.ndarray, points: DataFrame
    ) -> int:
        """Find a probe count that meets the target recall on both synthetic pairs at the threshold and real pairs."""
        n_probes = 1
        while n_probes < index.side**2:
            if (
                index.recall_at(self.threshold, sample[:_NUM_HARD_PAIRS], n_probes)
                >= self.target_recall
            ):
                recall = self._measured_recall(
                    index, sample[: self.recall_queries], points, n_probes
                )
                _LOG.info(
                    "visiting %d of %d cells, recall against brute force is %.4f",
                    n_probes,
                    index.side**2,
                    recall,
                )
                if recall >= self.target_recall:
                    return n_probes
            n_probes = math.ceil(1.25 * n_probes)
        return index.side**2

    def _measured_recall(
        self, index: MultiIndex, queries: np.ndarray, points: DataFrame, n_probes: int
    ) -> float:
        """Measure recall for the queries against a brute-force search, ignoring labels, in one batched pass."""
        query_cells = index.nearest_cells(queries, n_probes)
        threshold = self.threshold

        def count_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = unit_vectors(batch["embedding"])
                for block in np.array_split(
                    vectors, math.ceil(len(vectors) * len(queries) / _COSINE_BATCH_SIZE)
                ):
                    cosines = block @ queries.T
                    # Exclude the query itself and its scalar multiples, which any index would retrieve.
                    is_match = (cosines >= threshold) & (cosines < 1 - 1e-12)
                    if (has_match := is_match.any(axis=1)).any():
                        cells = index.nearest_cells(block[has_match], n_probes)
                        is_match = is_match[has_match]
                        is_retrieved = (
                            _probes_home_cells(cells, query_cells[:, 0])
                            | _probes_home_cells(query_cells, cells[:, 0]).T
                        )
                        yield pa.record_batch(
                            {
                                "pairs": [is_match.sum()],
                                "found": [(is_match & is_retrieved).sum()],
                            }
                        )

        match_counts = points.select("embedding").mapInArrow(
            count_matches, "pairs long, found long"
        )
        return match_counts.agg(
            coalesce(F.sum("found") / F.sum("pairs"), lit(1.0))
        ).first()[0]

    def _tiles(self, assigned: DataFrame, cells_per_area: int) -> DataFrame:
        """Replicate each vector once per area (range of cells) it probes, salting skewed areas into a grid of tiles."""
        areas = transform("cells", lambda cell: floor(cell / cells_per_area))
        probes = assigned.select(
            "*", posexplode(array_distinct(areas)).alias("turn", "area")
        )
        is_home_area = col("turn") == 0
        partition_counts = probes.groupBy("label", "area").agg(
            ceil(count_if(is_home_area) / self.tile_size).alias("resident_parts"),
            ceil(count("*") / (8 * self.tile_size)).alias("visitor_parts"),
        )
        skewed_areas = checkpoint_to_storage(
            partition_counts.filter("resident_parts * visitor_parts > 1")
        )
        index_salt = pmod(xxhash64("node", lit(1)), "resident_parts")
        query_salt = pmod(xxhash64("node", lit(2)), "visitor_parts")
        all_query_salts = sequence(lit(0), col("visitor_parts") - 1)
        target_query_salts = when(col("resides"), all_query_salts).otherwise(
            array(query_salt)
        )
        return (
            dimension_join(probes, skewed_areas, ["label", "area"], "left")
            .fillna(1, ["resident_parts", "visitor_parts"])
            .withColumn(
                "resident_part", explode(sequence(lit(0), col("resident_parts") - 1))
            )
            .withColumn("resides", is_home_area & (col("resident_part") == index_salt))
            .withColumn("visitor_part", explode(target_query_salts))
            .withColumn("visits", col("visitor_part") == query_salt)
            .drop("turn", "resident_parts", "visitor_parts")
        )


def _estimate_bucket_sizes(points: DataFrame) -> list[tuple[int, float]]:
    """Return the size-weighted mean label group size per embedding dimension, skipping dimensions with no pairs."""
    label_counts = points.groupBy(size("embedding").alias("length"), "label").count()
    bucket_sizes = label_counts.groupBy("length").agg(
        (F.sum(F.pow("count", 2)) / F.sum("count")).alias("peers")
    )
    return bucket_sizes.filter("peers > 1").collect()


def _probes_home_cells(probed_cells: np.ndarray, home_cells: np.ndarray) -> np.ndarray:
    """Return a boolean matrix whose entry (i, j) is true if ``probed_cells[i]`` contains ``home_cells[j]``."""
    unique_cells, inverse = np.unique(home_cells, return_inverse=True)
    positions = np.searchsorted(unique_cells, probed_cells).clip(
        max=len(unique_cells) - 1
    )
    rows, columns = np.nonzero(unique_cells[positions] == probed_cells)
    is_probed = np.zeros((len(probed_cells), len(unique_cells)), bool)
    is_probed[rows, positions[rows, columns]] = True
    return is_probed[:, inverse]


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    node, copies, is_indexed, is_query = (
        tile[name].to_numpy() for name in ("node", "copies", "resides", "visits")
    )
    vectors = unit_vectors(tile["embedding"].combine_chunks())
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    labels = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for cell in np.unique(cells[is_indexed, 0]):
        candidates = np.flatnonzero(is_indexed & (cells[:, 0] == cell))
        queries = np.flatnonzero(is_query & (cells == cell).any(axis=1))
        for query_batch in np.array_split(
            queries, 1 + len(queries) * len(candidates) // _COSINE_BATCH_SIZE
        ):
            is_match = vectors[query_batch] @ vectors[candidates].T >= threshold
            # Vectors that probe each other's cells are compared twice. Count the pair only when the query has the smaller node id.
            is_match &= (
                node[query_batch, None] < node[candidates]
            ) | ~_probes_home_cells(cells[candidates], cells[query_batch, 0]).T
            query_idx, candidate_idx = np.nonzero(is_match)
            n_links[query_batch] += is_match @ copies[candidates]
            n_links[candidates] += copies[query_batch] @ is_match
            labels = merge_labels(
                labels, query_batch[query_idx], candidates[candidate_idx]
            )
    return pa.table({"node": node, "root": node[labels], "n_links": n_links}).filter(
        n_links > 0
    )
