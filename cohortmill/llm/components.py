"""Connected components of the near-duplicate graph.

Each task contracts its edges to star graphs, so a dense cluster needs only one edge per member. The stars are then
merged by repeated hooking and pointer jumping (Liu and Tarjan, 2019), which halve long paths and never add edges.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cohortmill.llm.tables import checkpoint_to_storage
from cohortmill.operators.joins import HotKeys, lookup_join

LINKS_SCHEMA = "node long, root long"

_BATCHES_PER_MERGE = 64


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) pair and return new labels. A label is the smallest member of its set."""
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the smallest node in its component, omitting self-mappings."""
    edges_df = checkpoint_to_storage(
        input_edges_df.select("node", "root")
        .repartition("node")
        .mapInArrow(_contract_to_stars, LINKS_SCHEMA)
    )
    while not _are_disjoint_stars(edges_df):
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        joined_df = lookup_join(edges_df, parents_df, ["node"])
        joined_df = lookup_join(
            joined_df,
            parents_df.toDF("root", "grandparent"),
            ["root"],
            "left",
            HotKeys(edges_df, ["root"]),
        )
        endpoints = (
            when(col("root") == col("parent"), col("node")).otherwise(col("parent")),
            coalesce("grandparent", "root"),
        )
        next_edges_df = joined_df.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
        edges_df = checkpoint_to_storage(
            next_edges_df.filter("node != root").distinct()
        )
    return edges_df


def find_component_representatives(
    nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Given one row per ``node``, return each node with the minimum ``first`` member in its component as ``leader``."""
    components_df = nodes_df.join(connected_components(edges_df), "node", "left")
    components_df = checkpoint_to_storage(
        components_df.select("node", "first", coalesce("root", "node").alias("root"))
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    return lookup_join(components_df, representatives_df, ["root"]).select(
        "node", "leader"
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered_batches := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, endpoint_indices = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        roots = nodes[
            merge_labels(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _are_disjoint_stars(edges_df: DataFrame) -> bool:
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, is_node, is_root)"
    )
    return (
        roles_df.groupBy("id")
        .agg((F.sum("is_node") + F.max("is_root")).alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
