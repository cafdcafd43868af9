"""Binary classification trees with exact Gini splits and cost-complexity pruning.

Node k has children 2k (rows whose predictor is at most the threshold) and 2k + 1. Large nodes are split in Spark, one
level at a time, using cumulative sums over each predictor's distinct values. Once a node is small, a single task grows
its entire subtree. Both paths evaluate every threshold and break ties the same way, so they produce identical splits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, struct

from cohortmill.operators.joins import dimension_join
from cohortmill.operators.ordered import running, sum_accumulator
from cohortmill.operators.reshape import union_all
from cohortmill.runtime import materialize, create_small_dataframe

# Models are collected to the driver, so their size is capped. Node IDs must fit in 32 bits.
MAX_NODES = 2_000_000
MAX_DEPTH = 30

NODES_SCHEMA = (
    "tree int, node int, n bigint, events bigint, variable int, threshold double"
)
RULES_SCHEMA = "node int, depth int, variable string, threshold double, n bigint, events bigint, risk double"

_ROWS_PER_TASK = 25_000


class Node(NamedTuple):
    """A node's ID, row count and event count, plus the predictor index and threshold if it is not a leaf."""

    node: int
    n: int
    events: int
    variable: int | None = None
    threshold: float | None = None

    @property
    def depth(self) -> int:
        """Depth of the node, where the root is 0."""
        return self.node.bit_length() - 1

    @property
    def errors(self) -> int:
        """Number of rows the node would misclassify as a leaf."""
        return min(self.events, self.n - self.events)


@dataclass(frozen=True)
class StoppingCriteria:
    """Splitting requires a depth under ``max_depth``, ``min_split`` rows and more than ``min_errors`` errors."""

    max_depth: int = 5
    min_split: int = 10
    min_leaf: int = 5
    min_errors: Fraction = Fraction(0)

    def __post_init__(self) -> None:
        if not (0 <= self.max_depth <= MAX_DEPTH and self.min_leaf >= 1):
            raise ValueError(
                f"the depth must be between 0 and {MAX_DEPTH}, and a leaf needs at least one row"
            )

    def may_split(self, node: Node) -> bool:
        """Return whether the node is eligible for splitting."""
        has_enough_rows = node.n >= max(self.min_split, 2 * self.min_leaf)
        return (
            has_enough_rows
            and node.depth < self.max_depth
            and node.errors > self.min_errors
        )


@dataclass(frozen=True)
class Tree:
    """A fitted tree with its nodes keyed by ID. It has no nodes if the training data is empty."""

    predictors: Sequence[str]
    nodes: dict[int, Node]

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        label: str,
        predictors: Sequence[str],
        criteria: StoppingCriteria,
        complexity: float = 0.0,
    ) -> "Tree":
        """Fit a tree on rows with no missing label or predictor, and prune it if ``complexity`` is positive.

        Ties between splits are broken by predictor order, then by the lowest threshold.
        """
        features = array(*[col(name).cast("double") for name in predictors]).alias("x")
        count_exprs = count("*").alias("n"), count_if(col(label) == 1).alias("events")
        complete_df = df.dropna(subset=[label, *predictors])
        counts_df = materialize(
            complete_df.groupBy(features).agg(*count_exprs).withColumn("node", lit(1))
        )
        root = Node(1, *counts_df.agg(F.sum("n"), F.sum("events")).first())
        if not root.n:
            return cls(predictors, {})
        # Skip splits whose cost exceeds the node's error count, since they would be pruned anyway.
        leaf_cost = Fraction(str(complexity)) * root.errors
        nodes = _grow_by_levels(
            counts_df, root, replace(criteria, min_errors=leaf_cost)
        )
        tree = cls(predictors, {node.node: node for node in nodes})
        return tree.pruned(leaf_cost) if leaf_cost else tree

    def pruned(self, leaf_cost: Fraction) -> "Tree":
        """Return the smallest subtree that minimises the error count plus ``leaf_cost`` per leaf."""
        min_cost, split_ids = {}, set()
        for node_id, node in sorted(self.nodes.items(), reverse=True):
            min_cost[node_id] = node.errors + leaf_cost
            if (
                node.variable is not None
                and min_cost[2 * node_id] + min_cost[2 * node_id + 1]
                < min_cost[node_id]
            ):
                min_cost[node_id] = min_cost[2 * node_id] + min_cost[2 * node_id + 1]
                split_ids.add(node_id)
        retained_nodes = {}
        for node_id, node in sorted(self.nodes.items()):
            if node_id == 1 or (
                node_id // 2 in retained_nodes and node_id // 2 in split_ids
            ):
                retained_nodes[node_id] = (
                    node if node_id in split_ids else Node(node_id, node.n, node.events)
                )
        return replace(self, nodes=retained_nodes)

    def pruning_path(self, complexity: Fraction) -> Iterator[tuple[Fraction, "Tree"]]:
        """Yield (minimum complexity, subtree) pairs, from this tree (pruned at ``complexity``) down to its root."""
        tree = self
        while tree.nodes:
            yield complexity, tree
            effective_alphas = [
                Fraction(tree.nodes[node_id].errors - errors, num_leaves - 1)
                for node_id, (errors, num_leaves) in tree.branches().items()
                if num_leaves > 1
            ]
            if not effective_alphas:
                return
            complexity, tree = min(effective_alphas) / tree.nodes[
                1
            ].errors, tree.pruned(min(effective_alphas))

    def branches(self) -> dict[int, tuple[int, int]]:
        """Return the error count and leaf count of the subtree rooted at each node."""
        totals = {}
        for node_id, node in sorted(self.nodes.items(), reverse=True):
            subtotals = (
                [(node.errors, 1)]
                if node.variable is None
                else [totals[2 * node_id], totals[2 * node_id + 1]]
            )
            totals[node_id] = tuple(map(sum, zip(*subtotals)))
        return totals

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its split rule and event rate."""
        names = dict(enumerate(self.predictors))
        records = [
            {
                **node._asdict(),
                "depth": node.depth,
                "variable": names.get(node.variable),
                "risk": node.events / node.n,
            }
            for node in self.nodes.values()
        ]
        return create_small_dataframe(spark, records, RULES_SCHEMA)


def _grow_by_levels(
    counts_df: DataFrame, root: Node, criteria: StoppingCriteria
) -> list[Node]:
    """Grow the tree level by level and return all nodes. A node listed as a leaf appears again if it is split."""
    spark, nodes, level, subtree_dfs = counts_df.sparkSession, [root], [root], []

    def join_nodes(selected_nodes: Sequence[Node]) -> DataFrame:
        splits_df = create_small_dataframe(
            spark,
            [node._asdict() for node in selected_nodes],
            "node int, variable int, threshold double",
        )
        return dimension_join(counts_df, splits_df, ["node"])

    def grow_subtree(group: pa.Table) -> pa.Table:
        n = group["n"].to_numpy()
        events = group["events"].to_numpy()
        return nodes_to_table(
            0,
            grow_tree_locally(
                vectors_to_matrix(group["x"]).T.copy(),
                n,
                events,
                criteria,
                group["node"][0].as_py(),
            ),
        )

    while level := list(filter(criteria.may_split, level)):
        if small_nodes := [node for node in level if node.n <= _ROWS_PER_TASK]:
            subtree_dfs.append(
                join_nodes(small_nodes)
                .groupBy("node")
                .applyInArrow(grow_subtree, NODES_SCHEMA)
            )
        large_nodes, splits, level = (
            [node for node in level if node.n > _ROWS_PER_TASK],
            [],
            [],
        )
        for *fields, left_n, left_events in (
            _find_best_splits(join_nodes(large_nodes), criteria.min_leaf).collect()
            if large_nodes
            else ()
        ):
            splits.append(split := Node(*fields))
            level.append(Node(2 * split.node, left_n, left_events))
            level.append(
                Node(2 * split.node + 1, split.n - left_n, split.events - left_events)
            )
        nodes += splits + level
        require_model_size(len(nodes))
        if any(map(criteria.may_split, level)):
            child_id_expr = "2 * node + int(x[variable] > threshold) AS node"
            counts_df = materialize(
                join_nodes(splits).selectExpr("x", "n", "events", child_id_expr)
            )
    if subtree_dfs:
        subtree_nodes_df = materialize(union_all(subtree_dfs).drop("tree"))
        require_model_size(subtree_nodes_df.count())
        nodes += [Node(*row) for row in subtree_nodes_df.collect()]
    return nodes


def _find_best_splits(counts_df: DataFrame, min_leaf: int) -> DataFrame:
    """Return each node's best split with positive gain, as ``Node`` fields plus left-child row and event counts."""
    value_counts_df = (
        counts_df.select(
            "node", "n", "events", posexplode("x").alias("variable", "threshold")
        )
        .groupBy("node", "variable", "threshold")
        .agg(F.sum("n").alias("ties"), F.sum("events").alias("tied_events"))
    )
    prefix_sums = {
        "below": sum_accumulator("ties"),
        "events_below": sum_accumulator("tied_events"),
    }
    totals = {"n": sum_accumulator("ties"), "events": sum_accumulator("tied_events")}
    return (
        running(
            value_counts_df,
            ["node", "variable"],
            ["threshold"],
            prefix_sums,
            overall=totals,
        )
        .selectExpr(
            "*", "below + ties AS left_n", "events_below + tied_events AS left_events"
        )
        .filter(f"least(left_n, n - left_n) >= {min_leaf}")
        .selectExpr("*", "double(left_events) * n - double(events) * left_n AS excess")
        .filter("excess != 0")
        .selectExpr("*", "excess * excess / (double(left_n) * (n - left_n)) AS gain")
        .groupBy("node", "n", "events")
        .agg(
            F.min(
                struct(-col("gain"), "variable", "threshold", "left_n", "left_events")
            ).alias("best")
        )
        .select(
            "node",
            "n",
            "events",
            "best.variable",
            "best.threshold",
            "best.left_n",
            "best.left_events",
        )
    )


def grow_tree_locally(
    columns: Sequence[np.ndarray],
    n: np.ndarray,
    events: np.ndarray,
    criteria: StoppingCriteria,
    root: int = 1,
    draw: tuple[np.random.Generator, int] | None = None,
) -> Iterator[Node]:
    """Yield the nodes of a tree grown in memory from one column per predictor. Each row represents ``n`` patients.

    If ``draw`` is given as (rng, k), each split considers up to k predictors sampled from those that vary in the node.
    """
    stack = [(root, np.arange(len(n), dtype=np.int32))]
    while stack:
        node_id, indices = stack.pop()
        node, best_gain = (
            Node(node_id, int(n.take(indices).sum()), int(events.take(indices).sum())),
            0.0,
        )
        candidates = [
            j
            for j, column in enumerate(columns)
            if criteria.may_split(node) and np.ptp(column.take(indices))
        ]
        for variable in (
            sorted(draw[0].permutation(candidates)[: draw[1]]) if draw else candidates
        ):
            gain, threshold = _find_best_threshold(
                node, indices, columns[variable], n, events, criteria.min_leaf
            )
            if gain > best_gain:
                node, best_gain = (
                    node._replace(variable=int(variable), threshold=threshold),
                    gain,
                )
        yield node
        if node.variable is not None:
            left_mask = columns[node.variable].take(indices) <= node.threshold
            stack += [
                (2 * node_id + 1, indices[~left_mask]),
                (2 * node_id, indices[left_mask]),
            ]


def _find_best_threshold(
    node: Node,
    indices: np.ndarray,
    column: np.ndarray,
    n: np.ndarray,
    events: np.ndarray,
    min_leaf: int,
) -> tuple[float, float | None]:
    """Return the maximum gain from splitting a node on one predictor, and the lowest threshold that achieves it."""
    sorted_indices = indices[column.take(indices).argsort()]
    values = column.take(sorted_indices)
    split_positions = np.flatnonzero(values[:-1] < values[1:])
    if not len(split_positions):
        return 0.0, None
    left_n, left_events = (
        counts.take(sorted_indices).cumsum(dtype=float)[split_positions]
        for counts in (n, events)
    )
    meets_min_leaf = np.minimum(left_n, node.n - left_n) >= min_leaf
    gains = (
        meets_min_leaf
        * (left_events * node.n - node.events * left_n) ** 2
        / (left_n * (node.n - left_n))
    )
    return gains.max(), float(values[split_positions[gains.argmax()]])


def vectors_to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert one or more equal-length lists of doubles to the rows of a matrix. Nulls become NaN."""
    chunked = pa.chunked_array([vectors]) if isinstance(vectors, pa.Array) else vectors
    return (
        chunked.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def nodes_to_table(tree: int, nodes: Iterator[Node]) -> pa.Table:
    """Convert nodes to an Arrow table matching ``NODES_SCHEMA``."""
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.float64()]
    columns = zip(*((tree, *node) for node in nodes))
    return pa.table(list(map(pa.array, columns, types)), ["tree", *Node._fields])


def require_model_size(nodes: int) -> None:
    """Raise ``ValueError`` if the model has too many nodes to collect to the driver."""
    if nodes > MAX_NODES:
        raise ValueError(
            f"the model has more than {MAX_NODES} nodes; lower its depth or raise its leaf size"
        )
