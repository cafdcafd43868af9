"""Link 64-bit fingerprints within a given Hamming distance using a self-join of binary tries.

Trie nodes are traversed in pairs, and a pair is pruned as soon as the Hamming distance between its prefixes exceeds the
maximum. Pruning is ineffective near the root, so the bits are split into blocks and several tries are built, each with
a different combination of leading blocks. Any two matching fingerprints share the leading blocks of at least one trie,
so the traversal can start below that prefix without missing any link.

Spark expands pairs of large nodes. Once a pair is small enough, a single task finishes its traversal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cohortmill.llm.arrays import run_offsets
from cohortmill.llm.components import LINKS_SCHEMA, merge_labels
from cohortmill.llm.tables import checkpoint_to_storage
from cohortmill.operators.joins import dimension_join
from cohortmill.operators.reshape import union_all

MAX_NODE_SIZE = 2**14

_BITS_PER_STEP = 4
_MEAN_ROOT_SIZE = 32
_PAIR_BATCH_SIZE = 2**17

# The side of a node pair that a fingerprint belongs to. _BOTH means the node is paired with itself.
_BOTH, _LEFT, _RIGHT = range(3)
_PAIR_KEY_COLUMNS = ["trie", "pair"]


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_node_size: int = MAX_NODE_SIZE
) -> DataFrame:
    """Return links that connect, directly or transitively, all distinct ``node`` values within ``max_distance`` bits.

    In addition to its current batch, a task buffers at most two trie nodes of ``max_node_size`` fingerprints.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("the number of differing bits must be between 0 and 16")
    paths, depth = _bit_orders(max_distance, fingerprints.count())
    entries = fingerprints.select(
        "node", posexplode(array(*paths)).alias("trie", "path")
    )
    entries = entries.withColumn("pair", _prefix(depth))
    skewed_roots = checkpoint_to_storage(
        entries.groupBy(_PAIR_KEY_COLUMNS)
        .count()
        .filter(col("count") > max_node_size)
        .select(_PAIR_KEY_COLUMNS)
    )
    candidate_dfs = [
        dimension_join(
            entries, skewed_roots, _PAIR_KEY_COLUMNS, "left_anti"
        ).withColumn("side", lit(_BOTH))
    ]
    candidate_dfs += _split_roots(
        skewed_roots,
        dimension_join(entries, skewed_roots, _PAIR_KEY_COLUMNS).drop("pair"),
        depth,
        max_distance,
        max_node_size,
    )

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_pair(batches):
            yield _join_pairs(batch, max_distance)

    return (
        union_all(candidate_dfs)
        .repartition(*_PAIR_KEY_COLUMNS)
        .sortWithinPartitions(*_PAIR_KEY_COLUMNS, "side", "path")
        .mapInArrow(traverse, LINKS_SCHEMA)
    )


def _bit_orders(max_distance: int, n_fingerprints: int) -> tuple[list[Column], int]:
    """Return the bit-permuted fingerprint for each trie and the prefix length, which grows with ``n_fingerprints``."""
    n_prefix_blocks = 2
    while (
        n_fingerprints >> n_prefix_blocks * (64 // (max_distance + n_prefix_blocks))
        > _MEAN_ROOT_SIZE
    ):
        n_prefix_blocks += 1
    n_blocks = max_distance + n_prefix_blocks
    blocks = list(pairwise(64 * block // n_blocks for block in range(n_blocks + 1)))
    paths = []
    for prefix_blocks in combinations(blocks, n_prefix_blocks):
        terms, shift = [], 64
        for low, high in [
            *prefix_blocks,
            *(block for block in blocks if block not in prefix_blocks),
        ]:
            shift -= high - low
            terms.append(
                f"shiftleft(shiftrightunsigned(node, {low}) & {2 ** (high - low) - 1}L, {shift})"
            )
        paths.append(expr(" | ".join(terms)))
    return paths, n_prefix_blocks * (64 // n_blocks)


def _prefix(depth: int) -> Column:
    return shiftrightunsigned("path", max(64 - depth, 0))


def _split_roots(
    roots: DataFrame,
    entries: DataFrame,
    depth: int,
    max_distance: int,
    max_node_size: int,
) -> Iterator[DataFrame]:
    """Split skewed roots a few bits at a time, yielding the entries of node pairs that fit within ``max_node_size``."""
    pairs = roots.select("trie", col("pair").alias("left"), col("pair").alias("right"))
    while not pairs.isEmpty():
        parent = _prefix(depth)
        depth = depth + _BITS_PER_STEP
        children = entries.groupBy("trie", parent, _prefix(depth)).count()
        expanded = checkpoint_to_storage(
            pairs.join(
                children.toDF("trie", "left", "left_child", "left_size"),
                ["trie", "left"],
            )
            .join(
                children.toDF("trie", "right", "right_child", "right_size"),
                ["trie", "right"],
            )
            .selectExpr(
                "trie",
                "left_child AS left",
                "right_child AS right",
                "greatest(left_size, right_size) AS size",
            )
            .filter(f"left <= right AND bit_count(left ^ right) <= {max_distance}")
        )
        pairs = expanded.filter(col("size") > max_node_size).drop("size")
        small_pairs = expanded.filter(col("size") <= max_node_size)
        sides = when(
            col("left") == col("right"), create_map(lit(_BOTH), "left")
        ).otherwise(create_map(lit(_LEFT), "left", lit(_RIGHT), "right"))
        pair_key = xxhash64(lit(depth), "left", "right").alias("pair")
        pair_prefixes = small_pairs.select(
            "trie", pair_key, explode(sides).alias("side", "prefix")
        )
        yield dimension_join(
            entries.withColumn("prefix", _prefix(depth)),
            pair_prefixes,
            ["trie", "prefix"],
        ).drop("prefix")


def _rebatch_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted entries so that no node pair spans a batch boundary."""
    buffer = []
    for batch in batches:
        entries = pa.concat_batches([*buffer, batch])
        last_pair_start = run_offsets(
            *(entries[name].to_numpy() for name in _PAIR_KEY_COLUMNS)
        )[-2]
        if last_pair_start:
            yield entries[:last_pair_start]
        buffer = [entries[last_pair_start:]]
    yield from buffer


def _join_pairs(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    side = batch["side"].to_numpy()
    offsets = run_offsets(*(batch[name].to_numpy() for name in _PAIR_KEY_COLUMNS), side)
    # Spark sorts longs as signed. Flipping the sign bit puts them in unsigned order and preserves Hamming distances.
    tries = Tries.over(
        batch["path"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63), offsets
    )
    root_side = side[offsets[:-1]]
    left_roots = np.flatnonzero(root_side != _RIGHT)
    labels = np.arange(len(nodes))
    for matches in tries.close_pairs(
        left_roots, left_roots + (root_side[left_roots] == _LEFT), max_distance
    ):
        labels = merge_labels(labels, *matches)
    return pa.record_batch({"node": nodes, "root": nodes[labels]}).filter(
        nodes != nodes[labels]
    )


@dataclass(frozen=True)
class Tries:
    """Path-compressed binary tries, stored as arrays indexed by node.

    A node's prefix is its ``path`` with ``open_bits`` masked out; the mask is zero for a leaf. ``row`` is the index of
    its first entry, and its children are ``child`` and ``child + 1``.
    """

    path: np.ndarray
    open_bits: np.ndarray
    row: np.ndarray
    child: np.ndarray

    @classmethod
    def over(cls, paths: np.ndarray, offsets: np.ndarray) -> "Tries":
        """Build one trie per sorted run of distinct paths, delimited by ``offsets``. The root of run k is node k."""
        levels, n_nodes = [], 0
        first, last = offsets[:-1], offsets[1:] - 1
        while len(first):
            open_bits = paths[first] ^ paths[last]
            for shift in (1, 2, 4, 8, 16, 32):
                open_bits |= open_bits >> shift
            is_internal = open_bits > 0
            n_nodes = n_nodes + len(first)
            levels.append(
                (
                    paths[first],
                    open_bits,
                    first,
                    n_nodes + 2 * (np.cumsum(is_internal) - 1),
                )
            )
            first = first[is_internal]
            last = last[is_internal]
            branching_bit = (open_bits[is_internal] >> 1) + 1
            last_zero, first_one = first, last
            while (first_one - last_zero > 1).any():
                middle = (last_zero + first_one) // 2
                is_bit_set = paths[middle] & branching_bit > 0
                last_zero = np.where(is_bit_set, last_zero, middle)
                first_one = np.where(is_bit_set, middle, first_one)
            first = np.column_stack([first, first_one]).ravel()
            last = np.column_stack([last_zero, last]).ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs within ``max_distance`` under the given node pairs, searching depth-first to bound memory."""
        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            distances = np.bitwise_count(
                (self.path[a] ^ self.path[b]) & ~(self.open_bits[a] | self.open_bits[b])
            )
            a, b = a[distances <= max_distance], b[distances <= max_distance]
            a_is_shallower = self.open_bits[a] >= self.open_bits[b]
            shallower = np.where(a_is_shallower, a, b)
            deeper = np.where(a_is_shallower, b, a)
            is_leaf_pair = self.open_bits[shallower] == 0
            is_self_pair = a == b
            yield self.row[a[is_leaf_pair & ~is_self_pair]], self.row[
                b[is_leaf_pair & ~is_self_pair]
            ]

            self_child = self.child[shallower[~is_leaf_pair & is_self_pair]]
            split_child = self.child[shallower[~is_leaf_pair & ~is_self_pair]]
            other = deeper[~is_leaf_pair & ~is_self_pair]
            a = np.concatenate(
                [self_child, self_child, self_child + 1, split_child, split_child + 1]
            )
            b = np.concatenate(
                [self_child, self_child + 1, self_child + 1, other, other]
            )
            batches = (
                slice(start, start + _PAIR_BATCH_SIZE)
                for start in range(0, len(a), _PAIR_BATCH_SIZE)
            )
            stack += [(a[batch], b[batch]) for batch in batches]
