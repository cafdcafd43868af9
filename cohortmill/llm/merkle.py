"""Merkle tree document fingerprints, using only built-in Spark SQL functions.

Text is split into sections at blank lines, and sections into paragraphs at newlines. Paragraphs are hashed from their
sentences, so single-paragraph texts can still match partially. A node's hash is the SHA-256 of its level name and its
children's hashes. Splitting is lossless, so two root hashes are equal if and only if the texts are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from cohortmill.llm.tables import sanitize_text

# The child field name and separator regex for each level, from the root down.
_LEVELS = (("sections", r"\n\n"), ("paragraphs", r"\n"), ("sentences", r" (?<=[.!?] )"))


def merkle_tree(text: Column | str) -> Column:
    """Build a Merkle tree as nested structs of a ``hash`` and child ``sections``, ``paragraphs`` or ``sentences``.

    The root hash is the fingerprint. Null text is treated as empty, and long text is not truncated.
    """
    return _build_node(sanitize_text(text), _LEVELS)


def _build_node(text: Column, levels: Sequence[tuple[str, str]]) -> Column:
    if not levels:
        return struct(sha2(concat(lit("text:"), text), 256).alias("hash"))
    (name, separator), *remaining_levels = levels

    def build_parent(children: Column) -> Column:
        digest = sha2(concat_ws(":", lit(name), children["hash"]), 256)
        return struct(digest.alias("hash"), children.alias(name))

    # Wrap the children in a single-element array so they are evaluated once, although the parent references them twice.
    children = transform(
        split(text, separator), lambda part: _build_node(part, remaining_levels)
    )
    return transform(array(children), build_parent)[0]


def _flatten_hashes(tree: Column) -> Column:
    paragraphs = flatten(tree["sections"]["paragraphs"])
    sentences = flatten(paragraphs["sentences"])
    return concat(
        array(tree["hash"]),
        tree["sections"]["hash"],
        paragraphs["hash"],
        sentences["hash"],
    )


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct nodes: 1 only for equal texts, 0 if no sentence is shared."""
    left_hashes = _flatten_hashes(left)
    right_hashes = _flatten_hashes(right)
    shared_nodes = 2 * size(array_intersect(left_hashes, right_hashes))
    total_nodes = size(array_distinct(left_hashes)) + size(array_distinct(right_hashes))
    return when(left["hash"] == right["hash"], 1.0).otherwise(
        shared_nodes / total_nodes
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id, the ``tree`` and its root hash as ``fingerprint`` for every row, without a shuffle.

    Null and duplicate ids are passed through. Other columns are ignored, and empty input gives empty output.
    """
    trees = docs.select("doc_id", merkle_tree("text").alias("tree"))
    return trees.withColumn("fingerprint", col("tree.hash"))


def compare_versions(
    df: DataFrame,
    version_columns: Sequence[str],
    keep_columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Compare each row's ``text`` with the text in each of ``version_columns``.

    Returns ``keep_columns``, ``fingerprint``, and for each version ``<version>_fingerprint`` and the Dice similarity
    ``near_<version>``. Nulls, duplicates and other columns are handled as in ``fingerprint_documents``.
    """
    trees = [
        merkle_tree(name).alias(f"tree_{i}")
        for i, name in enumerate(["text", *version_columns])
    ]
    base_tree = col("tree_0")
    version_trees = {
        name: col(f"tree_{i}") for i, name in enumerate(version_columns, start=1)
    }
    return df.select(struct(*keep_columns).alias("kept"), *trees).select(
        "kept.*",
        base_tree["hash"].alias("fingerprint"),
        *[
            tree["hash"].alias(f"{name}_fingerprint")
            for name, tree in version_trees.items()
        ],
        *[
            dice_similarity(base_tree, tree).alias(f"near_{name}")
            for name, tree in version_trees.items()
        ],
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` at the paragraph level, without reading any text.

    Returns doc_id, ``change`` (removed or added), and the zero-based section and paragraph indices in the version that
    contains the paragraph. Only subtrees whose hash is missing from the other version of that doc_id are traversed, so
    moved content is not an edit. A document with a null id, or present in only one version, is listed in full.
    """
    versions = [
        trees.selectExpr("doc_id", "tree.*").dropDuplicates(["doc_id", "hash"])
        for trees in (before, after)
    ]
    path_columns = ["doc_id"]
    for children, position in (("sections", "section"), ("paragraphs", "paragraph")):
        child = posexplode(children).alias(position, "child")
        versions = [
            nodes.select(*path_columns, child).select(
                *path_columns, position, "child.*"
            )
            for nodes in _anti_join_both_ways(*versions)
        ]
        path_columns.append(position)
    removed, added = (
        nodes.select(path_columns) for nodes in _anti_join_both_ways(*versions)
    )
    changes = removed.withColumn("change", lit("removed")).union(
        added.withColumn("change", lit("added"))
    )
    return changes.select("doc_id", "change", "section", "paragraph")


def _anti_join_both_ways(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    join_keys = ["doc_id", "hash"]
    return left.join(right.select(join_keys), join_keys, "left_anti"), right.join(
        left.select(join_keys), join_keys, "left_anti"
    )
