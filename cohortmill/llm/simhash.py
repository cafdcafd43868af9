"""Near-duplicate detection with SimHash (Charikar, 2002): texts that share most shingles get similar fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64

from cohortmill.functions.values import fill_null
from cohortmill.llm.components import find_component_representatives
from cohortmill.llm.hamming import hamming_links
from cohortmill.llm.tables import checkpoint_to_storage, sanitize_text
from cohortmill.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint as a long. A bit is set if it is set in the XXH64 of over half of the shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Shingles are weighted by frequency. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null text and text with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in encoded],
            pa.int64(),
        )

    return fingerprint_udf(sanitize_text(text))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest doc_id in the connected component) for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Texts are not
    truncated. Null and empty texts have fingerprint 0 and are matched normally, as are rows with a duplicate or null
    doc_id. component_id is null only if every doc_id in the group is null. Other columns are ignored, and empty input
    gives empty output.
    """
    members = checkpoint_to_storage(
        docs.select(
            col("doc_id").alias("member"), simhash("text", shingle_words).alias("node")
        )
    )
    grouped_df = lookup_join(
        members, _find_group_representatives(members, max_distance), ["node"]
    )
    return grouped_df.selectExpr(
        "member AS doc_id", "node AS fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns regardless of name.

    The row with the smallest doc_id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    row = struct("*")
    sort_keys = {
        "lacks_id": isnull("doc_id"),
        "id": fill_null("doc_id", 0),
        "content": xxhash64(row.cast("string")),
    }
    key_cols = [value.alias(name) for name, value in sort_keys.items()]
    members = checkpoint_to_storage(
        docs.select(
            struct(*key_cols).alias("member"),
            simhash("text", shingle_words).alias("node"),
        )
    )
    representatives = checkpoint_to_storage(
        _find_group_representatives(members, max_distance).select("leader.*").distinct()
    )
    distinct_df = docs.select(*key_cols, row.alias("row")).dropDuplicates(
        list(sort_keys)
    )
    return distinct_df.join(representatives, list(sort_keys), "left_semi").select(
        "row.*"
    )


def _find_group_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to the smallest member of its group. Fingerprints are deduplicated before the search."""
    nodes = checkpoint_to_storage(
        members.groupBy("node").agg(F.min("member").alias("first"))
    )
    return find_component_representatives(nodes, hamming_links(nodes, max_distance))
