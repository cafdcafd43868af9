"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is built only from the histogram of chunk lengths, so its size depends on the sequence length rather
than the corpus size. Each chunk is then assigned a slot in the plan by its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortmill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from cohortmill.llm.tables import checkpoint_to_storage, select_id_and_text
from cohortmill.llm.tokenization import TokenizerFile, append_end_id
from cohortmill.operators.joins import dimension_join
from cohortmill.operators.ordered import with_row_number
from cohortmill.runtime import create_small_dataframe

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENTS_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, first_offset long, repeats long"


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences, each holding chunks of the given ``lengths`` (``used`` tokens total)."""

    used: int
    lengths: tuple[int, ...]
    count: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: TokenizerFile, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into chunks of at most ``max_length`` tokens.

    Returns doc_id, start, length, doc_tokens, and the chunk's ``ids`` as little-endian 32-bit integers. Null or empty
    text yields one chunk with only the end id. Every row is a document, even if its doc_id is null or duplicated.
    Other columns are ignored. If most documents fill just over half a sequence, use smaller chunks to reduce padding.
    """
    get_encoder = tokenizer.on_workers(docs.sparkSession)

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = append_end_id(get_encoder()(batch["text"]), end_id)
            doc_tokens = np.diff(offsets)
            chunk_counts = -(-doc_tokens // max_length)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            start = concat_ranges(0, chunk_counts) * max_length
            length = np.minimum(doc_tokens[doc_idx] - start, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": binary_array(ids, sizes_to_offsets(length)),
                }
            )

    return select_id_and_text(docs).mapInArrow(chunk_documents, _CHUNKS_SCHEMA)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the shortest packs they fit in, one pattern at a time.

    Chunks that fit no existing pack go into as few new packs as possible. Each length adds at most three patterns.
    """
    patterns: list[PackingPattern] = []

    def push_pattern(used: int, lengths: tuple[int, ...], count: int) -> None:
        if used and count:
            heapq.heappush(patterns, PackingPattern(used, lengths, count))

    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_pending, shortest.count)
            push_pattern(
                shortest.used + length, (*shortest.lengths, length), n_assigned
            )
            push_pattern(shortest.used, shortest.lengths, shortest.count - n_assigned)
            n_pending -= n_assigned
        chunks_per_pack = capacity // length
        full_packs, remainder = divmod(n_pending, chunks_per_pack)
        push_pattern(length * chunks_per_pack, (length,) * chunks_per_pack, full_packs)
        push_pattern(length * remainder, (length,) * remainder, 1)
    return sorted(patterns, reverse=True)


def _places(patterns: Sequence[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of chunk ranks and the starting sequence and offset for each length in each pattern."""
    last_rank_by_length: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            previous_rank = last_rank_by_length.get(length, 0)
            last_rank_by_length[length] = previous_rank + repeats * pattern.count
            yield {
                "length": length,
                "first_rank": previous_rank + 1,
                "last_rank": last_rank_by_length[length],
                "first_sequence": first_sequence,
                "first_offset": offset,
                "repeats": repeats,
            }
            offset += repeats * length
        first_sequence += pattern.count


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``. Only a ``length`` column is required.

    Chunks of equal length are ranked by row hash using range partitioning, so a skewed length is spread over many tasks
    and the result does not depend on input partitioning. Duplicate rows each get their own slot, and empty input gives
    empty output. Existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length is
    null or outside 1..capacity.
    """
    chunk = struct("*")
    checkpointed = checkpoint_to_storage(
        chunks.drop("sequence_id", "offset").select(
            col("length").cast("long").alias("length"),
            xxhash64(chunk).alias("draw"),
            chunk.alias("piece"),
        )
    )
    # The position in the checkpoint files is a unique key even for duplicates, and keeps token ids out of the ranking.
    keyed = checkpointed.withColumn(
        "position", struct("_metadata.row_index", "_metadata.file_name")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = create_small_dataframe(
        chunks.sparkSession,
        _places(plan_patterns(histogram, capacity)),
        _PLACEMENTS_SCHEMA,
    )
    ranked = with_row_number(
        keyed.drop("piece"), ["length"], ["draw", "position"], "rank"
    )
    assignments = (
        dimension_join(ranked, placements, ["length"])
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .selectExpr(
            "position",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )
    return keyed.join(assignments, "position").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, its chunks' doc_ids and offsets, and its padded ``ids``.

    A sequence whose length is a power of two can be batched as is, so it is not padded.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )
