"""Exact substring deduplication across documents, using a distributed sparse suffix array.

1. A suffix with a unique prefix cannot be part of a duplicate. These are filtered out by hash, so only the passages
   around the remaining suffixes are sorted. Hash collisions only add a few extra candidates.
2. The suffixes are range-partitioned into buckets by prefix, using sampled boundaries. Ties are broken by document
   and position, so a very frequent string is spread over many buckets instead of causing skew.
3. Each bucket is sorted with multikey quicksort to find the duplicates within it (``suffixes.py``).
4. A bucket's first and last prefixes may also occur in adjacent buckets, so the first occurrence of each window with
   such a prefix is compared across buckets.

Every removal is verified by a byte-for-byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    char_length,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    octet_length,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from cohortmill.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches,
)
from cohortmill.llm.suffixes import (
    MAX_WIDTH,
    find_anchor_spans,
    has_earlier_duplicate,
    anchor_prefix_length,
    hash_anchor_prefixes,
    multikey_ranks,
    sort_bucket,
)
from cohortmill.llm.tables import (
    checkpoint_to_storage,
    select_id_and_text,
    sanitize_text,
)
from cohortmill.operators.reshape import union_all

WINDOW_BYTES = 50
SUFFIXES_PER_BUCKET = 250_000

# Spark samples at most three million rows for range boundaries, which is enough to balance this many buckets.
_MAX_BUCKETS_PER_PASS = 100_000

# Spans are shuffled in blocks, one per batch and destination, which is much cheaper than one row per span. ``key``
# identifies a document: it is a collision-free hash of the id, and also includes the text if ids are not unique.
_SPANS_SCHEMA = "destination int, key array<long>, start array<int>, length array<int>"
_WINDOWS_SCHEMA = f"{_SPANS_SCHEMA}, doc_id array<long>, text array<binary>"
_PASSAGES_SCHEMA = "doc_id long, key long, start int, text binary, suffixes long"
_SUFFIXES_SCHEMA = "doc_id long, key long, start int, lead short, text binary"

# Sentinel hash for spans that are already known to contain a duplicate anchor.
_KNOWN = 0

Batches = Iterator[pa.RecordBatch]


def find_duplicate_spans(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Find all bytes covered by a ``width``-byte substring that also occurs in a document with a smaller doc_id.

    Returns one row per input row: doc_id, n_bytes, the ``starts`` and ``lengths`` of the maximal duplicate spans, and
    the remaining bytes as ``kept``. Matching uses the full, original UTF-8 text and never crosses a document boundary.
    Null text is treated as empty, and texts shorter than ``width`` have no duplicate spans. Rows with the same doc_id
    are not matched against each other, and rows with a null doc_id are excluded from matching. Other columns are
    ignored, and empty input gives empty output.

    Each task sorts about ``bucket_suffixes`` suffixes, using roughly 600 bytes of memory per suffix.
    """
    marked_df = _with_duplicate_spans(select_id_and_text(docs), width, bucket_suffixes)
    return marked_df.select(
        "row.doc_id",
        octet_length("row.text").cast("long").alias("n_bytes"),
        "starts",
        "lengths",
        _strip_duplicate_bytes(whole_characters=False).alias("kept"),
    )


def remove_duplicate_spans(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, preserving all columns.

    A character that is partly covered by a span is removed entirely. Documents whose text is fully removed are dropped,
    but those that were already null or empty are unchanged. If present, ``n_chars`` is recomputed for modified rows.
    """
    has_duplicates = size("starts") > 0
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", char_length("kept").cast(docs.schema["n_chars"].dataType)
        )
    marked_df = _with_duplicate_spans(docs, width, bucket_suffixes)
    stripped_df = marked_df.withColumn(
        "kept", _strip_duplicate_bytes(whole_characters=True).cast("string")
    )
    output_rows = when(~has_duplicates, array("row")).when(
        col("kept") != "", array(updated_row)
    )
    return stripped_df.select(inline(output_rows))


def _with_duplicate_spans(
    docs: DataFrame, width: int, bucket_suffixes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with the starts and lengths of its duplicate spans."""
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"the width must be between 1 and {MAX_WIDTH}")
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    doc_id = col("doc_id").cast("long")
    total_bytes_col = coalesce(F.sum(octet_length("text")), lit(0))
    total_bytes, has_duplicate_ids = texts.agg(
        total_bytes_col, count("*") > count_distinct("doc_id")
    ).first()
    key = xxhash64(
        doc_id, when(doc_id.isNull() | lit(has_duplicate_ids), sanitize_text())
    ).alias("key")
    texts = texts.select("doc_id", key, col("text").cast("binary"))
    # About one in every width / 4 positions is an anchor, and a task can hold twice as many hashes as suffixes.
    num_partitions = math.ceil(2 * total_bytes / width / bucket_suffixes)
    num_partitions = max(
        num_partitions, docs.sparkSession.sparkContext.defaultParallelism
    )

    candidates = checkpoint_to_storage(
        _merge_spans_by_document(_find_candidate_spans(texts, width, num_partitions))
    )
    passages = checkpoint_to_storage(_extract_passages(texts, candidates, width))
    bucket_results = union_all(
        checkpoint_to_storage(_sort_buckets(suffixes, width, num_partitions))
        for suffixes in _range_partition_suffixes(
            passages, width, bucket_suffixes, total_bytes
        )
    )
    cross_bucket_spans = _find_cross_bucket_duplicates(
        bucket_results.select(inline("windows")), width, num_partitions
    )
    spans = checkpoint_to_storage(
        _merge_spans_by_document(
            bucket_results.select(inline("spans")).unionByName(cross_bucket_spans)
        )
    )

    marked_df = docs.select(key, struct("*").alias("row")).join(spans, "key", "left")
    empty_array = array().cast("array<int>")
    return marked_df.select(
        "row",
        coalesce("start", empty_array).alias("starts"),
        coalesce("length", empty_array).alias("lengths"),
    )


def _find_candidate_spans(
    texts: DataFrame, width: int, num_partitions: int
) -> DataFrame:
    """Return the spans of all anchors whose prefix hash occurs more than once."""

    def emit_hash_blocks(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            for anchors in find_anchor_spans(data, offsets, width):
                spans = (
                    batch["key"].to_numpy()[anchors.text],
                    anchors.start - offsets[anchors.text],
                    anchors.stop - anchors.start,
                )
                yield from _build_hash_blocks(
                    hash_anchor_prefixes(
                        data, anchors.anchor, anchor_prefix_length(width)
                    ),
                    *spans,
                    num_partitions,
                )

    def keep_duplicates(blocks: pa.Table) -> pa.Table:
        hashes, *spans = _flatten_blocks(blocks, "hash", "key", "start", "length")
        is_duplicate = _flag_duplicates(hashes)[0] | (hashes == _KNOWN)
        return pa.table(
            _build_span_blocks(
                *(values[is_duplicate] for values in spans), num_partitions
            )
        )

    hash_blocks = texts.drop("doc_id").mapInArrow(
        emit_hash_blocks, f"{_SPANS_SCHEMA}, hash array<int>"
    )
    return hash_blocks.groupBy("destination").applyInArrow(
        keep_duplicates, _SPANS_SCHEMA
    )


def _build_hash_blocks(
    hashes: np.ndarray,
    key: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    num_partitions: int,
) -> Batches:
    """Emit each distinct hash once per batch. Spans whose hash repeats within the batch are emitted as ``_KNOWN``."""
    is_duplicate, is_first = _flag_duplicates(hashes)
    known_spans = _merged(key[is_duplicate], start[is_duplicate], length[is_duplicate])
    yield _blocks(
        known_spans[0] % num_partitions,
        *known_spans,
        hash=np.full(len(known_spans[0]), _KNOWN, np.int32),
    )
    hashes, *spans = (values[is_first] for values in (hashes, key, start, length))
    yield _blocks((hashes >> 32) % num_partitions, *spans, hash=hashes.astype(np.int32))


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all values that occur more than once, and exactly one occurrence of each distinct value."""
    order = np.argsort(values)
    runs = run_offsets(values[order])
    is_duplicate = np.ones(len(values), bool)
    is_first = np.zeros(len(values), bool)
    is_duplicate[order[runs[:-1][np.diff(runs) == 1]]] = False
    is_first[order[runs[:-1]]] = True
    return is_duplicate, is_first


def _extract_passages(texts: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """Extract the bytes of each span and count its suffixes to sort."""

    def slice_passages(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            (starts, span_offsets), (lengths, _) = flatten_lists(
                batch["start"]
            ), flatten_lists(batch["length"])
            data, offsets = flatten_bytes(batch["text"])
            text_index = np.repeat(np.arange(len(batch)), np.diff(span_offsets))
            bounds = zip((offsets[text_index] + starts).tolist(), lengths.tolist())
            passages = pa.array(
                [data[start : start + length].tobytes() for start, length in bounds],
                pa.binary(),
            )
            suffix_counts = np.zeros(len(text_index), np.int64)
            for anchors in find_anchor_spans(*flatten_bytes(passages), width):
                suffix_counts += np.bincount(anchors.text, minlength=len(text_index))
            ids = {name: batch[name].take(text_index) for name in ("doc_id", "key")}
            yield pa.record_batch(
                {**ids, "start": starts, "text": passages, "suffixes": suffix_counts}
            )

    return (
        texts.dropDuplicates(["key"])
        .join(spans, "key")
        .mapInArrow(slice_passages, _PASSAGES_SCHEMA)
    )


def _range_partition_suffixes(
    passages: DataFrame, width: int, bucket_suffixes: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Yield the suffixes, range-partitioned into buckets using sampled boundaries.

    Suffixes overlap, so their total size can be several times that of the corpus. They are processed in waves of about
    ``wave_bytes``, with only one wave on disk at a time. Suffixes with the same prefix are always in the same wave.
    """
    num_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 1
    cores = passages.sparkSession.sparkContext.defaultParallelism
    bucket_bytes = bucket_suffixes * 1.25 * width
    waves = math.ceil(
        num_suffixes
        / bucket_suffixes
        / min(max(wave_bytes / bucket_bytes, cores), _MAX_BUCKETS_PER_PASS)
    )
    num_buckets = max(math.ceil(num_suffixes / bucket_suffixes / waves), cores)
    prefix = substring("text", col("lead") + 1, anchor_prefix_length(width))
    for wave in range(waves):
        suffixes = passages.mapInArrow(
            partial(_generate_suffixes, width=width, wave=wave, waves=waves),
            _SUFFIXES_SCHEMA,
        )
        yield suffixes.repartitionByRange(num_buckets, prefix, "key", "start")


def _generate_suffixes(passages: Batches, width: int, wave: int, waves: int) -> Batches:
    for batch in split_batches(passages):
        data, offsets = flatten_bytes(batch["text"])
        for anchors in find_anchor_spans(data, offsets, width, at_once=2**14):
            in_wave = (
                hash_anchor_prefixes(data, anchors.anchor, anchor_prefix_length(width))
                % waves
                == wave
            )
            text_index, start, stop, anchor = (values[in_wave] for values in anchors)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_index),
                    "key": batch["key"].take(text_index),
                    "start": (
                        batch["start"].to_numpy()[text_index]
                        + start
                        - offsets[text_index]
                    ).astype(np.int32),
                    "lead": (anchor - start).astype(np.int16),
                    "text": binary_array(
                        data[concat_ranges(start, stop - start)],
                        sizes_to_offsets(stop - start),
                    ),
                }
            )


def _sort_buckets(suffixes: DataFrame, width: int, num_partitions: int) -> DataFrame:
    """Return one row per bucket, with blocks of its duplicate ``spans`` and its unresolved boundary ``windows``."""

    def sort_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            bucket = pa.concat_batches(buffered)
            buffered.clear()
            doc_id, key, start, anchor_offset = (
                bucket[name].to_numpy() for name in ("doc_id", "key", "start", "lead")
            )
            data, offsets = flatten_bytes(bucket["text"])
            duplicates, (rows, window_starts, _) = sort_bucket(
                data, offsets, anchor_offset, doc_id, width
            )
            windows = sliding_window_view(data, width)[offsets[rows] + window_starts]
            spans = (
                key[duplicates.row],
                start[duplicates.row] + duplicates.start,
                duplicates.length,
            )
            blocks = {
                "spans": _build_span_blocks(*spans, num_partitions),
                "windows": _build_window_blocks(
                    windows,
                    doc_id[rows],
                    key[rows],
                    start[rows] + window_starts,
                    num_partitions,
                ),
            }
            yield pa.record_batch(
                {
                    name: list_array(b.to_struct_array(), [0, len(b)])
                    for name, b in blocks.items()
                }
            )

    return suffixes.mapInArrow(
        sort_partition,
        f"spans array<struct<{_SPANS_SCHEMA}>>, windows array<struct<{_WINDOWS_SCHEMA}>>",
    )


def _build_window_blocks(
    windows: np.ndarray,
    doc_id: np.ndarray,
    key: np.ndarray,
    start: np.ndarray,
    num_partitions: int,
) -> pa.RecordBatch:
    """Hash-partition windows by content, merging overlapping occurrences within a document into one span."""
    width = windows.shape[1]
    ranks = multikey_ranks(np.hstack([windows, key[:, None].view(np.uint8)]))
    row_by_rank = np.empty_like(ranks)
    row_by_rank[ranks] = np.arange(len(ranks))
    rank, start, length = _merged(ranks, start, np.full(len(ranks), width))
    windows, doc_id, key = (
        values[row_by_rank[rank]] for values in (windows, doc_id, key)
    )
    offsets = np.arange(len(windows) + 1) * width
    destination = (
        hash_anchor_prefixes(windows.ravel(), offsets[:-1], width) % num_partitions
    )
    return _blocks(
        destination,
        key,
        start,
        length,
        doc_id=doc_id,
        text=binary_array(windows.ravel(), offsets),
    )


def _find_cross_bucket_duplicates(
    windows: DataFrame, width: int, num_partitions: int
) -> DataFrame:
    """Return the spans of boundary windows that also occur in another bucket with a smaller doc_id."""

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        doc_id, *spans = _flatten_blocks(blocks, "doc_id", "key", "start", "length")
        data, _ = flatten_bytes(blocks["text"].combine_chunks().flatten())
        is_duplicate = has_earlier_duplicate(
            multikey_ranks(data.reshape(-1, width)), doc_id
        )
        return pa.table(
            _build_span_blocks(
                *(values[is_duplicate] for values in spans), num_partitions
            )
        )

    return windows.groupBy("destination").applyInArrow(find_duplicates, _SPANS_SCHEMA)


def _merge_spans_by_document(blocks: DataFrame) -> DataFrame:
    """Return one row per key, with the ``start`` and ``length`` of its merged spans, sorted by position."""

    def merge_group(group: pa.Table) -> pa.Table:
        key, start, length = _merged(*_flatten_blocks(group, "key", "start", "length"))
        runs = run_offsets(key)
        return pa.table(
            {
                "key": key[runs[:-1]],
                "start": list_array(start, runs),
                "length": list_array(length, runs),
            }
        )

    return blocks.groupBy("destination").applyInArrow(
        merge_group, "key long, start array<int>, length array<int>"
    )


def _strip_duplicate_bytes(whole_characters: bool) -> Column:
    @arrow_udf("binary")
    def strip_spans_udf(
        texts: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        def strip_spans(text: bytes, start: np.ndarray, length: np.ndarray) -> bytes:
            parts = (
                text[a:b]
                for a, b in zip(
                    [0, *(start + length).tolist()], [*start.tolist(), len(text)]
                )
            )
            return b"".join(
                part.decode(errors="ignore").encode() if whole_characters else part
                for part in parts
            )

        (start, offsets), (length, _) = flatten_lists(starts), flatten_lists(lengths)
        spans = zip(np.split(start, offsets[1:-1]), np.split(length, offsets[1:-1]))
        return pa.array(
            [
                strip_spans(text.as_py(), *text_spans)
                for text, text_spans in zip(texts, spans)
            ],
            pa.binary(),
        )

    return strip_spans_udf(
        sanitize_text("row.text").cast("binary"), "starts", "lengths"
    )


def _merged(
    key: np.ndarray, start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans and merge adjacent or overlapping spans that have the same key."""
    unique_keys, key_index = np.unique(key, return_inverse=True)
    begin = key_index << 32 | start
    begin, end = np.sort(begin), np.sort(begin + length)
    is_gap = np.ones(len(key) + 1, bool)
    is_gap[1:-1] = begin[1:] > end[:-1]
    begin, end = begin[is_gap[:-1]], end[is_gap[1:]]
    return (
        unique_keys[begin >> 32],
        begin.astype(np.int32),
        (end - begin).astype(np.int32),
    )


def _build_span_blocks(
    key: np.ndarray, start: np.ndarray, length: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    key, start, length = _merged(key, start, length)
    return _blocks(key % num_partitions, key, start, length)


def _blocks(
    destination: np.ndarray,
    key: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    **extra_columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    order = (
        np.sort(destination.astype(np.int64) << 32 | np.arange(len(key))) & 2**32 - 1
    )
    runs = run_offsets(destination[order])
    columns = {
        "key": key,
        "start": start.astype(np.int32),
        "length": length.astype(np.int32),
        **extra_columns,
    }
    list_columns = {
        name: list_array(values.take(order), runs) for name, values in columns.items()
    }
    return pa.record_batch(
        {"destination": destination[order[runs[:-1]]].astype(np.int32), **list_columns}
    )


def _flatten_blocks(blocks: pa.Table, *names: str) -> list[np.ndarray]:
    return [flatten_lists(blocks[name].combine_chunks())[0] for name in names]
