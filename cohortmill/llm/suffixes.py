"""Per-task routines for exact substring deduplication: select the suffixes to sort, and sort a single bucket.

A *window* is any ``width`` consecutive bytes of a text. Its *anchor* (minimizer) is the position in its first half with
the smallest prefix hash. This depends only on the window's content, so equal windows have equal anchors, and sorting
just the suffixes at anchors is enough to group them. Adjacent windows usually share an anchor, and the bytes they
cover form the *anchor span*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortmill.llm.arrays import sizes_to_offsets, run_offsets

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 2**16
_POSITION_MASK = np.uint64(2**18 - 1)

MAX_WIDTH = 2**12


class AnchorSpans(NamedTuple):
    """The text index, span bounds and position of each anchor. Positions are byte offsets in the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def anchor_prefix_length(width: int) -> int:
    """Return the number of bytes, starting at the anchor, that are guaranteed to be inside the window."""
    return (width + 1) // 2


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, width: int, at_once: int = 2**18
) -> Iterator[AnchorSpans]:
    """Yield the anchor spans of the texts delimited by ``offsets``, in batches of about ``at_once``.

    Each window belongs to exactly one span.
    """
    buffered: list[AnchorSpans] = []
    for block_start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        buffered.append(
            _find_anchor_spans_in_block(
                block_start,
                data[block_start : block_start + _WINDOW_BATCH_SIZE + width - 1],
                offsets,
                width,
            )
        )
        if (
            sum(len(spans.text) for spans in buffered) >= at_once
            or block_start + _WINDOW_BATCH_SIZE > len(data) - width
        ):
            yield AnchorSpans(*map(np.concatenate, zip(*buffered)))
            buffered = []


def _find_anchor_spans_in_block(
    block_start: int, block: np.ndarray, offsets: np.ndarray, width: int
) -> AnchorSpans:
    prefix_length = anchor_prefix_length(width)
    num_windows = len(block) - width + 1
    num_positions = len(block) - prefix_length + 1
    minimizers = (
        _words(block)[:num_positions] << np.uint64(8 * max(8 - prefix_length, 0))
    ) * _HASH_MULTIPLIER
    minimizers = minimizers & ~_POSITION_MASK | np.arange(
        num_positions, dtype=np.uint64
    )
    while len(minimizers) > num_windows:
        step = min(num_positions - len(minimizers) + 1, len(minimizers) - num_windows)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    anchor = (minimizers & _POSITION_MASK).view(np.int64)

    text_ends = (
        offsets[
            slice(
                *np.searchsorted(offsets, [block_start + 1, block_start + len(block)])
            )
        ]
        - block_start
    )
    cross_text_windows = (text_ends[:, None] - np.arange(1, width)).ravel()
    anchor[
        cross_text_windows[
            (cross_text_windows >= 0) & (cross_text_windows < num_windows)
        ]
    ] = -1
    runs = run_offsets(anchor)
    is_within_text = anchor[runs[:-1]] >= 0
    start = runs[:-1][is_within_text]
    stop = runs[1:][is_within_text] + width - 1
    text_index = np.searchsorted(offsets, block_start + start, "right") - 1
    return AnchorSpans(
        text_index, block_start + start, block_start + stop, block_start + anchor[start]
    )


def _words(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def hash_anchor_prefixes(
    data: np.ndarray, anchors: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``prefix_length`` bytes starting at each anchor. Anchors are in ascending order."""
    hashes = np.zeros(len(anchors), np.uint64)
    first_anchor = anchors.min(initial=len(data))
    words = _words(data[first_anchor : anchors.max(initial=0) + prefix_length])
    for offset in range(0, prefix_length, 8):
        hashes = (
            hashes
            ^ words[anchors - first_anchor + offset]
            << np.uint64(8 * max(offset + 8 - prefix_length, 0))
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def multikey_ranks(
    strings: np.ndarray, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Rank the rows of a byte matrix with multikey quicksort (Bentley and Sedgewick, 1997).

    A row's rank is the number of rows that sort before it. Each segment is partitioned three ways around the pivot's
    next eight bytes, and only the equal partition advances to the following bytes. Each step is vectorized over all
    active segments. Rows are ordered first by ``group_ids``, which must be in ascending order.
    """
    words = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    ranks, rows, rng = (
        np.empty(len(words), np.int64),
        np.arange(len(words)),
        np.random.default_rng(0),
    )
    bounds = run_offsets(np.zeros(len(words)) if group_ids is None else group_ids)
    low, size, depth = bounds[:-1], np.diff(bounds), np.zeros(len(bounds) - 1, np.int64)
    while True:
        is_active = (size > 1) & (depth < words.shape[1])
        is_active_row = np.repeat(is_active, size)
        ranks[rows.compress(~is_active_row)] = np.repeat(low, size * ~is_active)
        rows, (low, size, depth) = rows.compress(is_active_row), (
            values.compress(is_active) for values in (low, size, depth)
        )
        if not len(rows):
            return ranks
        segment_starts = sizes_to_offsets(size)[:-1]
        word = words.take(rows * words.shape[1] + np.repeat(depth, size))
        pivot = np.repeat(
            word[segment_starts + (rng.random() * size).astype(np.int64)], size
        )
        is_less, is_equal, is_greater = word < pivot, word == pivot, word > pivot
        num_less, num_equal = (
            np.add.reduceat(mask, segment_starts, dtype=np.int64)
            for mask in (is_less, is_equal)
        )
        rows = np.concatenate(
            [rows.compress(mask) for mask in (is_less, is_equal, is_greater)]
        )
        low = np.concatenate([low, low + num_less, low + num_less + num_equal])
        size = np.concatenate([num_less, num_equal, size - num_less - num_equal])
        depth = np.concatenate([depth, depth + 1, depth])


class Spans(NamedTuple):
    """Byte ranges, each given by the row index of its anchor span and a start and length within that span."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray


def sort_bucket(
    data: np.ndarray,
    offsets: np.ndarray,
    anchor_offset: np.ndarray,
    doc_id: np.ndarray,
    width: int,
) -> tuple[Spans, Spans]:
    """Find the windows in a bucket of anchor spans that also occur in a document with a smaller doc_id.

    ``anchor_offset`` is the position of each anchor within its span. Suffixes are first sorted by prefix. Ties are
    sorted by the full anchor span, which resolves the interior of long duplicates in one step. The remaining candidates
    are sorted window by window.

    Returns the duplicate spans and the unresolved boundary windows. The lowest and highest prefixes may also occur in
    adjacent buckets, so a window's first occurrence in this bucket may not be its first overall.
    """
    prefix_length = anchor_prefix_length(width)
    length = np.diff(offsets)
    max_length = 2 * width - prefix_length
    strings = sliding_window_view(np.pad(data, (0, max_length)), max_length)
    anchor = offsets[:-1] + anchor_offset

    prefix_rank = multikey_ranks(strings[anchor, :prefix_length])
    sorted_rows = np.argsort(prefix_rank)
    rows = sorted_rows[
        _is_in_multiple_documents(prefix_rank[sorted_rows], doc_id[sorted_rows])
    ]
    span_bytes = strings[offsets[rows]] * (np.arange(max_length) < length[rows, None])
    span_bytes = np.hstack(
        [span_bytes, length[rows, None].astype(">u2").view(np.uint8)]
    )
    is_duplicate_span = has_earlier_duplicate(
        multikey_ranks(span_bytes, prefix_rank[rows]), doc_id[rows]
    )
    duplicate_rows = rows[is_duplicate_span]
    duplicates = [
        (duplicate_rows, np.zeros_like(duplicate_rows), length[duplicate_rows])
    ]
    boundary_windows = []

    at_boundary = (prefix_rank == 0) | (prefix_rank == prefix_rank.max())
    is_candidate = at_boundary.copy()
    rows = rows[~is_duplicate_span]
    (
        is_candidate[rows[_is_in_multiple_documents(prefix_rank[rows], doc_id[rows])]],
        is_candidate[duplicate_rows],
    ) = (True, False)
    rows = sorted_rows[is_candidate[sorted_rows]]
    for shift in range(width - prefix_length + 1):
        window_rows = rows[
            (anchor_offset[rows] >= shift)
            & (anchor_offset[rows] - shift + width <= length[rows])
        ]
        is_duplicate = has_earlier_duplicate(
            multikey_ranks(
                strings[anchor[window_rows] - shift, :width], prefix_rank[window_rows]
            ),
            doc_id[window_rows],
        )
        for output, selected in (duplicates, window_rows[is_duplicate]), (
            boundary_windows,
            window_rows[~is_duplicate & at_boundary[window_rows]],
        ):
            output.append(
                (
                    selected,
                    anchor_offset[selected] - shift,
                    np.full(len(selected), width),
                )
            )
    return Spans(*map(np.concatenate, zip(*duplicates))), Spans(
        *map(np.concatenate, zip(*boundary_windows))
    )


def has_earlier_duplicate(rank: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return a mask of the rows for which another row has the same rank and a smaller doc_id."""
    min_doc_id = np.full(rank.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, rank, doc_id)
    return doc_id > min_doc_id[rank]


def _is_in_multiple_documents(rank: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose rank occurs in more than one document."""
    return np.bincount(rank, has_earlier_duplicate(rank, doc_id))[rank] > 0
