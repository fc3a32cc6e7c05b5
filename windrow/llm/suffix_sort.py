"""Task-level routines for suffix array deduplication: anchor selection, suffix sorting and window comparison.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position in its first half
whose eight bytes have the smallest hash, and its *core* is the half window starting there. Both depend only on the
window's bytes, so equal windows have equal cores at equal offsets. Consecutive windows usually share an anchor and are
represented by a single suffix: the bytes from the anchor to the end of the last window. Its *lead* is the left
context, from the start of the first window to the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from windrow.llm.batches import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    to_utf8_buffers,
)

WORD_BYTES = 8
WINDOWS_PER_PASS = 1 << 15
MAX_CONCURRENT_PASSES = 4


class AnchorRuns(NamedTuple):
    """Ordered runs of consecutive windows that share an anchor.

    Each run covers the windows of text ``text_no`` that start at offsets ``first`` through ``last``.
    """

    text_no: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    core_hash: np.ndarray


def find_anchors(texts: pa.Array, length: int) -> Iterator[AnchorRuns]:
    """Yield the anchors of all windows of ``length`` bytes, with offsets relative to the start of each text.

    Windows are processed in bounded chunks because a periodic text can have an anchor at every byte.
    """
    data, text_offsets = to_utf8_buffers(texts)
    words = np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=1)
    passes = range(0, len(data) - length + 1, WINDOWS_PER_PASS)
    for pass_idx in range(0, len(passes), MAX_CONCURRENT_PASSES):
        starts = passes[pass_idx : pass_idx + MAX_CONCURRENT_PASSES]
        runs = [
            _find_anchor_runs(
                words, start, min(start + WINDOWS_PER_PASS, passes.stop), length
            )
            for start in starts
        ]
        position, first, last = np.hstack(runs)

        text_idx = np.searchsorted(text_offsets, position, "right") - 1
        first, last = np.maximum(first, text_offsets[text_idx]), np.minimum(
            last, text_offsets[text_idx + 1] - length
        )
        position, first, last, text_idx = (
            values[first <= last] for values in (position, first, last, text_idx)
        )
        core_hash = np.zeros(len(position), np.uint64)
        for offset in range(0, length // 2 - WORD_BYTES + 1, WORD_BYTES):
            core_hash = mix64(core_hash + words[position + offset])
        text_start = text_offsets[text_idx]
        yield AnchorRuns(
            text_idx,
            position - text_start,
            first - text_start,
            last - text_start,
            core_hash.view(np.int64),
        )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each segment of rows is partitioned three ways around a pivot in one column, and only rows equal to the pivot
    advance to the next column. Each pass is vectorized over all unsorted segments. See Bentley and Sedgewick,
    "Fast Algorithms for Sorting and Searching Strings", 1997.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    start, size, column = np.array([[0], [len(keys)], [0]])
    while (is_unsorted := (size > 1) & (column < keys.shape[1])).any():
        start = start[is_unsorted]
        size = size[is_unsorted]
        column = column[is_unsorted]
        offsets = lengths_to_offsets(size)
        segment_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(offsets[-1]) + (start - offsets[:-1])[segment_ids]
        values = keys[order[positions], column[segment_ids]]
        pivots = values[offsets[:-1] + rng.integers(size)][segment_ids]
        partition_ids = 3 * segment_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        sizes = np.bincount(partition_ids, minlength=3 * len(start)).reshape(-1, 3)
        start = (start[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        size = sizes.ravel()
        column = (column[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for zero-padded byte strings of at most ``width`` bytes."""

    def __init__(self, values: list[bytes], width: int) -> None:
        # Always add padding: the last byte is marked as a mismatch to terminate the longest common prefix.
        width += WORD_BYTES - width % WORD_BYTES
        padded = np.array(values, f"S{width}").view(np.uint8).reshape(-1, width)
        self.lengths = np.fromiter(map(len, values), np.int64, len(values))
        order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
        is_mismatch = padded[order[1:]] != padded[order[:-1]]
        is_mismatch[:, -1] = True
        self.common = is_mismatch.argmax(axis=1)
        self.rank = np.argsort(order)

    def classes(self, n_bytes: int) -> np.ndarray:
        """Return each string's equivalence class id by its first ``n_bytes``, numbered from 0 in sorted order."""
        return lengths_to_offsets(self.common < n_bytes)[self.rank]


def compare_windows(
    leads: list[bytes], suffixes: list[bytes], length: int
) -> Iterator[tuple]:
    """Find equal windows in a bucket, iterating over each distance from window start to anchor.

    Each step yields the distance, the indices of the suffixes that have such a window, and three masks over those
    indices: whether the window is duplicated in the bucket, whether it is the first of its group of equal windows, and
    whether its core is the bucket's smallest or largest, in which case it may also occur in an adjacent bucket.
    """
    sorted_suffixes = SortedStrings(suffixes, length)
    reversed_leads = SortedStrings([lead[::-1] for lead in leads], length - length // 2)
    core_ids = sorted_suffixes.classes(length // 2)
    is_boundary = (core_ids == 0) | (core_ids == core_ids.max())
    for distance in range(length - length // 2 + 1):
        indices = np.flatnonzero(
            (reversed_leads.lengths >= distance)
            & (sorted_suffixes.lengths >= length - distance)
        )
        window_ids = (
            sorted_suffixes.classes(length - distance)[indices] * len(suffixes)
            + reversed_leads.classes(distance)[indices]
        )
        order = np.argsort(window_ids)
        is_first = np.diff(window_ids[order], prepend=-1) != 0
        is_last = np.diff(window_ids[order], append=-1) != 0
        yield distance, indices[order], ~(is_first & is_last), is_first, is_boundary[
            indices[order]
        ]


def _find_anchor_runs(
    words: np.ndarray, start: int, stop: int, length: int
) -> np.ndarray:
    """Return each run's anchor and its first and last window start, for windows starting in ``[start, stop)``."""
    n_candidates = length - length // 2 + 1
    min_hashes = words[start : stop + n_candidates - 1] * np.uint64(0x9E3779B97F4A7C15)
    # Pack the position into the low bits so the minimum also gives its location and ties resolve to the leftmost.
    min_hashes &= np.uint64(0xFFFFFFFF00000000)
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    bounds = np.concatenate(
        [[0], np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1, [len(min_hashes)]]
    )
    return start + np.stack(
        [min_hashes[bounds[:-1]].astype(np.uint32), bounds[:-1], bounds[1:] - 1]
    )
