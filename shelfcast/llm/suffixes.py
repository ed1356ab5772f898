"""Executor-side steps of substring deduplication: partitioning suffixes by anchor and sorting them."""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import find_equal_runs, ranges, mix64
from shelfcast.llm.texts import TextBuffer

# Cap the window start positions per segment so that a long periodic text does not produce one huge segment.
MAX_SEGMENT_STARTS = 256

_Q_GRAM_BYTES = 8
_WINDOWS_PER_TILE = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segments:
    """Byte ranges whose windows all share an anchor. ``occurrences`` is 2 if it repeats within the range, else 1."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def split_into_segments(texts: TextBuffer, window: int, gram: int) -> Segments:
    """Split texts into overlapping segments so that every ``window``-byte substring falls in exactly one.

    A window's anchor is its minimizer: the minimum hash of its ``gram``-byte substrings. It depends only on the
    window's bytes, so identical windows have the same anchor, and adjacent windows usually do too.
    """
    n_windows = len(texts.data) - window
    if n_windows <= 0:
        empty = np.empty(0, np.int64)
        return Segments(empty, empty, empty.view(np.uint64), empty)
    tiles = [
        _find_anchor_changes(
            texts, start, min(start + _WINDOWS_PER_TILE, n_windows), window, gram
        )
        for start in range(0, n_windows, _WINDOWS_PER_TILE)
    ]
    change_points, positions, anchors = map(np.concatenate, zip(*tiles, strict=True))

    run_starts = np.sort(
        np.concatenate([change_points[find_equal_runs(anchors)[0]], texts.starts])
    )
    text_ends = texts.ends[np.searchsorted(texts.starts, run_starts, "right") - 1]
    run_ends = np.minimum(np.append(run_starts[1:], n_windows), text_ends - window + 1)
    segment_counts = np.maximum(-((run_starts - run_ends) // MAX_SEGMENT_STARTS), 0)
    starts = (
        np.repeat(run_starts, segment_counts)
        + ranges(0, segment_counts) * MAX_SEGMENT_STARTS
    )
    last_window_starts = (
        np.minimum(starts + MAX_SEGMENT_STARTS, np.repeat(run_ends, segment_counts)) - 1
    )
    first_idx, last_idx = (
        np.searchsorted(change_points, offsets, "right") - 1
        for offsets in (starts, last_window_starts)
    )
    return Segments(
        starts,
        last_window_starts + window,
        anchors[first_idx],
        1 + (positions[first_idx] != positions[last_idx]),
    )


def _find_anchor_changes(
    texts: TextBuffer, start: int, end: int, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """For windows starting in ``[start, end)``, return each anchor change's offset, new anchor position and hash."""
    width = min(gram, 8)
    hashes = texts.octets[start : end + window - width] & np.uint64(
        (1 << 8 * width) - 1
    )
    while width < gram:
        step = min(width, gram - width)
        prefix_hashes = hashes[:-step] * _HASH_MULTIPLIER
        prefix_hashes ^= prefix_hashes >> np.uint64(29)
        prefix_hashes *= np.uint64(2 * width + 1)
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
        width = width + step
    hashes = mix64(hashes)

    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width <= window - gram:
        step = min(width, window - gram + 1 - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    change_points, _ = find_equal_runs(minimizers)
    positions = (minimizers[change_points] & _POSITION_MASK).astype(np.int64)
    # Minimum hashes have leading zero bits, so rehash them to get a uniform distribution.
    return start + change_points, start + positions, mix64(hashes[positions])


def sort_suffixes(texts: TextBuffer, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` bytes using bucket-pointer refinement (Schürmann and Stoye 2007).

    Suffixes are first bucketed by q-gram. Each bucket with more than one suffix is then sorted by the bucket
    pointers at a later offset. The updated pointers become the next sort keys, so the sorted depth doubles
    every round. Returns the suffix array and the bucket pointer for each position. Two suffixes have the
    same pointer if and only if their first ``depth`` bytes match.
    """
    size = len(texts.data)
    sorted_depth = min(_Q_GRAM_BYTES, depth)
    suffixes = np.empty(size, np.int64)
    pointers = np.zeros(size + depth, np.int64)
    slots = active_suffixes = np.arange(size)
    keys = texts.octets.byteswap() >> np.uint64(64 - 8 * sorted_depth)
    order = np.argsort(keys)
    while len(slots):
        suffixes[slots] = active_suffixes = active_suffixes[order]
        bucket_starts, bucket_sizes = find_equal_runs(keys[order])
        pointers[active_suffixes] = np.repeat(slots[bucket_starts] + 1, bucket_sizes)
        if sorted_depth == depth:
            break
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        slots = slots[is_tied]
        active_suffixes = active_suffixes[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[active_suffixes] << 32 | pointers[active_suffixes + offset]
        sorted_depth = sorted_depth + offset
        # Keys are already ordered across buckets, and a merge sort is faster on partially sorted input.
        order = np.argsort(keys, kind="stable")
    return suffixes, pointers[:size]


def mark_repeated_windows(texts: TextBuffer, window: int) -> np.ndarray:
    """Return a mask of the start positions of repeated ``window``-byte substrings. Windows never span two texts."""
    _, pointers = sort_suffixes(texts, window)
    starts = ranges(texts.starts, np.maximum(texts.ends - texts.starts - window + 1, 0))
    buckets = pointers[starts]
    is_repeated = np.zeros(len(pointers), bool)
    is_repeated[starts] = np.bincount(buckets)[buckets] > 1
    return is_repeated
