"""Plan sequence packing from the histogram of chunk sizes alone (based on Krell et al. 2021).

A packing pattern is a tuple of sizes that fit in one sequence, and a plan maps each pattern to its repeat count.
The cost of planning depends on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from shelfcast.llm.arrays import sizes_to_offsets

PackingPattern = tuple[int, ...]


def plan_layout(
    histogram: np.ndarray, n_classes: int, depth: int, max_padding: int
) -> np.ndarray:
    """Pack ``histogram[n]`` chunks of each length n into sequences of ``len(histogram) - 1`` tokens, in three steps.

    First, ``least_squares_plan`` packs the longest chunks of each size class. Second, the remaining chunks are packed
    by best-fit decreasing on their exact lengths. Third, chunks whose sequence would have more than ``max_padding``
    padding tokens are concatenated instead, and split at sequence boundaries.

    Chunks are indexed from 0 in order of length, and positions are token offsets across all sequences. Returns sorted
    runs of (first chunk index, position, stride). Chunks packed in the first two steps get their sequence's position.
    """
    seq_len = len(histogram) - 1
    offsets = sizes_to_offsets(histogram)
    size_classes = -(-np.arange(seq_len + 1) * n_classes // seq_len)
    class_bounds = offsets[np.searchsorted(size_classes, np.arange(n_classes + 2))]
    unassigned_ends = class_bounds[1:].copy()
    position = 0
    runs = []
    for pattern, count in sorted(
        least_squares_plan(np.diff(class_bounds), depth).items(), reverse=True
    ):
        for size in pattern:
            unassigned_ends[size] -= count
            runs.append((unassigned_ends[size], position, seq_len))
        position += count * seq_len

    next_chunk = offsets[:-1].copy()
    ends = np.clip(unassigned_ends[size_classes], offsets[:-1], offsets[1:])
    for pattern, count in sorted(
        best_fit_decreasing(ends - next_chunk).items(), reverse=True
    ):
        if seq_len - sum(pattern) <= max_padding:
            for length in pattern:
                runs.append((next_chunk[length], position, seq_len))
                next_chunk[length] += count
            position += count * seq_len

    for length in np.flatnonzero(ends - next_chunk)[::-1]:
        runs.append((next_chunk[length], position, length))
        position += (ends[length] - next_chunk[length]) * length
    return np.array(sorted(runs) or [(0, 0, seq_len)], np.int64)


def least_squares_plan(histogram: np.ndarray, depth: int) -> Counter[PackingPattern]:
    """Fill sequences of capacity ``len(histogram) - 1`` exactly, using at most ``histogram[size]`` chunks per size.

    Non-negative least squares gives a repeat count for each exact-fit pattern of at most ``depth`` chunks.
    The counts are then rounded and capped by the number of chunks still available.
    """
    capacity, remaining = len(histogram) - 1, histogram.copy()
    patterns = list(
        enumerate_exact_patterns(
            np.flatnonzero(histogram)[::-1].tolist(), capacity, depth
        )
    )
    usage = np.zeros((len(patterns), len(histogram)), np.int64)
    for row, pattern in zip(usage, patterns, strict=True):
        np.add.at(row, list(pattern), 1)
    repeats = non_negative_least_squares(usage.T.astype(float), histogram.astype(float))

    plan: Counter[PackingPattern] = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        count = int(
            min(
                round(repeats[index]),
                *(remaining[size] // usage[index, size] for size in patterns[index])
            )
        )
        plan[patterns[index]] = count
        remaining -= count * usage[index]
    return +plan


def enumerate_exact_patterns(
    sizes: Sequence[int], capacity: int, depth: int
) -> Iterator[PackingPattern]:
    """Yield all patterns of at most ``depth`` sizes, with repetition, that sum to ``capacity``.

    ``sizes`` must be sorted in descending order.
    """
    for index, size in enumerate(sizes):
        if size * depth < capacity:
            return
        if size == capacity:
            yield (size,)
        elif size < capacity:
            yield from (
                (size, *rest)
                for rest in enumerate_exact_patterns(
                    sizes[index:], capacity - size, depth - 1
                )
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``|matrix @ x - target|`` subject to ``x >= 0`` using the Lawson-Hanson active-set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = np.where(
            passive_set,
            0,
            (target - matrix[:, passive_set] @ solution[passive_set]) @ matrix,
        )
        if neg_gradient.max() <= tolerance:
            break
        passive_set[neg_gradient.argmax()] = True
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            if (optimum > 0).all():
                solution[passive_set] = optimum
                break
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop its column.
            step_sizes = np.where(
                optimum > 0, np.inf, current / np.maximum(current - optimum, 1e-30)
            )
            current += step_sizes.min() * (optimum - current)
            current[step_sizes.argmin()] = 0
            solution[passive_set] = current.clip(0)
            passive_set = solution > 0
    return solution


def best_fit_decreasing(histogram: np.ndarray) -> Counter[PackingPattern]:
    """Pack chunks, largest first, into the fullest sequence they fit. Identical sequences are updated in bulk."""
    bins: list[tuple[int, PackingPattern, int]] = []
    for size in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[size])
        while remaining:
            index = bisect_left(bins, (size,))
            free_space, pattern, n_bins = (
                bins.pop(index)
                if index < len(bins)
                else (len(histogram) - 1, (), remaining)
            )
            per_bin = min(free_space // size, remaining)
            count = min(remaining // per_bin, n_bins)
            if pattern and count < n_bins:
                insort(bins, (free_space, pattern, n_bins - count))
            insort(
                bins, (free_space - per_bin * size, pattern + (size,) * per_bin, count)
            )
            remaining -= count * per_bin
    plan: Counter[PackingPattern] = Counter()
    for _, pattern, count in bins:
        plan[pattern] += count
    return plan
