"""NumPy helpers for ragged data and 64-bit hashes, used inside tasks."""

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word, one to one (the SplitMix64 finaliser)."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    return mix64(first * _GOLDEN_GAMMA + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where consecutive groups of the given sizes start, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group of every element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that have the given starts and sizes."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and the size of every run of equal neighbours."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(values))


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Divide items into (start, count) slices that exceed ``limit`` in size by less than their last item."""
    starts, counts = find_equal_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return list(zip(starts.tolist(), counts.tolist(), strict=True))


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View the groups ``values[bounds[i]:bounds[i + 1]]`` of fixed-width values as a binary column."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``to_binary`` for a binary or string column without nulls."""
    column = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Bundle equally long arrays as a struct column."""
    return pa.record_batch(fields).to_struct_array()
