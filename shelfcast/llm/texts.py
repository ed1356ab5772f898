"""Store a batch of texts in one byte array, so tasks can find and hash words without per-word Python objects."""

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    from_binary,
    hash_pairs,
    sizes_to_group_ids,
    ranges,
    split_by_size,
    to_binary,
)

# Character classes. Terms consist of classes >= DIGIT, and natural-language words of classes >= MARK.
SPACE, SYMBOL, DIGIT, MARK, LETTER = range(5)
WHITESPACE = " \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64
_COPY_BATCH_BYTES = 1 << 16


def _classify_code_point(code_point: int) -> int:
    character = chr(code_point)
    if character in WHITESPACE:
        return SPACE
    return {"N": DIGIT, "M": MARK, "L": LETTER}.get(
        unicodedata.category(character)[0], SYMBOL
    )


_ASCII_KINDS = bytes(map(_classify_code_point, range(128))).ljust(256, bytes([SYMBOL]))


@dataclass(frozen=True)
class Spans:
    """Byte ranges in text order. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return sizes_to_group_ids(self.counts)


class TextBuffer:
    """The concatenated bytes of a string or binary column, with a newline after each text. Null is treated as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.binary()).fill_null(b"")
        data, self.offsets = from_binary(
            pc.binary_join_element_wise(column, b"", b"\n"), np.uint8
        )
        # Pad the buffer so that an eight-byte read from any position stays in bounds.
        self.raw = data.tobytes() + bytes(8)
        self.data = np.frombuffer(self.raw, np.uint8, len(data))
        self.starts, self.ends = self.offsets[:-1], self.offsets[1:] - 1

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def octets(self) -> np.ndarray:
        """A view of the eight bytes starting at each position, as little-endian integers."""
        return np.ndarray(len(self.data), "<u8", self.raw, strides=(1,))

    def is_any_of(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(self.raw.translate(table), bool, len(self.data))

    def starts_character(self) -> np.ndarray:
        """Return a mask of the first byte of each code point."""
        return self.data & 0xC0 != 0x80

    def kinds(self) -> np.ndarray:
        """Return the character class of each byte. The texts must be valid UTF-8."""
        kinds = np.frombuffer(
            self.raw.translate(_ASCII_KINDS), np.uint8, len(self.data)
        ).copy()
        non_ascii_positions = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_positions]
        codes, code_points = pd.factorize(
            np.frombuffer(non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4")
        )
        char_kinds = np.array(
            [_classify_code_point(code_point) for code_point in code_points.tolist()],
            np.uint8,
        )[codes]
        kinds[non_ascii_positions] = char_kinds[np.cumsum(non_ascii_bytes >= 0xC0) - 1]
        return kinds

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def runs(self, labels: np.ndarray) -> Spans:
        """Find runs of bytes with the same non-zero label. Newline separators must be labelled zero."""
        boundaries, _ = find_equal_runs(labels)
        nonzero_runs = np.flatnonzero(labels[boundaries])
        starts = boundaries[nonzero_runs]
        return Spans(
            starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.is_any_of(WHITESPACE))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges to 64 bits: short ranges vectorized in eight-byte steps, long ranges individually."""
        sizes, octets = ends - starts, self.octets
        hashes = hash_pairs(
            sizes.view(np.uint64),
            octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = hash_pairs(
                hashes[pending],
                octets[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            )
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh64_intdigest(
                self.raw[starts[index] : ends[index]]
            )
        return hashes

    def extract(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Copy byte ranges into a binary column, in chunks because the index array is eight times the data size."""
        sizes = ends - starts
        chunks = (
            slice(first, first + count)
            for first, count in split_by_size(sizes, _COPY_BATCH_BYTES)
        )
        copied = [self.data[ranges(starts[chunk], sizes[chunk])] for chunk in chunks]
        return to_binary(
            np.concatenate([self.data[:0], *copied]), sizes_to_offsets(sizes)
        )
