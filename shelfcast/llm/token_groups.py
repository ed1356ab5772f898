"""Vectorized alignment of two tokenizations of the same batch of texts.

The cumulative sum of each side's token sizes gives the end offset of every token, and a hash index maps each end
offset back to its token. Offsets present in both indexes split the two id sequences into *groups* that cover the
same bytes. A *link* is a pair of overlapping A and B tokens; links never cross group boundaries.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    sizes_to_group_ids,
    ranges,
    to_binary,
)

_DELIMITERS = (",", "|", ";", "")


@dataclass(frozen=True)
class Side:
    """One tokenizer's ``ids`` and their end offsets in the concatenated texts. Text ``i`` starts at token ``bounds[i]``."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, id_type: np.dtype, token_sizes: np.ndarray) -> "Side":
        """Build a ``Side`` from a binary column of token ids and the byte length of each token, indexed by id."""
        ids, bounds = from_binary(column, id_type)
        return cls(ids, bounds, np.cumsum(token_sizes.take(ids), dtype=np.int64))


class TokenGroups:
    """Aligned groups. Group ``g`` starts at tokens ``a_cuts[g]`` and ``b_cuts[g]``; text ``i`` at group ``bounds[i]``.

    Both sides must cover the same number of bytes in each text, so that every text boundary is a group boundary.
    """

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        a_end_index = pd.Index(a.ends)
        b_end_index = pd.Index(b.ends)
        # A's end offsets are looked up in ascending order, so the shared offsets are already sorted.
        b_matches = b_end_index.get_indexer(a_end_index)
        self.ends = a.ends[b_matches >= 0]
        self.a_cuts = np.append(0, a_end_index.get_indexer(self.ends) + 1)
        self.b_cuts = np.append(0, b_matches[b_matches >= 0] + 1)
        self.bounds = np.searchsorted(self.a_cuts, a.bounds)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the A and B token indices of every link in text order, and the offset of each text's first link.

        Within a group, the first A and B tokens start at the same offset and the last ones end at the same offset.
        Any other A token ends inside a B token, which is linked to both that A token and the next.
        """
        is_inner = np.ones(len(self.a.ids), bool)
        is_inner[self.a_cuts[1:] - 1] = False
        last_b = np.empty(len(self.a.ids), np.int64)
        last_b[self.a_cuts[1:] - 1] = self.b_cuts[1:] - 1
        last_b[is_inner] = np.searchsorted(self.b.ends, self.a.ends[is_inner])
        first_b = np.roll(last_b, 1)
        first_b[self.a_cuts[:-1]] = self.b_cuts[:-1]
        link_counts = last_b - first_b + 1
        return (
            sizes_to_group_ids(link_counts),
            ranges(first_b, link_counts),
            sizes_to_offsets(link_counts)[self.a.bounds],
        )

    def spelled(self) -> pa.Array:
        """Serialize each text's groups as a string like ``1,2|7;3|8,9``, where each group is ``<A ids>|<B ids>``."""
        a_counts = np.diff(self.a_cuts)
        b_counts = np.diff(self.b_cuts)
        starts = self.a_cuts + self.b_cuts
        bounds = self.a.bounds + self.b.bounds
        is_a = np.repeat(
            np.tile([True, False], len(a_counts)),
            np.column_stack([a_counts, b_counts]).ravel(),
        )
        ids = np.empty(len(is_a), np.int32)
        delimiter_codes = np.zeros(len(is_a), np.int8)
        ids[is_a], ids[~is_a] = self.a.ids, self.b.ids
        delimiter_codes[starts[:-1] + a_counts - 1] = _DELIMITERS.index("|")
        delimiter_codes[starts[1:] - 1] = _DELIMITERS.index(";")
        delimiter_codes[bounds[bounds > 0] - 1] = _DELIMITERS.index("")
        lookup_table = _delimited_number_table(int(ids.max(initial=0)).bit_length())
        text, offsets = from_binary(
            lookup_table.take(ids * len(_DELIMITERS) + delimiter_codes), np.uint8
        )
        return to_binary(text, offsets[bounds]).view(pa.string())


@cache
def _delimited_number_table(bits: int) -> pa.Array:
    """Build a lookup table of every integer below ``2**bits`` as a decimal string, suffixed with each delimiter."""
    return pa.array(
        [
            f"{number}{delimiter}"
            for number in range(1 << bits)
            for delimiter in _DELIMITERS
        ],
        pa.large_binary(),
    )
