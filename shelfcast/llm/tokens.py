"""Turning texts into token ids with a ``tokenizers`` vocabulary, inside tasks."""

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from shelfcast.llm.arrays import sizes_to_offsets, ranges
from shelfcast.llm.texts import WHITESPACE, TextBuffer

# A worker forgets its words once their ids are this many, which keeps it to some tens of megabytes.
MAX_REMEMBERED_IDS = 8_000_000

_WORDS_PER_CALL = 256
_PROBE = ["A", "b,", "(c", "it's", "12", "3", "--", "!", "é", "語"]


class BatchEncoder:
    """Encodes batches of texts exactly as the tokenizer would, without special tokens, truncation or padding.

    A tokenizer that drops white space gives a word the same ids wherever it stands. Then each distinct word
    is encoded once and remembered, which is several times faster than encoding running text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        alone = self.tokenizer.encode(
            _PROBE, is_pretokenized=True, add_special_tokens=False
        ).ids
        self.word_by_word = all(
            self._ids(gap + gap.join(_PROBE)) == alone
            for gap in [*WHITESPACE, WHITESPACE]
        )
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts in a row, and where those of each text begin. Null has none."""
        if not self.word_by_word:
            encoded = [
                np.array(self._ids(text or ""), self.id_type)
                for text in column.to_pylist()
            ]
            return np.concatenate(encoded), sizes_to_offsets(
                np.array([len(ids) for ids in encoded])
            )
        if len(self.ids) > MAX_REMEMBERED_IDS:
            self._forget()
        texts = TextBuffer(column)
        words = texts.words()
        codes, hashes = pd.factorize(texts.hashes(words.starts, words.ends), sort=True)
        examples = np.empty(len(hashes), np.int64)
        examples[codes] = np.arange(len(codes))
        new = np.searchsorted(self.hashes, hashes) == np.searchsorted(
            self.hashes, hashes, "right"
        )
        spans = zip(
            words.starts[examples[new]].tolist(),
            words.ends[examples[new]].tolist(),
            strict=True,
        )
        self._remember(
            hashes[new], [texts.raw[start:end].decode() for start, end in spans]
        )

        entries = np.searchsorted(self.hashes, hashes)
        sizes = self.sizes[entries][codes]
        return (
            self.ids[ranges(self.starts[entries][codes], sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, self.id_type)
        self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int32)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [self.ids]
        sizes = np.zeros(len(words), np.int32)
        for first in range(0, len(words), _WORDS_PER_CALL):
            part = words[first : first + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                part, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self.id_type))
            sizes[first : first + len(part)] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(part)
            )
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.starts = np.insert(
            self.starts, places, len(self.ids) + sizes_to_offsets(sizes)[:-1]
        )
        self.sizes = np.insert(self.sizes, places, sizes)
        self.ids = np.concatenate(ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BatchEncoder:
    """The encoder of a tokenizer's JSON definition, which the tasks of one worker process share."""
    return BatchEncoder(definition)
