"""Encoding texts with a byte-level BPE and a SentencePiece vocabulary side by side, inside tasks.

Both encode a space followed by the text, since SentencePiece adds that space itself. Special tokens are never
produced: their spellings in a text are ordinary text.
"""

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.arrays import sizes_to_offsets, from_binary, to_binary
from shelfcast.llm.texts import DIGIT, TextBuffer

# A worker remembers words and their ids up to about this much memory.
MAX_CACHE_BYTES = 48 << 20

_WORDS_PER_PHRASE = 16
_WORDS_PER_CALL = 1024
_INNER_SPACE = re.compile(rb"[!-~] ")
_PROBE_TEXT = "It's  a (b), 12 3\n\n c\t d   é 語 -- !  "


def _byte_level_alphabet() -> dict[int, int]:
    """The byte that each character of a byte-level vocabulary stands for. Invisible bytes follow on from 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {byte: byte for byte in visible} | dict(
        enumerate(sorted(set(range(256)) - set(visible)), start=256)
    )


class TokenizerPair:
    """Side A, a ``tokenizers`` JSON definition, and side B, a SentencePiece model.

    ``spellings`` and ``sizes`` give each side's token bytes and their number by id. If neither side lets a token
    run from a word into the space after it, each distinct word is encoded once and remembered.
    """

    def __init__(self, a_definition: str, b_model: bytes):
        self.a = Tokenizer.from_str(a_definition)
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        alphabet = _byte_level_alphabet()
        a_entries = (
            self.a.id_to_token(token) or ""
            for token in range(max(self.a.get_vocab().values()) + 1)
        )
        spellings = (
            [
                entry.translate(alphabet).encode("latin-1", "replace")
                for entry in a_entries
            ],
            [self._piece_bytes(token) for token in range(self.b.get_piece_size())],
        )
        self.spellings = tuple(pa.array(side, pa.large_binary()) for side in spellings)
        self.sizes = tuple(
            np.array([len(token) for token in side], np.int32) for side in spellings
        )
        self.id_type = np.dtype(
            "<u2" if max(map(len, self.sizes)) <= 1 << 16 else "<u4"
        )
        self._known = pa.record_batch(
            dict.fromkeys(("a", "b", "word"), pa.array([], pa.binary()))
        )

        self.word_by_word = not any(
            _INNER_SPACE.search(token) for side in spellings for token in side
        )
        in_words = [ids[0].as_py() for ids in self.encode(pa.array([_PROBE_TEXT]))]
        whole = [
            ids[0].as_py()
            for ids in self._encode_together([_PROBE_TEXT.encode()]).columns
        ]
        self.word_by_word &= all(in_words) and in_words == whole
        self._known = self._known.slice(0, 0)

    def encode(self, column: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each side's ids as a binary column of ``id_type``, for valid UTF-8 texts.

        A text has no ids on either side if it is null or empty, or if one side's tokens do not spell it exactly.
        """
        words, firsts = self._words(TextBuffer(column))
        encoded = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        failures = np.flatnonzero(
            (pc.binary_length(encoded["a"]).to_numpy() == 0)[codes]
        )
        spoiled = np.diff(np.searchsorted(failures, firsts)) > 0
        wanted, firsts = codes[np.repeat(~spoiled, np.diff(firsts))], sizes_to_offsets(
            np.diff(firsts) * ~spoiled
        )

        def ids_of(side: str) -> pa.Array:
            ids, bounds = from_binary(encoded[side].take(wanted), self.id_type)
            return to_binary(ids, bounds[firsts])

        return ids_of("a"), ids_of("b")

    def _words(self, texts: TextBuffer) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Cut texts at the spaces that follow a visible character, and tell where the words of each text begin.

        Every word takes one more byte along: a space if another word may be put after it, and else a line feed.
        """
        data = texts.data.copy()
        ends_word = np.zeros(len(texts.data), bool)
        if self.word_by_word:
            visible = (data > 0x20) & (data < 0x7F) | (texts.kinds() >= DIGIT)
            ends_word[1:] = (data[1:] == ord(" ")) & visible[:-1]
            ends_word[texts.ends - 1] = False
            data[texts.ends[visible[texts.ends - 1]]] = ord(" ")
        ends_word[texts.ends] = True
        bounds = np.append(0, np.flatnonzero(ends_word) + 1)
        return to_binary(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, texts.offsets
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """The ids of distinct words. When memory is full the later half is forgotten, as it holds the rarer words."""
        if self._known.nbytes > MAX_CACHE_BYTES:
            self._known = self._known.slice(0, len(self._known) // 2)
        met = pc.index_in(self._known["word"], words)
        places = np.full(len(words), -1)
        places[met.drop_null().to_numpy()] = np.flatnonzero(met.is_valid())

        joinable = pc.ends_with(words, " ").to_numpy(zero_copy_only=False)
        together = np.flatnonzero((places < 0) & joinable)
        alone = np.flatnonzero((places < 0) & ~joinable)
        calls = [
            together[at : at + _WORDS_PER_CALL]
            for at in range(0, len(together), _WORDS_PER_CALL)
        ]
        learned = [
            self._encode_together(
                [word[:-1] for word in part.to_pylist()]
            ).append_column("word", part)
            for part in map(words.take, [*calls, *alone[:, None]])
        ]
        places[np.append(together, alone)] = len(self._known) + np.arange(
            len(together) + len(alone)
        )
        self._known = pa.concat_batches([self._known, *learned])
        return self._known.take(places)

    def _encode_together(self, words: list[bytes]) -> pa.RecordBatch:
        """Encode words as phrases, which is far cheaper than a call for each, and divide the ids among them again."""
        starts = range(0, len(words), _WORDS_PER_PHRASE)
        phrases = [
            b" ".join(words[at : at + _WORDS_PER_PHRASE]).decode() for at in starts
        ]
        text = b" " + b" ".join(words)
        bounds = sizes_to_offsets(np.array([len(word) + 1 for word in words]))
        columns = []
        (a_encoding,) = self.a.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        both = [a_encoding.ids], self.b.encode(phrases, num_threads=1)
        for spellings, by_phrase in zip(self.spellings, both, strict=True):
            ids = np.fromiter(chain.from_iterable(by_phrase), self.id_type)
            spelled, offsets = from_binary(spellings.take(ids), np.uint8)
            if spelled.tobytes() == text:
                columns.append(to_binary(ids, np.searchsorted(offsets, bounds)))
        if len(columns) == len(both):
            return pa.record_batch(columns, ["a", "b"])
        if half := len(words) // 2:
            return pa.concat_batches(
                [
                    self._encode_together(words[:half]),
                    self._encode_together(words[half:]),
                ]
            )
        return pa.record_batch({"a": [b""], "b": [b""]})

    def _piece_bytes(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        return (
            bytes.fromhex(piece[3:-1])
            if self.b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )


@lru_cache(maxsize=1)
def tokenizer_pair(a_definition: str, b_model: bytes) -> TokenizerPair:
    """The pair of two vocabularies, which the tasks of one worker process share."""
    return TokenizerPair(a_definition, b_model)
