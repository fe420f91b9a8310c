"""Token ids of many texts, from a tokenizer file of the `tokenizers` library.

A byte-level BPE never lets a token span the start of a blank that is followed by a word, or that
of a punctuation mark after a letter. Texts are therefore cut there, and only the distinct cuttings
go through the tokenizer: the same ids for a fraction of the work. Any other kind of tokenizer is
given whole texts.
"""

import json
import os
import string
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from brandloom.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    to_binary_array,
)

# The first bytes of all non-ASCII white space in UTF-8.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BEGINS_WORD = bytes(
    byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)
)
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
_BYTES_AT_ONCE = 1 << 18
_WORDS_PER_CALL = 256
_WORDS_PER_RESULT = 1 << 17


def _splits_before_spaces(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in settings["added_tokens"])
    )


class TokenEncoder:
    """Adds no special tokens, and treats their names in a text as ordinary text."""

    def __init__(self, definition: str):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_before_spaces(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one group of valid UTF-8 texts after the other: their ids, and how many each has."""
        if not self._by_words:
            for text in texts:
                ids = self._ids([text.as_py()])
                yield ids, np.array([len(ids)])
            return
        words, text_starts = self._cut(texts)
        ids, id_starts = self._encode_words(words.dictionary)
        numbers = words.indices.to_numpy()
        groups = np.flatnonzero(mark_run_starts(text_starts[:-1] // _WORDS_PER_RESULT))
        for first, last in pairwise([*groups, len(texts)]):
            own = numbers[text_starts[first] : text_starts[last]]
            counts = id_starts[own + 1] - id_starts[own]
            borders = lengths_to_offsets(counts)[
                text_starts[first : last + 1] - text_starts[first]
            ]
            yield ids[concat_ranges(id_starts[own], counts)], np.diff(borders)

    def _ids(self, texts: Sequence[bytes]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        each = (
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        )
        return np.fromiter(chain.from_iterable(each), np.uint32)

    @staticmethod
    def _cut(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words, each with the blank before it, and the number of each text's first word."""
        words, text_starts = _split_words(*_view_text_buffer(texts))
        return words.dictionary_encode(), text_starts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where those of each begin. Many words share one call."""
        data, offsets = _concat_texts(words)
        begins_call = ~_mark_word_starts(data)[offsets[:-1]]
        begins_call[::_WORDS_PER_CALL] = True
        calls = pairwise([*offsets[:-1][begins_call], len(data)])
        ids = self._ids([data[start:end] for start, end in calls])
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    whole = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return whole[0].as_py(), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    ).astype(np.int32)


def _view_text_buffer(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Like `_joined`, without copying the bytes."""
    texts = texts.cast(pa.binary())
    _, borders, data = texts.buffers()
    offsets = np.frombuffer(borders, np.int32, len(texts) + 1, 4 * texts.offset)
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def _iter_word_boundaries(
    data: memoryview, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Where words begin, for one short stretch after the other, and then where the last ends."""
    for first, last in pairwise([*range(0, len(data), _BYTES_AT_ONCE), len(data)]):
        before = max(first - 1, 0)
        around = bytes(data[before : last + 1])
        starts = _mark_word_starts(around)
        starts[1:] |= (
            _byte_mask(around, _IS_LETTER)[:-1]
            & _byte_mask(around, _IS_PUNCTUATION)[1:]
        )
        starts[offsets[(offsets >= first) & (offsets < last)] - before] = True
        yield first + np.flatnonzero(starts[first - before : last - before]).astype(
            np.int32
        )
    yield offsets[-1:]


def _split_words(data: memoryview, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    cuts = np.concatenate(list(_iter_word_boundaries(data, offsets)))
    return to_binary_array(data, cuts), np.searchsorted(cuts, offsets)


def _byte_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def _mark_word_starts(data: bytes) -> np.ndarray:
    """Whether each byte is a blank that is followed by something other than white space."""
    values = np.frombuffer(data, np.uint8)
    starts = values == ord(" ")
    starts[:-1] &= _byte_mask(data, _BEGINS_WORD)[1:]
    starts[-1:] = False
    return starts
