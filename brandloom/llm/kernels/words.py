"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from brandloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)

_SEPARATOR, _LETTER, _MARK = range(3)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_class_table(punctuation: int) -> bytes:
    byte_classes = dict.fromkeys(string.whitespace, _SEPARATOR)
    byte_classes |= dict.fromkeys(string.punctuation, punctuation)
    return bytes(byte_classes.get(chr(byte), _LETTER) for byte in range(256))


# Tokenization modes. A word is a maximal run of bytes of the same non-separator class.
SPLIT_ON_WHITESPACE = _build_byte_class_table(punctuation=_LETTER)
DROP_PUNCTUATION = _build_byte_class_table(punctuation=_SEPARATOR)
ISOLATE_PUNCTUATION = _build_byte_class_table(punctuation=_MARK)


class HashedWords(NamedTuple):
    """Word hashes concatenated across texts, and the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    chunks = sliding_uint64(data)
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    remaining = np.repeat(lengths[long_spans], tail_counts) - offsets
    tails = (
        chunks[np.repeat(starts[long_spans], tail_counts) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    tail_hashes = mix64(mix64(tails) + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def hash_words(
    texts: Sequence[bytes], split_mode: bytes = SPLIT_ON_WHITESPACE
) -> HashedWords:
    """Split UTF-8 texts into words and hash them, lowercasing only ASCII letters."""
    data = b" ".join([b"", *texts, b""]).lower()
    byte_classes = np.frombuffer(data.translate(split_mode), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_idx = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[start_idx]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    lengths = np.diff(np.searchsorted(starts, text_starts))
    return HashedWords(
        _hash_spans(data, starts, boundaries[start_idx + 1] - starts), lengths
    )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of `n` consecutive elements, indexed by start position."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for shift in range(1, n):
        combined = combined * GOLDEN_GAMMA + hashes[shift : shift + count]
    return mix64(combined)


def hash_shingles(words: HashedWords, n: int) -> list[np.ndarray]:
    """Return the hashes of each text's `n`-word shingles.

    A text with fewer than `n` words yields one shingle, or none if it has no words.
    """
    starts = lengths_to_offsets(np.maximum(words.lengths, n))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes
    hashes = hash_ngrams(padded, n)
    counts = np.maximum(words.lengths - n + 1, words.lengths > 0)
    return [hashes[start : start + count] for start, count in zip(starts, counts)]


def shingle_sets(texts: Sequence[bytes], n: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text (see `hash_shingles`)."""
    return [
        sorted_distinct(shingles) for shingles in hash_shingles(hash_words(texts), n)
    ]
