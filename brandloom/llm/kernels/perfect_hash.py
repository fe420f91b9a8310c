"""Lookup table of counts for a static set of 128-bit digests, indexed by a minimal perfect hash.

The hash is a cascade of bitmaps (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets"). A digest is assigned to the first level where it has no collision, and its slot
is the rank of its bit (the number of set bits before it). The bitmaps use about 3.3 bits per digest.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from brandloom.llm.kernels.arrays import mix64, lengths_to_offsets

# Stored counts are capped at this value.
MAX_COUNT = np.iinfo(np.uint16).max
_BITS_PER_DIGEST = 2


def _bit_position(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(mix64(digests[:, 0] + np.uint64(level)) ^ digests[:, 1])
    return (hashes % np.uint64(size)).view(np.int64)


class CountTable(NamedTuple):
    """Maps digests to counts. A digest is a row of two uint64s; the first is its fingerprint."""

    level_sizes: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, digests: np.ndarray, counts: np.ndarray) -> CountTable:
        """Build a table from one or more distinct digests and their counts."""
        levels, remaining = [], digests
        while len(remaining):
            size = 64 * (_BITS_PER_DIGEST * len(remaining) // 64 + 1)
            positions = _bit_position(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        table = cls(
            level_sizes=np.array([len(level) for level in levels]),
            bits=np.packbits(np.concatenate(levels), bitorder="little").view("<u8"),
            fingerprints=np.empty(len(digests), np.uint64),
            counts=np.empty(len(digests), np.uint16),
        )
        slots = table.slots(digests)
        table.fingerprints[slots] = digests[:, 0]
        table.counts[slots] = np.minimum(counts, MAX_COUNT)
        return table

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each stored digest's unique slot. Unknown digests get an arbitrary slot or -1."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(digests), -1)
        remaining = np.arange(len(digests))
        for level, (offset, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            word_idx, bit_idx = np.divmod(
                offset + _bit_position(digests[remaining], level, size), 64
            )
            mask = np.uint64(1) << bit_idx.view(np.uint64)
            is_set = self.bits[word_idx] & mask != 0
            rank = word_ranks[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (mask - np.uint64(1))
            )
            slots[remaining[is_set]] = rank[is_set]
            remaining = remaining[~is_set]
        return slots

    def look_up(self, digests: np.ndarray) -> np.ndarray:
        """Return the count for each digest, or 0 if it is not in the table."""
        slots = self.slots(digests)
        found = (slots >= 0) & (self.fingerprints[slots] == digests[:, 0])
        return np.where(found, self.counts[slots], 0)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTable:
        return cls(**np.load(io.BytesIO(data)))
