"""Approximate matching of word sequences in texts, within a word-level edit distance budget.

Each item is split into budget + 1 pieces, so by the pigeonhole principle every match contains at
least one piece unchanged. Only the windows around these exact hits are verified, using Myers'
bit-parallel algorithm ("A fast bit-vector algorithm for approximate string matching").
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from brandloom.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
)
from brandloom.llm.kernels.words import HashedWords, hash_ngrams

# Log2 of the minimum prefilter slots per piece. One lookup rejects most n-grams of a text.
_FILTER_BITS_PER_PIECE = 6


class Match(NamedTuple):
    """The best match of an item in a text, with its edit distance and exclusive end word offset."""

    text: int
    item: int
    distance: int
    end: int


def substring_edit_distance(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Encode each distance matrix column as bit vectors of its positive and negative vertical deltas.
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


class PieceIndex(NamedTuple):
    """An index of item pieces sorted by hash, with each item's words and edit budget."""

    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    piece_sizes: np.ndarray
    piece_hashes: np.ndarray
    piece_items: np.ndarray
    piece_starts: np.ndarray
    sieve: np.ndarray

    @classmethod
    def build(cls, items: HashedWords, budgets: np.ndarray) -> PieceIndex:
        """Build the index. Each item must have more words than its edit budget."""
        offsets = lengths_to_offsets(items.lengths)
        item_idx = lengths_to_row_indices(budgets + 1)
        piece_idx = concat_ranges(0, budgets + 1)
        num_words = items.lengths[item_idx]
        num_pieces = budgets[item_idx] + 1
        starts = piece_idx * num_words // num_pieces
        sizes = (piece_idx + 1) * num_words // num_pieces - starts
        hashes = np.empty(len(item_idx), np.uint64)
        for size in np.unique(sizes):
            mask = sizes == size
            hashes[mask] = hash_ngrams(items.hashes, size)[
                offsets[item_idx[mask]] + starts[mask]
            ]
        prefilter = np.zeros(
            1 << len(item_idx).bit_length() + _FILTER_BITS_PER_PIECE, bool
        )
        prefilter[hashes % len(prefilter)] = True
        order = np.argsort(hashes)
        sorted_pieces = hashes[order], item_idx[order], starts[order]
        return cls(
            items.hashes, offsets, budgets, np.unique(sizes), *sorted_pieces, prefilter
        )

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in `words` and the piece index of every exact hit."""
        positions = [np.zeros(0, np.int64)]
        pieces = [np.zeros(0, np.int64)]
        for size in self.piece_sizes:
            ngrams = hash_ngrams(words, size)
            candidates = np.flatnonzero(
                self.sieve[ngrams.view(np.int64) & len(self.sieve) - 1]
            )
            starts = np.searchsorted(self.piece_hashes, ngrams[candidates], "left")
            counts = (
                np.searchsorted(self.piece_hashes, ngrams[candidates], "right") - starts
            )
            positions.append(np.repeat(candidates, counts))
            pieces.append(concat_ranges(starts, counts))
        return np.concatenate(positions), np.concatenate(pieces)

    def matches(self, texts: HashedWords) -> Iterator[Match]:
        """Yield the best match for every (text, item) pair within the item's edit budget."""
        offsets = lengths_to_offsets(texts.lengths)
        positions, pieces = self._hits(texts.hashes)
        hit_texts = np.searchsorted(offsets, positions, "right") - 1
        hit_items = self.piece_items[pieces]
        candidate_starts = positions - offsets[hit_texts] - self.piece_starts[pieces]
        order = np.lexsort([candidate_starts, hit_items, hit_texts])
        for start, count in zip(*runs(hit_texts[order], hit_items[order])):
            hits = order[start : start + count]
            text_idx = int(hit_texts[hits[0]])
            item_idx = int(hit_items[hits[0]])
            words = texts.hashes[offsets[text_idx] : offsets[text_idx + 1]]
            distance, end = self._verify(item_idx, words, candidate_starts[hits])
            if distance <= self.budgets[item_idx]:
                yield Match(text_idx, item_idx, distance, end)

    def _verify(
        self, item_idx: int, words: np.ndarray, candidate_starts: np.ndarray
    ) -> tuple[int, int]:
        """Return the distance and end offset of the best match near the sorted `candidate_starts`.

        Each candidate is where the item would start if unedited. Overlapping windows are merged,
        so no word is scanned twice.
        """
        pattern = self.words[
            self.offsets[item_idx] : self.offsets[item_idx + 1]
        ].tolist()
        budget, results = int(self.budgets[item_idx]), []
        split_points = (
            np.flatnonzero(np.diff(candidate_starts) > len(pattern) + 2 * budget) + 1
        )
        for group in np.split(candidate_starts, split_points):
            start = max(int(group[0]) - budget, 0)
            window = words[start : group[-1] + len(pattern) + budget].tolist()
            distance, end = substring_edit_distance(pattern, window)
            results.append((distance, start + end))
        return min(results)
