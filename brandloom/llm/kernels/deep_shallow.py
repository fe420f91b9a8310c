"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a lightweight suffix array
construction algorithm").

Multikey quicksort sorts the suffixes by their first SHALLOW_BYTES, which resolves most of them.
Each group of ties is then sorted with a blind trie, which tests only the bits where its suffixes
branch and so avoids rescanning long common prefixes. Each step is vectorized across all
partitions and tries.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from brandloom.llm.kernels.arrays import (
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
)

SHALLOW_BYTES = 24

_COMPARE_CHUNK_SIZE = 2048
_INT64_MAX = np.iinfo(np.int64).max


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, sizes: np.ndarray, max_depth: int
):
    """Sort the suffixes in each bucket by their first `max_depth` bytes (a multiple of 8).

    Returns the sort order and, for each sorted position, the start of its group of ties.
    """
    symbols = sliding_uint64(data, ">").astype(np.uint64)
    order = np.arange(len(starts))
    tie_starts = np.zeros(len(starts), np.int64)
    group_starts = lengths_to_offsets(sizes)[:-1]
    depths = np.zeros_like(sizes)
    tie_starts[group_starts] = group_starts
    while (active := (sizes > 1) & (depths < max_depth)).any():
        group_starts = group_starts[active]
        sizes = sizes[active]
        depths = depths[active]
        positions = concat_ranges(group_starts, sizes)
        offsets = lengths_to_offsets(sizes)
        members = order[positions]
        keys = symbols[starts[members] + np.repeat(depths, sizes)]
        end_keys = (keys[offsets[:-1]], keys[offsets[1:] - 1])
        mid_keys = keys[offsets[:-1] + sizes // 2]
        pivots = np.repeat(
            np.clip(mid_keys, np.minimum(*end_keys), np.maximum(*end_keys)), sizes
        )
        partition_ids = (
            3 * lengths_to_row_indices(sizes) + (keys >= pivots) + (keys > pivots)
        )
        order[positions] = members[np.argsort(partition_ids, kind="stable")]
        # Only the partition equal to the pivot advances to the next symbol.
        counts = np.bincount(partition_ids)
        nonempty = np.flatnonzero(counts)
        sizes = counts[nonempty]
        depths = depths[nonempty // 3] + 8 * (nonempty % 3 == 1)
        group_starts = positions[lengths_to_offsets(sizes)[:-1]]
        tie_starts[group_starts] = group_starts
    return order, np.maximum.accumulate(tie_starts)


class _BlindTries:
    """One binary trie per group of strings. A node stores only the position of the bit it tests.

    Inserting string i creates leaf ~i and node i, whose two edges are 2i and 2i + 1. The remaining
    edges point to the roots. Inserting a duplicate string is a no-op.
    """

    def __init__(self, data: bytes, starts: np.ndarray, length: int, sizes: np.ndarray):
        self._bytes = np.frombuffer(data, np.uint8)
        self._starts = starts
        self._strings = sliding_window_view(self._bytes, length)
        self._root_edges = 2 * len(starts) + lengths_to_row_indices(sizes)
        self._targets = np.append(
            np.zeros(2 * len(starts), np.int64), ~lengths_to_offsets(sizes)[:-1]
        )
        self._tested = np.zeros(len(starts), np.int64)
        # Double the number of eligible strings per trie each round, to keep edge conflicts rare.
        insert_order, limit = concat_ranges(0, sizes), 1
        pending = np.flatnonzero(insert_order)
        while len(pending):
            limit = min(2 * limit, len(starts))
            eligible = insert_order[pending] < limit
            pending = np.append(self._insert(pending[eligible]), pending[~eligible])

    def smaller_counts(self) -> np.ndarray:
        """Count each string's smaller group members: those branching left where it branches right."""
        strings = np.arange(len(self._starts))
        edge_counts = np.zeros(2 * len(strings), np.int64)
        num_smaller = np.zeros(len(strings), np.int64)
        for _, edges in self._descend(strings):
            np.add.at(edge_counts, edges, 1)
        for active, edges in self._descend(strings):
            num_smaller[active] += (edges & 1) * edge_counts[edges ^ 1]
        return num_smaller

    def _bit(self, strings: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._bytes[self._starts[strings] + (positions >> 3)]
            >> (7 - (positions & 7))
            & 1
        )

    def _descend(
        self, strings: np.ndarray, limits=_INT64_MAX
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices of the active strings and the edges they follow, level by level.

        A string stops at a leaf, or at a node that tests a bit at or beyond its limit.
        """
        limits = np.broadcast_to(limits, len(strings))
        active = np.arange(len(strings))
        edges = self._root_edges[strings]
        while len(active):
            nodes = self._targets[edges]
            can_descend = (nodes >= 0) & (self._tested[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges = 2 * nodes + self._bit(strings[active], self._tested[nodes])
            yield active, edges

    def _last_edges(self, strings: np.ndarray, limits=_INT64_MAX) -> np.ndarray:
        last_edges = self._root_edges[strings]
        for active, edges in self._descend(strings, limits):
            last_edges[active] = edges
        return last_edges

    def _first_differences(self, strings: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the position of each pair's first differing bit, or -1 if they are equal."""
        left = self._starts[strings]
        right = self._starts[others]
        byte_idx = np.empty_like(strings)
        for start in range(0, len(strings), _COMPARE_CHUNK_SIZE):
            chunk = slice(start, start + _COMPARE_CHUNK_SIZE)
            byte_idx[chunk] = (
                self._strings[left[chunk]] != self._strings[right[chunk]]
            ).argmax(axis=1)
        diff_bits = self._bytes[left + byte_idx] ^ self._bytes[right + byte_idx]
        return np.where(
            diff_bits, 8 * byte_idx + 8 - np.frexp(diff_bits.astype(np.float32))[1], -1
        )

    def _insert(self, strings: np.ndarray) -> np.ndarray:
        """Insert each string by descending to a leaf and branching at their first differing bit.

        Only one string can split an edge per call. Returns the strings that must be retried.
        """
        positions = self._first_differences(
            strings, ~self._targets[self._last_edges(strings)]
        )
        strings = strings[positions >= 0]
        positions = positions[positions >= 0]
        edges, selected = np.unique(
            self._last_edges(strings, positions), return_index=True
        )
        nodes = strings[selected]
        leaf_edges = 2 * nodes + self._bit(nodes, positions[selected])
        self._tested[nodes] = positions[selected]
        self._targets[leaf_edges], self._targets[leaf_edges ^ 1] = (
            ~nodes,
            self._targets[edges],
        )
        self._targets[edges] = nodes
        return np.delete(strings, selected)


def compute_suffix_ranks(
    data: bytes, starts: np.ndarray, bucket_sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffix array rank of each suffix at `starts`, truncated to `length` bytes.

    `bucket_sizes` defines consecutive groups of suffixes, each of which is sorted independently.
    Identical suffixes within a bucket share their lowest rank.
    """
    # Shuffle by hash so that pivot selection and insertion order are effectively random.
    shuffled = np.argsort(
        lengths_to_row_indices(bucket_sizes) << 32
        | mix64(starts.astype(np.uint64)).astype(np.uint32)
    )
    shallow_depth = min(SHALLOW_BYTES, (length - 1) // 8 * 8)
    order, sorted_ranks = _multikey_quicksort(
        data, starts[shuffled], bucket_sizes, shallow_depth
    )
    suffix_array = shuffled[order]
    group_starts, sizes = runs(sorted_ranks)
    tied = concat_ranges(group_starts[sizes > 1], sizes[sizes > 1])
    tail_starts = starts[suffix_array[tied]] + shallow_depth
    sorted_ranks[tied] += _BlindTries(
        data, tail_starts, length - shallow_depth, sizes[sizes > 1]
    ).smaller_counts()
    ranks = np.empty_like(sorted_ranks)
    ranks[suffix_array] = sorted_ranks
    return ranks
