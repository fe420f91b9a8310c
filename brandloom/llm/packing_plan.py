"""Plan the bin packing of chunks into sequences using only a histogram of chunk lengths.

Chunks of equal length are interchangeable, as are sequences with equal remaining capacity. The plan
handles both in bulk, so its size depends on the capacity rather than on the corpus size.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple


class PackingRun(NamedTuple):
    """A run of `pieces` consecutive chunks assigned to consecutive sequences, `per_sequence` each.

    Chunks are numbered from 0 by ascending length.
    """

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """A group of `count` consecutive sequences with the same remaining capacity, `room`."""

    room: int
    first: int
    count: int


class _Planner:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(sorted(histogram.items()))
        self.next_piece = dict(
            zip(self.left, accumulate(self.left.values(), initial=0))
        )
        self.open: list[_SequenceGroup] = []
        self.sequence_count = 0
        self.runs: list[PackingRun] = []

    def match_large(self) -> None:
        """Greedily pair chunks over capacity / 3: the longest with the longest that still fits."""
        lengths = [length for length in self.left if 3 * length > self.capacity]
        while lengths := [length for length in lengths if self.left[length]]:
            longest = lengths[-1]
            candidates = lengths if self.left[longest] > 1 else lengths[:-1]
            pattern = [
                longest,
                *candidates[: bisect_right(candidates, self.capacity - longest)][-1:],
            ]
            count = min(
                self.left[length] // pattern.count(length) for length in pattern
            )
            sequences = self._new_sequences(count)
            for length in pattern:
                sequences = self._fill(sequences, length, 1)
            insort(self.open, sequences)

    def fit_small(self) -> None:
        """Pack the remaining chunks using best-fit decreasing."""
        for length in reversed(self.left):
            while n_chunks := self.left[length]:
                best_fit_idx = bisect_left(self.open, (length,))
                if best_fit_idx < len(self.open):
                    free_space, first_id, n_available = self.open.pop(best_fit_idx)
                else:
                    n_new = max(1, n_chunks // (self.capacity // length))
                    free_space, first_id, n_available = self._new_sequences(n_new)
                # A sequence remains the best fit for chunks of this length until no more fit.
                per_sequence = min(free_space // length, n_chunks)
                n_used = min(n_available, n_chunks // per_sequence)
                insort(
                    self.open,
                    self._fill(
                        _SequenceGroup(free_space, first_id, n_used),
                        length,
                        per_sequence,
                    ),
                )
                if n_used < n_available:
                    insort(
                        self.open,
                        _SequenceGroup(
                            free_space, first_id + n_used, n_available - n_used
                        ),
                    )

    def _new_sequences(self, count: int) -> _SequenceGroup:
        self.sequence_count += count
        return _SequenceGroup(self.capacity, self.sequence_count - count, count)

    def _fill(
        self, sequences: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        n_chunks = sequences.count * per_sequence
        offset = self.capacity - sequences.room
        self.runs.append(
            PackingRun(
                length,
                self.next_piece[length],
                n_chunks,
                sequences.first,
                per_sequence,
                offset,
            )
        )
        self.next_piece[length] += n_chunks
        self.left[length] -= n_chunks
        return sequences._replace(room=sequences.room - per_sequence * length)


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Return runs that assign every chunk to a sequence, given the chunk count for each length."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"the length of every piece must be from 1 to {capacity}")
    planner = _Planner(histogram, capacity)
    planner.match_large()
    planner.fit_small()
    return planner.runs
