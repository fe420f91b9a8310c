"""Split texts into segments so that identical byte windows always map to the same bucket.

A window's bucket is its minimizer: the minimum hash of its `kmer_size`-byte substrings, which
depends only on the window's content. Adjacent windows usually share a minimizer and are grouped
into one segment.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from brandloom.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)

_WINDOWS_PER_BATCH = 1 << 15


class Segments(NamedTuple):
    """Runs of `windows` consecutive windows, each beginning at byte offset `start` in `text`."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Combine sliding-window aggregates of size `width` into aggregates of size `target_width`."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ first >> 29) * GOLDEN_GAMMA + second


def _compute_minimizers(data: bytes, window: int, kmer_size: int) -> np.ndarray:
    width = min(kmer_size, 8)
    hashes = mix64(sliding_uint64(data)[: len(data) - width + 1] << 8 * (8 - width))
    return _sliding_reduce(
        _sliding_reduce(hashes, width, kmer_size, _combine_hashes),
        1,
        window - kmer_size + 1,
        np.minimum,
    )


def split_into_segments(
    texts: Sequence[bytes], window: int, kmer_size: int
) -> Segments:
    """Assign every window to exactly one segment of at most `window - kmer_size + 1` windows."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    starts, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        minimizers = _compute_minimizers(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1],
            window,
            kmer_size,
        )
        is_start = mark_run_starts(minimizers)
        is_start[
            offsets[
                (offsets >= batch_start) & (offsets < batch_start + len(minimizers))
            ]
            - batch_start
        ] = True
        starts.append(batch_start + np.flatnonzero(is_start))
        buckets.append(minimizers[is_start])
    starts, buckets = np.concatenate(starts), np.concatenate(buckets)

    # Drop windows that cross a text boundary, and split the long runs that periodic text produces.
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - window + 1
    )
    max_windows = window - kmer_size + 1
    counts = np.maximum(-((starts - ends) // max_windows), 0)
    text_idx, starts, ends, buckets = (
        np.repeat(array, counts) for array in (text_idx, starts, ends, buckets)
    )
    starts = starts + max_windows * concat_ranges(0, counts)
    return Segments(
        text_idx,
        starts - offsets[text_idx],
        np.minimum(ends - starts, max_windows),
        buckets,
    )
