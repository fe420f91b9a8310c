"""MinHash signatures of sets of hashes, and exact Jaccard similarities between blocks of sets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from brandloom.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
)

_COLUMNS_PER_BATCH = 4096


def minhash_signatures(sets: Sequence[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return one signature row per set: its minimum under each permutation. Sets must be non-empty."""
    elements = (np.concatenate([np.zeros(0, np.uint64), *sets]) >> 32).astype(np.uint32)
    starts = lengths_to_offsets([len(hashes) for hashes in sets])[:-1]
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.column_stack(
        [np.minimum.reduceat(elements * factor, starts) for factor in multipliers]
    )


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, column_range: range
) -> np.ndarray:
    matrix = np.zeros((num_rows, len(column_range)), np.float32)
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix


def jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None
) -> np.ndarray:
    """Return pairwise Jaccard similarities between the non-empty sets in `left` and `right`.

    If `right` is None, `left` is compared with itself and the diagonal is 0. Intersection sizes
    are computed by multiplying incidence matrices restricted to shared elements.
    """
    sets = [*left, *(right or [])]
    sizes = np.array([len(hashes) for hashes in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    rows = lengths_to_row_indices(sizes)
    elements = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    total_counts = np.bincount(elements, minlength=num_distinct)
    left_counts = np.bincount(elements[rows < len(left)], minlength=num_distinct)
    is_shared = (
        total_counts > 1
        if right is None
        else (left_counts > 0) & (left_counts < total_counts)
    )
    rows = rows[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]

    left_rows = slice(len(left))
    right_rows = slice(0 if right is None else len(left), None)
    intersections = np.zeros((len(left), len(sizes[right_rows])))
    num_columns = np.count_nonzero(is_shared)
    for start in range(0, num_columns, _COLUMNS_PER_BATCH):
        column_range = range(start, min(start + _COLUMNS_PER_BATCH, num_columns))
        matrix = _build_incidence_matrix(rows, columns, len(sets), column_range)
        intersections += matrix[left_rows] @ matrix[right_rows].T
    if right is None:
        np.fill_diagonal(intersections, 0)
    return intersections / (
        sizes[left_rows, None] + sizes[None, right_rows] - intersections
    )


def min_component_ids(
    ids: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each id with the minimum id in its connected component.

    `sources` and `targets` define undirected edges as indices into `ids`.
    """
    labels = ids.copy()
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        np.minimum.at(labels, targets, labels[sources])
    return labels
