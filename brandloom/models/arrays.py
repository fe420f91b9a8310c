"""Conversions between Arrow list columns and numpy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(lists).to_numpy().reshape(len(lists), -1 if len(lists) else 0)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and value of every list element."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)


def apply_matrix_udf(func: Callable[..., np.ndarray], *columns: Column | str) -> Column:
    """Apply `func` to batches of array columns; it takes one matrix per column and returns a matrix."""

    @F.arrow_udf("array<double>")
    def apply(*lists: pa.Array) -> pa.Array:
        return matrix_to_list_array(func(*map(to_matrix, lists)))

    return apply(*columns)
