"""Save and load model arrays as a Parquet folder on any Spark-supported file system."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_PART_BYTES = 1 << 20


def save_arrays(spark: SparkSession, folder: str, **arrays: ArrayLike) -> None:
    """Write named numeric arrays to `folder`, which must not already exist."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    content = buffer.getvalue()
    offsets = range(0, len(content), _PART_BYTES)
    parts = {
        "start": offsets,
        "content": [content[i : i + _PART_BYTES] for i in offsets],
    }
    spark.createDataFrame(pa.table(parts)).write.parquet(folder)


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load arrays written by `save_arrays`, without unpickling. Raises if a part is missing."""
    parts = spark.read.parquet(folder).toArrow().sort_by("start")
    with np.load(
        io.BytesIO(b"".join(parts["content"].to_pylist())), allow_pickle=False
    ) as arrays:
        return dict(arrays)
