"""Sum large per-task vectors, such as counts or model updates, using tree aggregation."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors are shuffled in chunks of PART_LENGTH elements; a task sums at most FAN_IN chunks at once.
PART_LENGTH = 1 << 14
FAN_IN = 256

_PARTIAL_SUM_SCHEMA = "part long, source long, numbers binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
    partitions: int,
) -> np.ndarray:
    """Apply `partition_fn` to each of the DataFrame's `partitions` and sum the resulting arrays.

    The tree aggregation has a fixed order, so the result is bitwise reproducible on any cluster.
    Only the final sum is collected to the driver, regardless of the number of partitions.
    """

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(dtype).ravel()
        partition_id = TaskContext.get().partitionId()
        for start in range(0, len(vector), PART_LENGTH):
            chunk = vector[start : start + PART_LENGTH]
            if chunk.any():
                yield pa.record_batch(
                    {
                        "part": [start],
                        "source": [partition_id],
                        "numbers": [chunk.tobytes()],
                    }
                )

    def sum_chunks(key: tuple, chunks: pa.Table) -> pa.Table:
        buffers = chunks.sort_by("source")["numbers"].to_pylist()
        total = sum(np.frombuffer(buffer, dtype) for buffer in buffers)
        start, parent = (value.as_py() for value in key)
        return pa.table(
            {"part": [start], "source": [parent], "numbers": [total.tobytes()]}
        )

    chunks = df.mapInArrow(emit_chunks, _PARTIAL_SUM_SCHEMA)
    while partitions > 1:
        with_parent = chunks.withColumn("parent", F.expr(f"source DIV {FAN_IN}"))
        chunks = with_parent.groupBy("part", "parent").applyInArrow(
            sum_chunks, _PARTIAL_SUM_SCHEMA
        )
        partitions = math.ceil(partitions / FAN_IN)
    total = np.zeros(math.prod(shape), dtype)
    for chunk in chunks.toArrow().to_pylist():
        total[chunk["part"] :][:PART_LENGTH] += np.frombuffer(chunk["numbers"], dtype)
    return total.reshape(shape)
