"""Sharded training data, shuffled once and cached for repeated passes."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of partial results summed by a single task or by the driver.
FAN_IN = 16

Block = tuple[np.ndarray, ...]
_PARTIAL_SUM_SCHEMA = "shard int, numbers binary"


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_arrays(data: bytes) -> Block:
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return tuple(arrays)


def _to_partial_sum_table(shard_id: int, partial_sum: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "numbers": [_serialize_arrays(partial_sum)],
        }
    )


def _sum_in_order(partials: Iterable[tuple[int, bytes]]) -> np.ndarray:
    return sum(_deserialize_arrays(data)[0] for _, data in sorted(partials))


def _sum_group(key: tuple, partials: pa.Table) -> pa.Table:
    pairs = zip(partials["shard"].to_pylist(), partials["numbers"].to_pylist())
    return _to_partial_sum_table(key[0].as_py(), _sum_in_order(pairs))


class Shards:
    """Rows hash-partitioned by `key` into bounded shards and cached as blocks of NumPy arrays.

    `prepare` runs after the shuffle and builds the columns that `to_blocks` reads. `to_blocks`
    converts a shard's batches, sorted by `key`, into blocks. Lineage is preserved, so blocks
    are recomputed if an executor is lost. Use as a context manager.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        num_shards: int,
        to_blocks: Callable[[Iterator[pa.RecordBatch]], Iterable[Block]],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in to_blocks(batches):
                yield pa.record_batch({"block": [_serialize_arrays(*block)]})

        self._count = num_shards
        prepared = prepare(df.repartition(num_shards, key))
        ordered = prepared.sortWithinPartitions(key, *prepared.columns)
        self._blocks = ordered.mapInArrow(serialize_blocks, "block binary")

    def __enter__(self) -> Shards:
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def total(self, shard_fn: Callable[[list[Block]], np.ndarray]) -> np.ndarray:
        """Apply `shard_fn` to each non-empty shard and sum the results with a tree reduction.

        The summation order is fixed, so the result is bitwise reproducible on any cluster.
        """

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = [
                _deserialize_arrays(data)
                for batch in batches
                for data in batch[0].to_pylist()
            ]
            if blocks:
                yield from _to_partial_sum_table(
                    TaskContext.get().partitionId(), shard_fn(blocks)
                ).to_batches()

        partials = self._blocks.mapInArrow(process_shard, _PARTIAL_SUM_SCHEMA)
        num_partials = self._count
        while num_partials > FAN_IN:
            with_parent = partials.withColumn("parent", F.expr(f"shard DIV {FAN_IN}"))
            partials = with_parent.groupBy("parent").applyInArrow(
                _sum_group, _PARTIAL_SUM_SCHEMA
            )
            num_partials = math.ceil(num_partials / FAN_IN)
        return _sum_in_order(partials.collect())
