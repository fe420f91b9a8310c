"""Exact top-k brands per customer, without materializing the customer-brand cross join.

Scores are computed as small matrices within each task, and only the top k of each
matrix row are emitted.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.ordering import top_per_group

BRANDS_PER_TASK = 50_000
CUSTOMERS_PER_TASK = 200_000
_SCORES_PER_BATCH = 2**17

_TOP_K_SCHEMA = "userid string, rnk int, brand string, score double"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {"userid": "string", "rnk": "int32", "brand": "string", "score": "double"}
)

# Takes brands and returns a function that scores a batch of customers against them. The score
# matrix has one row per customer and one column per brand, with -inf for excluded pairs.
Scorer = Callable[[pa.Table], Callable[[pa.RecordBatch], np.ndarray]]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` with a fixed summation order so that equal vectors tie exactly."""
    products = np.zeros((len(left), right.shape[1]))
    for left_col, right_row in zip(left.T, right):
        products += np.multiply.outer(left_col, right_row)
    return products


def _top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, column and 0-based rank of each row's top k scores; lower columns win ties."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.maximum(
        np.partition(scores, kth, axis=1)[:, [kth]], np.finfo(float).min
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= threshold), scores.shape[1])
    columns = columns[np.lexsort((columns, -scores[rows, columns], rows))]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[ranks < k], columns[ranks < k], ranks[ranks < k]


def _select_top_k_brands(
    customers: Iterable[pa.RecordBatch], brands: pa.Table, scorer: Scorer, k: int
) -> Iterator[pa.RecordBatch]:
    if brands.num_rows == 0:
        return
    brands = brands.sort_by("brand")
    brand_codes = brands["brand"].combine_chunks()
    score_batch = scorer(brands)
    chunk_size = max(_SCORES_PER_BATCH // brands.num_rows, 1)
    for batch in customers:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            scores = score_batch(chunk)
            rows, columns, ranks = _top_k_per_row(scores, k)
            ranking_cols = [
                chunk["userid"].take(rows),
                ranks + 1,
                brand_codes.take(columns),
            ]
            yield pa.record_batch(
                [*ranking_cols, scores[rows, columns]], schema=_TOP_K_ARROW_SCHEMA
            )


def best_brands(
    customers: DataFrame,
    brands: DataFrame,
    scorer: Scorer,
    k: int,
    brands_per_task: int = BRANDS_PER_TASK,
) -> DataFrame:
    """Return userid, rnk, brand and score for each customer's top `k` brands.

    Ties are broken by ascending brand code. Up to `brands_per_task` brands are broadcast to
    avoid a shuffle. Larger brand tables are split into slices, and each combination of customer
    block and brand slice (a tile) is scored separately.
    """
    collected_brands = brands.limit(brands_per_task + 1).toArrow()
    if collected_brands.num_rows <= brands_per_task:
        brands_bc = customers.sparkSession.sparkContext.broadcast(collected_brands)
        return customers.mapInArrow(
            lambda batches: _select_top_k_brands(batches, brands_bc.value, scorer, k),
            _TOP_K_SCHEMA,
        )

    def select_tile_top_k(customer_block: pa.Table, brand_slice: pa.Table) -> pa.Table:
        top_k_batches = _select_top_k_brands(
            customer_block.to_batches(), brand_slice, scorer, k
        )
        return pa.Table.from_batches(top_k_batches, _TOP_K_ARROW_SCHEMA)

    def group_by_tile(df: DataFrame, key: str, bucket_col: str, replica_col: str):
        bucketed = df.withColumn(
            bucket_col, F.expr(f"pmod(xxhash64({key}), {num_buckets[bucket_col]})")
        )
        replicated = bucketed.withColumn(
            replica_col,
            F.expr(f"explode(sequence(0L, {num_buckets[replica_col] - 1}L))"),
        )
        return replicated.groupBy("block", "slice")

    num_buckets = {
        "block": max(math.ceil(customers.count() / CUSTOMERS_PER_TASK), 1),
        "slice": math.ceil(brands.count() / brands_per_task),
    }
    tiles = group_by_tile(customers, "userid", "block", "slice").cogroup(
        group_by_tile(brands, "brand", "slice", "block")
    )
    top_k_per_slice = tiles.applyInArrow(select_tile_top_k, _TOP_K_SCHEMA)
    return top_per_group(top_k_per_slice, "userid", [F.desc("score"), "brand"], k)
