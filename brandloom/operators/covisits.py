"""Compute exact brand co-visitation without creating a row per customer and brand pair.

Shared visitor counts are the entries of V'V, where V is the customer-by-brand visit matrix.
The product is computed in tiles: each task takes one customer shard and two brand slices, and
emits one sparse count vector per brand. Each brand's vectors are then summed and truncated to
the top k. This limits skew: a crawler that visits every brand adds no more vectors than there
are brands, and the visitors of a very popular brand are spread across all shards.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.joins import look_up
from brandloom.operators.ordering import number_dimension, top_per_group

NUM_NEIGHBOURS = 10
BRANDS_PER_SLICE = 4096
VISITS_PER_SHARD = 2_000_000

_VECTOR_SCHEMA = "slot long, visitors long, slice long, others binary"
_TOP_K_SCHEMA = "slot long, other_slot long, shared_visitors long, millionths long"
# Count vector entry: the target brand's index within its slice, the shared visitor
# count in this shard, and the target brand's total visitor count.
_COVISIT_DTYPE = np.dtype([("place", "<i4"), ("shared", "<i4"), ("visitors", "<i8")])


def _build_covisit_vectors(
    customers: np.ndarray,
    slots: np.ndarray,
    visitors: np.ndarray,
    source_slice: int,
    target_slice: int,
    width: int,
) -> Iterator[tuple]:
    """For each brand in `source_slice`, yield its co-visit counts with brands in `target_slice`."""
    # A basket is one customer's brands in the target slice. `basket_items` concatenates all baskets.
    target_rows = np.flatnonzero(slots // width == target_slice)
    target_rows = target_rows[np.argsort(customers[target_rows], kind="stable")]
    basket_items = slots[target_rows] % width
    basket_sizes = np.bincount(customers[target_rows], minlength=customers.max() + 1)
    basket_ends = np.cumsum(basket_sizes)
    target_visitors = np.zeros(width, np.int64)
    target_visitors[basket_items] = visitors[target_rows]

    source_rows = np.flatnonzero(slots // width == source_slice)
    source_rows = source_rows[np.argsort(slots[source_rows], kind="stable")]
    for brand_rows in np.split(
        source_rows, np.flatnonzero(np.diff(slots[source_rows])) + 1
    ):
        # Count the target brands in the baskets of this source brand's visitors.
        sizes = basket_sizes[customers[brand_rows]]
        offsets = np.repeat(
            basket_ends[customers[brand_rows]] - np.cumsum(sizes), sizes
        )
        counts = np.bincount(basket_items[offsets + np.arange(len(offsets))])
        nonzero = np.flatnonzero(counts)
        if len(nonzero):
            entries = np.rec.fromarrays(
                [nonzero, counts[nonzero], target_visitors[nonzero]],
                dtype=_COVISIT_DTYPE,
            )
            yield slots[brand_rows[0]], visitors[
                brand_rows[0]
            ], target_slice, entries.tobytes()


def _multiply_tile(key: tuple, visits: pa.Table, width: int) -> pa.Table:
    low_slice = key[1].as_py()
    high_slice = key[2].as_py()
    customers = visits["userid"].combine_chunks().dictionary_encode().indices.to_numpy()
    slots = visits["slot"].to_numpy()
    visitors = visits["visitors"].to_numpy()
    vectors = [
        vector
        for source_slice, target_slice in {
            (low_slice, high_slice),
            (high_slice, low_slice),
        }
        for vector in _build_covisit_vectors(
            customers, slots, visitors, source_slice, target_slice, width
        )
    ]
    fields = {
        "slot": pa.int64(),
        "visitors": pa.int64(),
        "slice": pa.int64(),
        "others": pa.binary(),
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, vector)) for vector in vectors], pa.schema(fields)
    )


def _concat_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], bytes]]:
    """Concatenate consecutive vectors with the same (slot, visitors, slice) within each batch."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy() for name in ("slot", "visitors", "slice")]
        )
        group_starts = np.flatnonzero(
            np.append(True, np.diff(keys, axis=0).any(axis=1))
        )
        groups = pa.ListArray.from_arrays(
            np.append(group_starts, len(batch)), batch["others"]
        )
        concatenated = pc.binary_join(groups, pa.scalar(b"", batch["others"].type))
        yield from zip(keys[group_starts].tolist(), concatenated.to_pylist())


def _select_top_k_neighbours(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator:
    """Sum consecutive vectors per brand and slice, and keep the top `k` by cosine similarity."""
    results = []
    for (slot, visitors, target_slice), group in groupby(
        _concat_vectors(batches), itemgetter(0)
    ):
        counts = np.zeros(width, np.int64)
        target_visitors = np.zeros(width)
        for _, data in group:
            entries = np.frombuffer(data, _COVISIT_DTYPE)
            counts += np.bincount(entries["place"], entries["shared"], width).astype(
                np.int64
            )
            target_visitors[entries["place"]] = entries["visitors"]
        if slot // width == target_slice:
            counts[slot % width] = 0
        nonzero = np.flatnonzero(counts)
        # Scale before dividing so that exact halves stay exact and round up.
        scaled = 1e6 * counts[nonzero] / np.sqrt(visitors * target_visitors[nonzero])
        millionths = np.floor(scaled + 0.5).astype(np.int64)
        top_k = np.argsort(-millionths, kind="stable")[:k]
        neighbours = nonzero[top_k]
        results.append(
            [
                np.full(len(top_k), slot),
                target_slice * width + neighbours,
                counts[neighbours],
                millionths[top_k],
            ]
        )
    if results:
        names = ["slot", "other_slot", "shared_visitors", "millionths"]
        yield pa.record_batch(list(np.hstack(results)), names=names)


def find_covisit_neighbours(
    visits: DataFrame,
    k: int = NUM_NEIGHBOURS,
    brands_per_slice: int = BRANDS_PER_SLICE,
    visits_per_shard: int = VISITS_PER_SHARD,
) -> DataFrame:
    """Find each brand's `k` nearest neighbours by cosine similarity.

    Returns brand, rnk, neighbour, shared_visitors and similarity. `visits` must contain
    distinct (userid, brand) rows and is read more than once.
    """
    visitor_counts = visits.groupBy("brand").agg(F.count("*").alias("visitors"))
    # Slots follow the lexicographic order of brand codes, so they also serve as the tie-breaker.
    brands, num_brands = number_dimension(visitor_counts, ["brand"], "slot")
    num_slices = max(math.ceil(num_brands / brands_per_slice), 1)
    parallelism = visits.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(visits.count() / visits_per_shard), parallelism)

    def multiply(key: tuple, tile: pa.Table) -> pa.Table:
        return _multiply_tile(key, tile, brands_per_slice)

    tile_keys = ("shard", "low_slice", "high_slice")
    top_k_per_slice = (
        look_up(visits, brands, "brand")
        .selectExpr("*", f"explode(sequence(0L, {num_slices - 1}L)) AS other_slice")
        .selectExpr(
            "userid",
            "slot",
            "visitors",
            f"pmod(xxhash64(userid), {num_shards}) AS shard",
            f"least(slot DIV {brands_per_slice}, other_slice) AS low_slice",
            f"greatest(slot DIV {brands_per_slice}, other_slice) AS high_slice",
        )
        .repartition(num_shards * num_slices, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(multiply, _VECTOR_SCHEMA)
        .repartition("slot", "slice")
        .sortWithinPartitions("slot", "slice")
        .mapInArrow(
            partial(_select_top_k_neighbours, width=brands_per_slice, k=k),
            _TOP_K_SCHEMA,
        )
    )
    return (
        top_per_group(top_k_per_slice, "slot", [F.desc("millionths"), "other_slot"], k)
        .join(brands, "slot")
        .join(
            brands.selectExpr("slot AS other_slot", "brand AS neighbour"), "other_slot"
        )
        .selectExpr(
            "brand",
            "rnk",
            "neighbour",
            "shared_visitors",
            "millionths / 1e6 similarity",
        )
    )
