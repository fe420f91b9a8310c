"""Approximate nearest neighbour search by Euclidean distance.

Vectors are hash-partitioned by id, which bounds shard size regardless of their values. Each shard
is indexed with a robust-pruned graph (see `kernels.pruned_graph`). Each block of queries runs a
beam search in every shard, and the per-shard top-k results are merged. Duplicate vectors within a
shard share one node.

Input is read from the `vec_id` and `embedding` columns; others are ignored. Rows with a null id
are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
component. Rows are deduplicated by id, keeping the greatest vector. Vectors of different
dimensions never match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.corpus import ddl_to_arrow_schema, deduplicate_by_id
from brandloom.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    to_list_array,
)
from brandloom.llm.kernels.pruned_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
)
from brandloom.models.arrays import matrix_to_list_array, to_matrix
from brandloom.operators.ordering import top_per_group
from brandloom.sources.scratch import materialize

ROWS_PER_SHARD = 10_000
QUERIES_PER_BLOCK = 10_000
BEAM_WIDTH = 128

_NODE_SCHEMA = (
    "dimension int, shard long, node int, vec_ids array<long>, embedding array<double>,"
    " edges array<int>, entry boolean"
)
_HIT_SCHEMA = "query_id long, vec_id long, score double"
_ELEMENTS_PER_BATCH = 1 << 21

# Takes a shard's nodes, their vectors and the query vectors; yields (query slice, candidate nodes).
CandidateGenerator = Callable[
    [pa.Table, np.ndarray, np.ndarray], Iterator[tuple[slice, np.ndarray]]
]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return deduplicated.filter(
        f"{is_finite} AND exists(embedding, x -> x != 0)"
    ).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>"),
        F.size("embedding").alias("dimension"),
    )


def _rescale_vectors(vectors: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Centre and scale vectors so that those in `reference` stay distinguishable in float32."""
    scale = np.abs(reference).max()
    with np.errstate(over="ignore"):
        return (vectors / scale - np.median(reference / scale, axis=0)).astype(
            np.float32
        )


def _index_shard(key: tuple, rows: pa.Table, settings: GraphSettings) -> dict:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors, first_indices, inverse = np.unique(
        to_matrix(rows["embedding"]), axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(mix64(ids[first_indices].astype(np.uint64)))
    vectors = vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse.ravel()]
    edges, entry_nodes = build_graph(_rescale_vectors(vectors, vectors), settings)
    nodes = np.arange(len(vectors))
    return {
        "dimension": np.full(len(nodes), key[0].as_py()),
        "shard": np.full(len(nodes), key[1].as_py()),
        "node": nodes,
        "vec_ids": to_list_array(
            ids[np.argsort(row_to_node, kind="stable")], np.bincount(row_to_node)
        ),
        "embedding": matrix_to_list_array(vectors),
        "edges": matrix_to_list_array(edges.astype(np.int32)),
        "entry": np.isin(nodes, entry_nodes),
    }


def _compute_distances(
    vectors: np.ndarray,
    node_idx: np.ndarray,
    queries: np.ndarray,
    query_idx: np.ndarray,
):
    distances = np.empty(len(node_idx))
    batch_size = _ELEMENTS_PER_BATCH // vectors.shape[1] + 1
    for start in range(0, len(node_idx), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.linalg.norm(
            vectors[node_idx[batch]] - queries[query_idx[batch]], axis=1
        )
    return distances


def _top_k_in_shard(
    queries: pa.Table, nodes: pa.Table, k: int, candidate_fn: CandidateGenerator
) -> Iterator[dict]:
    """Yield each query's top `k` rows among the candidate nodes, by exact distance and then id."""
    nodes = nodes.sort_by("node")
    vectors = to_matrix(nodes["embedding"])
    query_vectors = to_matrix(queries["embedding"])
    ids = pc.list_flatten(nodes["vec_ids"])
    id_counts = pc.list_value_length(nodes["vec_ids"])
    ids = ids.to_numpy()
    id_counts = id_counts.to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    for batch, candidates in candidate_fn(nodes, vectors, query_vectors):
        query_idx = np.nonzero(candidates != NO_NODE)[0]
        node_idx = candidates[candidates != NO_NODE]
        score = _compute_distances(vectors, node_idx, query_vectors[batch], query_idx)
        # Ties go to a node's smallest ids. Take k + 1, since one may be the query's own id.
        counts = np.minimum(id_counts[node_idx], k + 1)
        vec_id = ids[concat_ranges(lengths_to_offsets(id_counts)[node_idx], counts)]
        query_id = np.repeat(query_ids[batch][query_idx], counts)
        score = np.repeat(score, counts)
        order = np.lexsort([vec_id, score, query_id])
        order = order[(vec_id != query_id)[order]]
        top_k = order[concat_ranges(0, runs(query_id[order])[1]) < k]
        yield {
            "query_id": query_id[top_k],
            "vec_id": vec_id[top_k],
            "score": score[top_k],
        }


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. To reuse it, save `nodes` and pass it back with `shard_count`."""

    nodes: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: GraphSettings = GraphSettings(),
        rows_per_shard: int = ROWS_PER_SHARD,
    ) -> GraphIndex:
        """Index all valid vectors. Larger shards use more memory but make searches cheaper."""
        schema = ddl_to_arrow_schema(_NODE_SCHEMA)

        def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
            return pa.Table.from_pydict(_index_shard(key, rows, settings), schema)

        shard_count = max(1, math.ceil(vectors.count() / rows_per_shard))
        sharded = _filter_valid_vectors(vectors).withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), shard_count)
        )
        nodes = sharded.groupBy("dimension", "shard").applyInArrow(
            index_shard, _NODE_SCHEMA
        )
        return cls(materialize(nodes), shard_count)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = BEAM_WIDTH,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each query, excluding its own id.

        Returns query_id, rank (1-based), vec_id and score, the distance in double precision. Ties
        go to the smaller vec_id. A query without candidates produces no rows.
        """

        def run_beam_search(
            nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
        ):
            edges = to_matrix(nodes["edges"])
            entry_nodes = np.flatnonzero(nodes["entry"].to_numpy())
            points = _rescale_vectors(vectors, vectors)
            query_points = _rescale_vectors(query_vectors, vectors)
            return beam_search(
                points, edges, entry_nodes, query_points, max(beam_width, k + 1)
            )

        return self._nearest(queries, k, queries_per_block, run_beam_search)

    def measure_recall(
        self, queries: DataFrame, k: int, beam_width: int = BEAM_WIDTH
    ) -> float:
        """Return the recall@k of `search`, measured against an exact brute-force search."""

        def scan_all_nodes(
            nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
        ):
            for query_idx in range(len(query_vectors)):
                yield slice(query_idx, query_idx + 1), np.arange(len(vectors))[None]

        exact = self._nearest(queries, k, QUERIES_PER_BLOCK, scan_all_nodes)
        approx = self.search(queries, k, beam_width).selectExpr(
            "query_id", "vec_id", "1 AS found"
        )
        joined = exact.join(approx, ["query_id", "vec_id"], "left")
        return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1D)").first()[0]

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        block_size: int,
        candidate_fn: CandidateGenerator,
    ) -> DataFrame:
        schema = ddl_to_arrow_schema(_HIT_SCHEMA)

        def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
            hits = (
                _top_k_in_shard(query_block, nodes, k, candidate_fn)
                if len(query_block) and len(nodes)
                else ()
            )
            batches = [pa.RecordBatch.from_pydict(columns, schema) for columns in hits]
            return pa.Table.from_batches(batches, schema)

        def explode_range(count: int):
            return F.expr(f"explode(sequence(0L, {count - 1}))")

        n_blocks = max(1, math.ceil(queries.count() / block_size))
        group_keys = "dimension", "shard", "block"
        query_blocks = _filter_valid_vectors(queries).withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), n_blocks)
        )
        query_blocks = query_blocks.withColumn(
            "shard", explode_range(self.shard_count)
        ).groupBy(*group_keys)
        shards = self.nodes.withColumn("block", explode_range(n_blocks)).groupBy(
            *group_keys
        )
        hits = query_blocks.cogroup(shards).applyInArrow(search_shard, _HIT_SCHEMA)
        top_k = top_per_group(hits, "query_id", ["score", "vec_id"], k)
        return top_k.select("query_id", F.col("rnk").alias("rank"), "vec_id", "score")
