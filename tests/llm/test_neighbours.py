"""Tests for the nearest-neighbour graph index against brute-force search."""

import math

import numpy as np

from brandloom.llm.neighbours import GraphIndex
from tests.helpers import to_multiset, create_df, group_rows


def test_recall_with_tight_clusters_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 32)) + 100
    points[:1000], points[1000:1500] = points[0], points[1000] + rng.normal(
        0, 0.01, (500, 32)
    )
    vectors = create_df(
        spark, "vec_id long, embedding array<double>", enumerate(points.tolist())
    )
    index = GraphIndex.build(vectors, rows_per_shard=1500)
    queries = vectors.filter("vec_id % 20 = 0")
    results = group_rows(
        sorted(index.search(queries, 10, queries_per_block=60).collect()), "query_id"
    )
    hits = 0
    for query_id in range(0, 3000, 20):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        expected_ids = [
            idx for idx in np.argsort(distances, kind="stable") if idx != query_id
        ][:10]
        actual = [(row.score, row.vec_id) for row in results[query_id]]
        assert (
            actual == sorted((distances[vec_id], vec_id) for _, vec_id in actual)
            and len(actual) == 10
        )
        hits += len({vec_id for _, vec_id in actual} & {*expected_ids})
    assert index.measure_recall(queries, 10) == hits / 1500 > 0.98


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (20, [1.0, 1.0, 1.0])]
    rows += [
        (3, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (2, [4.0, -4.0]),
        (2, [4.0, -4.0]),
        (2, [0.0, 1.0]),
    ]
    schema = "vec_id long, embedding array<float>, shard int"
    vectors = create_df(spark, schema, [(*row, 7) for row in rows])
    assert to_multiset(
        GraphIndex.build(vectors, rows_per_shard=5).search(vectors, 10)
    ) == to_multiset(
        [
            (1, 1, 3, 5),
            (1, 2, 2, 8),
            (2, 1, 3, 5),
            (2, 2, 1, 8),
            (3, 1, 1, 5),
            (3, 2, 2, 5),
        ]
    )
