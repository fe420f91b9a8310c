"""Tests for the Jaccard similarity join, LSH forest and connected components."""

import random

import pytest

from brandloom.llm.components import find_component_roots
from brandloom.llm.jaccard_join import cluster_near_duplicates
from brandloom.llm.lsh_forest import LSHForest
from tests.helpers import to_multiset, create_df
from tests.llm import brute_force
from tests.llm.corpora import index_by_id, replace_words, odd_texts, generate_text


@pytest.mark.parametrize("limit", ["-1", "10m"], ids=["shuffled", "broadcast"])
def test_clusters_and_edge_counts_match_brute_force(
    spark, odd_docs, session_settings, limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    rng = random.Random(3)
    base = generate_text(150, "crowd")
    # Enough similar documents to fill several blocks, with many pairs on either side of the threshold.
    extra_texts = {
        100 + n: replace_words(base, rng.sample(range(150), n % 4), n)
        for n in range(120)
    }
    # A transitive chain whose endpoints don't overlap, and a pair with a similarity of exactly 0.8.
    extra_texts |= {
        300 + n: " ".join(generate_text(300, "chain").split()[8 * n :][:100])
        for n in range(15)
    }
    extra_texts |= {400: generate_text(14, "edge"), 401: generate_text(12, "edge")}
    docs = odd_docs.unionByName(
        create_df(spark, "doc_id long, text string", extra_texts.items()), True
    )
    rows = index_by_id(cluster_near_duplicates(docs, block_shingles=2500))
    expected = brute_force.near_duplicate_classes(odd_texts() | extra_texts)
    assert {
        doc_id: (row.class_id, row.n_links) for doc_id, row in rows.items()
    } == expected
    assert [expected[doc_id] for doc_id in (0, 3, 314, 401)] == [
        (0, 0),
        (2, 1),
        (300, 1),
        (400, 1),
    ]


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(5).sample(range(100, 116), 16)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20)),
        (70, 70),
        (3, 50),
    ]
    roots = find_component_roots(create_df(spark, "node long, other long", edges))
    assert to_multiset(roots) == to_multiset(
        pair
        for pair in brute_force.connected_components(edges).items()
        if len({*pair}) > 1
    )


def test_blocks_match_on_longest_common_prefix(spark):
    leaves = [(1, 0x0A0B0C, 1), (1, 0x0A0B0D, 2), (1, 0x0F0B0C, 3)]
    leaves += [(2, 0x010203, 3), (2, 0x01FFFF, 3)]
    matches = LSHForest().longest_matches(
        create_df(spark, "stem long, twig long, block long", leaves)
    )
    assert to_multiset(matches) == to_multiset(
        [(1, 2, 7), (1, 3, 5), (2, 3, 5), (3, 3, 6)]
    )


def test_higher_similarity_meets_target_recall_with_longer_prefix(spark):
    forest = LSHForest()
    high_similarity, at_threshold = (
        create_df(spark, "similarity double", [(value,)] * 1000)
        for value in (0.97, 0.8)
    )
    assert forest.estimated_recall(high_similarity, 8) > forest.target_recall
    assert (
        forest.estimated_recall(at_threshold, 6)
        < forest.target_recall
        < forest.estimated_recall(at_threshold, 5)
    )
    with pytest.raises(ValueError):
        LSHForest(threshold=0.1)
