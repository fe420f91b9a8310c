"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further cost.
2. Index the distinct sets in an LSH forest. Sets that share no prefix need no comparison.
3. Group the remaining sets into blocks of bounded size by their most populated trie node.
4. Starting from full labels, shorten the matched prefix iteratively. Each iteration compares the
   new candidate block pairs exactly, and uses the links found to check the estimated recall.

Each document pair belongs to one block pair, so a link is counted once even if several trees
produce it. Links are never materialized as rows: a task returns link counts and a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.components import find_component_roots
from brandloom.llm.corpus import Columns, join_texts, prepare_document_texts, map_slices
from brandloom.llm.kernels.arrays import runs, to_list_array
from brandloom.llm.kernels.similarity import jaccard, min_component_ids
from brandloom.llm.kernels.words import shingle_sets
from brandloom.llm.lsh_forest import LSHForest
from brandloom.operators.joins import look_up_with_counts
from brandloom.sources.scratch import materialize, staging

SHINGLE_WORDS = 5
# Approximate limit on shingles per block. Its square root limits the documents per block.
BLOCK_SHINGLES = 1 << 19

StageFn = Callable[[DataFrame], DataFrame]
_LINK_SCHEMA = "doc_id long, links long, similarity double, connected long"


def _compute_signatures(
    texts: DataFrame, forest: LSHForest, shingle_words: int
) -> DataFrame:
    """Compute the digest, size and LSH labels of each non-empty shingle set."""

    def compute_batch(rows: pa.RecordBatch) -> Columns:
        all_sets = shingle_sets(rows["text"].to_pylist(), shingle_words)
        sets = [shingles for shingles in all_sets if len(shingles)]
        prefixes, suffixes = forest.labels(sets)
        labels = pa.StructArray.from_arrays(
            [prefixes.ravel(), suffixes.ravel()], ["stem", "twig"]
        )
        return {
            "doc_id": rows["doc_id"].filter(
                [len(shingles) > 0 for shingles in all_sets]
            ),
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "size": [len(shingles) for shingles in sets],
            "labels": to_list_array(labels, [forest.trees] * len(sets)),
        }

    schema = "doc_id long, digest binary, size long, labels array<struct<stem: long, twig: long>>"
    return map_slices(texts, compute_batch, schema)


def _find_colliding_leaves(signatures: DataFrame, stage: StageFn) -> DataFrame:
    """Return doc_id, stem, twig and the per-stem `count` for leaves that share a prefix (`stem`)."""
    leaves = signatures.select("doc_id", F.inline("labels"))
    prefix_counts = stage(leaves.groupBy("stem").count().filter("count > 1"))
    return stage(look_up_with_counts(leaves, prefix_counts, "stem", "doc_id"))


def _assign_blocks(
    leaves: DataFrame, sets: DataFrame, block_shingles: int, stage: StageFn
) -> DataFrame:
    """Assign documents to blocks, returning doc_id, copies and block.

    The blocking key (`home`) is the most populated trie node, which near-duplicates usually share.
    """
    blocking_keys = leaves.groupBy("doc_id").agg(
        F.expr("max(struct(count, stem)).stem AS home")
    )
    members = stage(
        blocking_keys.join(
            sets.selectExpr("doc_id", "size", "count AS copies"), "doc_id"
        )
    )
    weight = F.sum(F.greatest("size", F.lit(block_shingles**0.5)))
    size_aggs = F.count("*").alias("count"), F.ceil(weight / block_shingles).alias(
        "blocks"
    )
    with_counts = look_up_with_counts(
        members, stage(members.groupBy("home").agg(*size_aggs)), "home", "doc_id"
    )
    block_expr = "xxhash64(home, pmod(xxhash64(doc_id), blocks)) AS block"
    return stage(with_counts.selectExpr("doc_id", "copies", block_expr))


def _pack_blocks(rows: pa.RecordBatch) -> Columns:
    """Serialize each block to one compressed row, where near-duplicates add very little size."""
    starts, lengths = runs(rows["block"].to_numpy())
    members = rows.select(["doc_id", "copies", "text"])
    payloads = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, length in zip(starts, lengths):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, members.schema, options=options) as stream:
            stream.write_batch(members.slice(start, length))
        payloads.append(sink.getvalue().to_pybytes())
    return {"block": rows["block"].take(starts), "members": payloads}


class _Block(NamedTuple):
    doc_ids: np.ndarray
    copies: np.ndarray
    sets: list[np.ndarray]


def _unpack_blocks(payloads: list[bytes], shingle_words: int) -> tuple[_Block, int]:
    """Deserialize one or two blocks, returning their combined members and the first block's size."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    blocks = [
        pa.ipc.open_stream(payload, options=options).read_next_batch()
        for payload in payloads
    ]
    rows = pa.concat_batches(blocks)
    sets = shingle_sets(rows["text"].to_pylist(), shingle_words)
    return _Block(rows["doc_id"].to_numpy(), rows["copies"].to_numpy(), sets), len(
        blocks[0]
    )


def _compare_block_pair(
    payloads: list[bytes], shingle_words: int, threshold: float
) -> pa.RecordBatch:
    """Return the link count, minimum similarity and local component id of each linked document."""
    (doc_ids, copies, sets), split = _unpack_blocks(payloads, shingle_words)
    if split == len(sets):
        similarities = np.triu(jaccard(sets, None))
        offset = 0
    else:
        similarities = jaccard(sets[:split], sets[split:])
        offset = split
    left, right = np.nonzero(similarities >= threshold)
    link_similarities = similarities[left, right]
    right = right + offset
    link_counts = np.zeros(len(sets), np.int64)
    min_similarity = np.ones(len(sets))
    for src, dst in (left, right), (right, left):
        np.add.at(link_counts, src, copies[dst])
        np.minimum.at(min_similarity, src, link_similarities)
    component_ids = min_component_ids(doc_ids, left, right)
    columns = {
        "doc_id": doc_ids,
        "links": link_counts,
        "similarity": min_similarity,
        "connected": component_ids,
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _verify(
    pairs: DataFrame, blocks: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [
                _compare_block_pair(pair.as_py(), shingle_words, threshold)
                for pair in batch["members"]
            ]
            yield pa.concat_batches(results)

    with_left = pairs.join(blocks.toDF("left", "first"), "left")
    self_pairs = with_left.filter("`left` = `right`").selectExpr(
        "array(first) AS members"
    )
    cross_pairs = with_left.filter("`left` < `right`").join(
        blocks.toDF("right", "second"), "right"
    )
    return self_pairs.union(cross_pairs.selectExpr("array(first, second)")).mapInArrow(
        compare_partition, _LINK_SCHEMA
    )


def _find_links(
    matches: DataFrame,
    blocks: DataFrame,
    forest: LSHForest,
    shingle_words: int,
    stage: StageFn,
) -> DataFrame:
    links_per_depth = []
    for depth in forest.depths:
        pairs = matches.filter(F.col("depth") == depth)
        links_per_depth.append(
            stage(_verify(pairs, blocks, shingle_words, forest.threshold))
        )
        links = reduce(DataFrame.union, links_per_depth)
        min_similarities = links.groupBy("doc_id").agg(
            F.min("similarity").alias("similarity")
        )
        if forest.estimated_recall(min_similarities, depth) >= forest.target_recall:
            break
    return links


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least `forest.threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null texts and texts without words have no links.
    Every link is verified on the full shingle sets, and the threshold is inclusive.

    Returns one row per document: doc_id; class_id, the smallest doc_id in its connected component;
    and n_links, the number of other documents linked to it, including exact duplicates.
    """
    texts = prepare_document_texts(docs)
    with staging() as stage:
        signatures = stage(_compute_signatures(texts, forest, shingle_words))
        dedup_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
        labels = F.any_value("labels").alias("labels")
        distinct_sets = stage(
            signatures.groupBy("digest", "size").agg(*dedup_aggs, labels)
        )
        leaves = _find_colliding_leaves(distinct_sets, stage)
        members = _assign_blocks(leaves, distinct_sets, block_shingles, stage)
        matches = stage(
            forest.longest_matches(leaves.drop("count").join(members, "doc_id"))
        )
        partitioned = (
            join_texts(members, texts)
            .repartition("block")
            .sortWithinPartitions("block")
        )
        blocks = map_slices(
            partitioned, _pack_blocks, "block long, members binary", together="block"
        )
        links = _find_links(matches, stage(blocks), forest, shingle_words, stage)

        roots = find_component_roots(
            links.selectExpr("doc_id AS node", "connected AS other")
        )
        link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
        with_roots = link_counts.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        with_links = distinct_sets.join(with_roots, "doc_id", "left")
        clusters = with_links.filter("count > 1 OR links > 0").selectExpr(
            "digest",
            "count",
            "coalesce(root, doc_id) AS class_id",
            "count - 1 + coalesce(links, 0) AS n_links",
        )
        digests = signatures.select("doc_id", "digest")
        assignments = look_up_with_counts(digests, stage(clusters), "digest", "doc_id")
        assignments = materialize(assignments.select("doc_id", "class_id", "n_links"))
    all_docs = texts.select("doc_id").join(assignments, "doc_id", "left")
    return all_docs.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0L) AS n_links",
    )
