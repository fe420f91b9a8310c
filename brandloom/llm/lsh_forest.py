"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH Forest").

Each tree assigns a set a label of `depth` min-hashes. Sorted by label, the sets form a trie: sets
with a common prefix are adjacent, and shorter prefixes match less similar sets. Searches never use
a prefix shorter than `least_depth`, so that part of the label is stored as a single hash, `stem`.
The remaining min-hashes are packed into the suffix, `twig`, one byte each, most significant first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandloom.llm.kernels.arrays import GOLDEN_GAMMA, mix64
from brandloom.llm.kernels.similarity import minhash_signatures

_MAX_LABEL_SUFFIX_BYTES = 7


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds pairs with similarity >= `threshold` at `target_recall`."""

    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.recall(self.threshold, 1) < self.target_recall
        ):
            raise ValueError(
                "these trees can't reach the target recall at this threshold"
            )
        if self.depth - self.least_depth > _MAX_LABEL_SUFFIX_BYTES:
            raise ValueError(
                f"the depth can be {self.least_depth + _MAX_LABEL_SUFFIX_BYTES} at most"
            )

    def recall(self, similarity: float | Column, depth: int) -> float | Column:
        """Return the probability that two sets share a prefix of length `depth` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def least_depth(self) -> int:
        """The longest prefix length that meets the target recall for pairs at the threshold."""
        depths = range(1, self.depth + 1)
        return max(
            d for d in depths if self.recall(self.threshold, d) >= self.target_recall
        )

    @property
    def depths(self) -> range:
        """The prefix lengths to search, longest first."""
        return range(self.depth, self.least_depth - 1, -1)

    def labels(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the label prefix hashes and suffixes of non-empty sets, indexed by set and tree.

        Prefix hashes are seeded with the tree index, so they differ between trees.
        """
        signatures = minhash_signatures(sets, self.trees * self.depth).astype(np.uint64)
        hashes_by_level = signatures.reshape(
            len(sets), self.trees, self.depth
        ).transpose(2, 0, 1)
        prefix_hashes = np.arange(self.trees, dtype=np.uint64)
        suffixes = np.zeros((len(sets), self.trees), np.uint64)
        for hashes in hashes_by_level[: self.least_depth]:
            prefix_hashes = mix64(prefix_hashes * GOLDEN_GAMMA + hashes)
        for hashes in hashes_by_level[self.least_depth :]:
            suffixes = suffixes << 8 | mix64(hashes) >> 56
        return prefix_hashes.astype(np.int64), suffixes.astype(np.int64)

    def longest_matches(self, leaves: DataFrame) -> DataFrame:
        """Return block pairs (`left` <= `right`) that share a prefix, with their maximum `depth`.

        `leaves` holds the `stem`, `twig` and `block` of each set in each tree. A block matches
        itself if two of its sets share a prefix. Nodes are aggregated by block before the join.
        """
        depth = F.explode(F.lit(list(self.depths))).alias("depth")
        prefix = F.expr(f"shiftright(twig, 8 * ({self.depth} - depth))")
        node_keys = ["stem", "depth", "prefix"]
        paths = leaves.select("*", depth).withColumn("prefix", prefix)
        nodes = paths.groupBy(*node_keys, "block").count()
        left = nodes.withColumnRenamed("block", "left")
        right = nodes.select(
            *node_keys, F.col("block").alias("right"), F.col("count").alias("sets")
        )
        matches = left.hint("merge").join(right, node_keys)
        matches = matches.filter(
            "`left` < `right` OR `left` = `right` AND count + sets > 2"
        )
        return matches.groupBy("left", "right").agg(F.max("depth").alias("depth"))

    def estimated_recall(self, similarities: DataFrame, depth: int) -> float:
        """Estimate the recall at prefix length `depth` from the pairs found so far.

        Each observed `similarity` is weighted by 1 / recall. One extra pair at the threshold is
        always assumed, so that a small sample doesn't stop the search early.
        """
        weighted_count = F.coalesce(
            F.sum(1 / self.recall(F.col("similarity"), depth)), F.lit(0)
        )
        n_found, estimated_total = similarities.select(
            F.count("*"), weighted_count
        ).first()
        return (n_found + 1) / (
            estimated_total + 1 / self.recall(self.threshold, depth)
        )
