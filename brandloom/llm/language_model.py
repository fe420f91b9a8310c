"""Train a language model on a corpus and use it to score documents.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are
identified by 64-bit hashes. The model (see `kernels.maxent`) starts as an add-one smoothed unigram
model over exact counts, and learns adjustments from n-gram and skip-gram features.

Tokens with a relative frequency of at least `min_share` each get their own output, which limits
the vocabulary to 1 / `min_share` tokens. Rare and unknown tokens share a single output, whose
probability is divided among them by count. Those counts stay in a table and are joined, never
broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.llm.corpus import (
    Columns,
    prepare_document_texts,
    map_slices,
    iter_text_slices,
)
from brandloom.llm.kernels import maxent
from brandloom.llm.kernels.arrays import row_sums, runs, to_list_array
from brandloom.llm.kernels.maxent import WordClasses
from brandloom.llm.kernels.words import HashedWords
from brandloom.llm.model_files import load_arrays, save_arrays
from brandloom.llm.vector_sums import sum_over_partitions
from brandloom.operators.joins import look_up
from brandloom.sources.scratch import materialize

# Larger slices leave fewer partial counts for Spark to aggregate.
_COUNT_SLICE_BYTES = 32 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The model has 2 ** `hash_bits` weight rows per feature template.

    Documents are hash-partitioned across `rounds`, so training sees each token exactly once. Each
    round is split into at least `min_shards` shards of up to roughly `tokens_per_shard` tokens.
    Each shard runs gradient updates from the current weights, and the deltas are averaged.
    """

    hash_bits: int = 17
    min_share: float = 2.0**-22
    learning_rate: float = 0.25
    rounds: int = 3
    min_shards: int = 4
    tokens_per_shard: int = 1 << 23


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        hashes = [
            maxent.tokenize(chunk["text"].to_pylist()).hashes
            for chunk in iter_text_slices([batch])
        ]
        tokens = np.concatenate(hashes).view(np.int64)
        tokens.sort()
        starts, counts = runs(tokens)
        return {"token": tokens[starts], "seen": counts}

    partial_counts = map_slices(
        texts, count_batch, "token long, seen long", _COUNT_SLICE_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("seen").alias("seen"))


def _lookup_word_ids(vocabulary: pd.Index, tokens: HashedWords) -> np.ndarray:
    """Map tokens to 1-based word ids, with 0 for out-of-vocabulary tokens."""
    return vocabulary.get_indexer(tokens.hashes.view(np.int64)) + 1


def _train_round(
    texts: DataFrame,
    num_shards: int,
    model: tuple,
    state: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train on each shard of `texts` independently and return the mean update to `state`.

    Each row of `state` holds a row of weights followed by its sum of squared gradients.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast((*model, state))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vocabulary, classes, initial_state = broadcast_model.value
        weights = initial_state[..., :-1].copy()
        squared_grads = initial_state[..., -1].copy()
        for batch in iter_text_slices(batches):
            tokens = maxent.tokenize(batch["text"].to_pylist())
            word_ids = _lookup_word_ids(vocabulary, tokens)
            maxent.update_weights(
                weights,
                squared_grads,
                WordClasses(*classes),
                tokens,
                word_ids,
                learning_rate,
            )
        return np.dstack([weights, squared_grads]) - initial_state

    shuffle_key = F.xxhash64("doc_id", F.lit("shard"))
    partitioned = texts.repartitionById(
        num_shards, F.pmod(shuffle_key, F.lit(num_shards)).cast("int")
    )
    shuffled = partitioned.sortWithinPartitions(shuffle_key, "doc_id").select("text")
    total_delta = sum_over_partitions(
        shuffled, train_shard, state.shape, np.float32, num_shards
    )
    broadcast_model.destroy()
    return total_delta / num_shards


@dataclass(frozen=True)
class LanguageModel:
    """A trained maximum-entropy language model.

    `masses` holds count + 1 for each word id. Id 0 covers `rare_counts` and unknown tokens.
    """

    common: pd.Index
    masses: np.ndarray
    rare_counts: DataFrame
    classes: WordClasses
    weights: np.ndarray
    train_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> LanguageModel:
        """Train on all tokens of all documents, including duplicates.

        The result is independent of partitioning and cluster size. With an empty corpus, every
        token is unknown and has probability 1.
        """
        texts = prepare_document_texts(docs)
        counts = materialize(_count_tokens(texts))
        num_tokens, num_distinct = counts.selectExpr(
            "coalesce(sum(seen), 0)", "count(*)"
        ).first()
        is_common = F.col("seen") >= math.ceil(num_tokens * settings.min_share)
        common_counts = counts.where(is_common).toArrow().sort_by("token")
        vocabulary = pd.Index(common_counts["token"].to_numpy())
        masses = common_counts["seen"].to_numpy() + 1
        masses = np.append(num_tokens + num_distinct + 1 - masses.sum(), masses)
        classes = WordClasses.from_masses(masses)

        shape = len(maxent.TEMPLATES), 1 << settings.hash_bits, maxent.WIDTH + 1
        state = np.zeros(shape, np.float32)
        required_shards = math.ceil(
            num_tokens / settings.rounds / settings.tokens_per_shard
        )
        num_shards = max(settings.min_shards, required_shards)
        model = (vocabulary, tuple(classes))
        for round_idx in range(settings.rounds):
            round_texts = texts.where(
                F.pmod(F.xxhash64("doc_id"), F.lit(settings.rounds)) == round_idx
            )
            state += _train_round(
                round_texts, num_shards, model, state, settings.learning_rate
            )
        weights = state[..., :-1].copy()
        return cls(
            vocabulary, masses, counts.where(~is_common), classes, weights, num_tokens
        )

    def save(self, path: str) -> None:
        """Save the model to the directory at `path`. Fails if it already contains a model."""
        self.rare_counts.write.parquet(f"{path}/rare_counts")
        save_arrays(
            self.rare_counts.sparkSession,
            f"{path}/arrays",
            common=self.common,
            masses=self.masses,
            weights=self.weights,
            train_tokens=self.train_tokens,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written to `path` by `save`."""
        arrays = load_arrays(spark, f"{path}/arrays")
        return cls(
            common=pd.Index(arrays["common"]),
            masses=arrays["masses"],
            rare_counts=spark.read.parquet(f"{path}/rare_counts"),
            classes=WordClasses.from_masses(arrays["masses"]),
            weights=arrays["weights"],
            train_tokens=int(arrays["train_tokens"]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known (seen in training), base_score and score per document.

        Both scores are log10 probabilities of the whole text: base_score under the add-one unigram
        model and score under the full model. A null or empty text is scored as just the end token.
        """
        scored = materialize(self._score_words(prepare_document_texts(docs)))
        rare_tokens = scored.select("doc_id", F.explode("rare").alias("token"))
        rare_stats = look_up(rare_tokens, self.rare_counts, "token").groupBy("doc_id")
        rare_stats = rare_stats.agg(
            F.count("*").alias("known"), F.expr("sum(log10(seen + 1)) AS share")
        )
        return scored.join(rare_stats, "doc_id", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + coalesce(known, 0) AS n_known",
            "base + coalesce(share, 0) AS base_score",
            "base + coalesce(share, 0) + gain AS score",
        )

    def _score_words(self, texts: DataFrame) -> DataFrame:
        """Score texts, treating out-of-vocabulary tokens as unknown and listing them in `rare`."""
        unigram_log_probs = np.log10(np.append(1, self.masses[1:]) / self.masses.sum())
        model = self.common, tuple(self.classes), self.weights, unigram_log_probs
        broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            vocabulary, classes, weights, log_probs = broadcast_model.value
            tokens = maxent.tokenize(batch["text"].to_pylist())
            word_ids = _lookup_word_ids(vocabulary, tokens)
            log_ratios = maxent.compute_context_log_ratios(
                weights, WordClasses(*classes), tokens, word_ids
            )
            num_rare = row_sums(word_ids == 0, tokens.lengths).astype(np.int64)
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.lengths,
                "n_common": tokens.lengths - num_rare,
                "base": row_sums(log_probs[word_ids], tokens.lengths),
                "gain": row_sums(log_ratios, tokens.lengths),
                "rare": to_list_array(
                    tokens.hashes[word_ids == 0].view(np.int64), num_rare
                ),
            }

        counts_schema = "doc_id long, n_tokens long, n_common long"
        return map_slices(
            texts,
            score_batch,
            f"{counts_schema}, base double, gain double, rare array<long>",
        )
