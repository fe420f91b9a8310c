"""Select documents similar to a target distribution by importance resampling (Xie et al., "Data
Selection for Language Models via Importance Resampling").

Target and raw text are each modeled as a distribution over hashed unigrams and bigrams. A
document's importance weight is the ratio of its probabilities under the two models. Taking the
top documents by log weight plus Gumbel noise yields a sample without replacement.

A few undesirable words can disqualify an otherwise good text, but the n-gram model is too coarse
to detect them. The target model therefore also uses negative examples to penalize individual
words that are rare in the target. Duplicates are counted once in each model, so that a text isn't
rejected for being common.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.llm.corpus import (
    Columns,
    prepare_document_texts,
    map_slices,
    iter_text_slices,
)
from brandloom.llm.kernels.arrays import lengths_to_row_indices, sorted_distinct
from brandloom.llm.kernels.words import (
    ISOLATE_PUNCTUATION,
    HashedWords,
    hash_ngrams,
    hash_words,
    hash_shingles,
)
from brandloom.llm.model_files import load_arrays, save_arrays
from brandloom.llm.vector_sums import sum_over_partitions
from brandloom.operators.ordering import number_rows
from brandloom.sources.scratch import materialize, staged

MAX_EXAMPLES = 500_000
MIN_LOG_WEIGHT = -7.0

_RAW, _TARGET, _AVOIDED = range(3)
# Additive smoothing for each n-gram's observed and expected target counts, so that in a small
# corpus a few texts can't make their own n-grams look out of distribution.
_PSEUDO_COUNT = 32
# A word is penalized if it is this many times more frequent in the negative examples than in the
# target, and its log-likelihood ratio statistic is significant.
_MIN_ENRICHMENT = 12
_MIN_STATISTIC = 20
# Texts with the same minimum hash over shingles of this many words are treated as duplicates.
_DEDUP_SHINGLE_WORDS = 16
# Duplicate groups below this fraction of the corpus can't skew the raw model and are counted in full.
_MIN_GROUP_SHARE = 1e-5


@dataclass(frozen=True)
class FeatureSettings:
    """Hash table sizes and the n-gram count used for length normalization.

    Scores of longer documents are scaled down to `nominal_length` n-grams, so that weights
    reflect content rather than length.
    """

    ngram_bits: int = 14
    word_bits: int = 20
    nominal_length: int = 64

    def ngrams(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every unigram and bigram.

        All bigrams of two identical words share one bucket.
        """
        text_idx = lengths_to_row_indices(words.lengths)
        is_repeat = words.hashes[1:] == words.hashes[:-1]
        same_text = text_idx[1:] == text_idx[:-1]
        bigrams = np.where(is_repeat, 0, hash_ngrams(words.hashes, 2))[same_text]
        buckets = np.concatenate([words.hashes, bigrams]) >> np.uint64(
            64 - self.ngram_bits
        )
        return np.concatenate([text_idx, text_idx[1:][same_text]]), buckets.view(
            np.int64
        )

    def vocabulary(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every distinct word in each text."""
        buckets = (words.hashes >> np.uint64(64 - self.word_bits)).view(np.int64)
        pairs = sorted_distinct(
            lengths_to_row_indices(words.lengths) << self.word_bits | buckets
        )
        return np.divmod(pairs, 1 << self.word_bits)


def _tokenize(rows: pa.RecordBatch) -> HashedWords:
    return hash_words(rows["text"].to_pylist(), ISOLATE_PUNCTUATION)


def _sample_ids(examples: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct ids deterministically by hash."""
    ids = examples.select(F.col("doc_id").cast("long")).dropna().distinct()
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(ids.count(), 1)))
    return ids.filter(sample_key < 2 * limit).orderBy(sample_key, "doc_id").limit(limit)


def _compute_dedup_keys(words: HashedWords, roles: np.ndarray) -> np.ndarray:
    max_hash = np.iinfo(np.uint64).max
    min_hashes = [
        hashes.min(initial=max_hash)
        for hashes in hash_shingles(words, _DEDUP_SHINGLE_WORDS)
    ]
    return np.array(min_hashes, np.uint64).view(np.int64) ^ roles


def _find_canonical_ids(texts: DataFrame, min_raw_copies: float) -> dict[int, int]:
    """Map each duplicate group's key to its smallest doc_id.

    Groups of raw text are included only if they have at least `min_raw_copies` documents.
    """

    def compute_keys(rows: pa.RecordBatch) -> Columns:
        keys = _compute_dedup_keys(_tokenize(rows), rows["role"].to_numpy())
        return {"doc_id": rows["doc_id"], "role": rows["role"], "key": keys}

    groups = map_slices(texts, compute_keys, "doc_id long, role int, key long").groupBy(
        "key", "role"
    )
    groups = groups.agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    duplicates = groups.filter(
        f"copies > 1 AND (role != {_RAW} OR copies >= {min_raw_copies})"
    ).toArrow()
    return dict(zip(duplicates["key"].to_pylist(), duplicates["first"].to_pylist()))


def _count_features(
    texts: DataFrame,
    canonical_ids: dict[int, int],
    features: FeatureSettings,
    num_partitions: int,
) -> Sequence[np.ndarray]:
    """Return n-gram counts and word document frequencies for each `role`."""
    sizes = 1 << features.ngram_bits, 1 << features.word_bits
    shape = (3, sum(sizes))
    canonical_bc = texts.sparkSession.sparkContext.broadcast(canonical_ids)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64).ravel()
        for rows in iter_text_slices(batches):
            words = _tokenize(rows)
            roles = rows["role"].to_numpy()
            keyed_ids = zip(
                _compute_dedup_keys(words, roles).tolist(), rows["doc_id"].to_pylist()
            )
            include = np.array(
                [
                    canonical_bc.value.get(key, doc_id) == doc_id
                    for key, doc_id in keyed_ids
                ],
                np.int64,
            )
            text_idx, buckets = features.ngrams(words)
            np.add.at(counts, (roles * shape[1])[text_idx] + buckets, include[text_idx])
            text_idx, buckets = features.vocabulary(words)
            include[roles == _RAW] = 0
            np.add.at(
                counts,
                (roles * shape[1] + sizes[0])[text_idx] + buckets,
                include[text_idx],
            )
        return counts

    return np.hsplit(
        sum_over_partitions(texts, count_partition, shape, np.int64, num_partitions),
        sizes[:1],
    )


def _ngram_log_ratios(counts: np.ndarray) -> np.ndarray:
    target, raw = counts[_TARGET], counts.sum(axis=0)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))


def _word_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Return log(target rate / negative example rate) for penalized words, and 0 for the rest."""
    log_ratios = np.zeros(counts.shape[1], np.float32)
    seen = counts[_AVOIDED] > 0
    observed = counts[[_TARGET, _AVOIDED]][:, seen] + 0.5
    totals = counts[[_TARGET, _AVOIDED]].sum(axis=1, keepdims=True) + 1
    log_rates = np.log(observed / totals)
    pooled = np.log(observed.sum(axis=0) / totals.sum())
    statistic = 2 * (observed * (log_rates - pooled)).sum(axis=0)
    log_ratio = log_rates[0] - log_rates[1]
    log_ratios[seen] = log_ratio * (
        (log_ratio <= -np.log(_MIN_ENRICHMENT)) & (statistic >= _MIN_STATISTIC)
    )
    return log_ratios


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratios of the target model to the raw model, per hash bucket."""

    features: FeatureSettings
    ngram_log_ratios: np.ndarray
    word_log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        avoid: DataFrame | None = None,
        features: FeatureSettings = FeatureSettings(),
        max_examples: int = MAX_EXAMPLES,
    ) -> ImportanceModel:
        """Fit the raw model on all documents, and the target model on those listed in `target`.

        `target` and `avoid` list doc_ids, of which at most `max_examples` each are used. Null,
        duplicate and unknown ids are ignored, and `avoid` takes precedence for ids in both.
        Without target documents, all texts get the same weight.
        """
        texts = prepare_document_texts(docs)
        roles = _sample_ids(target, max_examples).withColumn("role", F.lit(_TARGET))
        if avoid is not None:
            roles = roles.union(
                _sample_ids(avoid, max_examples).withColumn("role", F.lit(_AVOIDED))
            )
        with staged(
            roles.groupBy("doc_id").agg(F.max("role").alias("role"))
        ) as role_lookup:
            labeled = texts.join(F.broadcast(role_lookup), "doc_id", "left").fillna(
                _RAW, "role"
            )
            canonical_ids = _find_canonical_ids(
                labeled, docs.count() * _MIN_GROUP_SHARE
            )
            ngram_counts, word_counts = _count_features(
                labeled, canonical_ids, features, texts.rdd.getNumPartitions()
            )
        return cls(
            features, _ngram_log_ratios(ngram_counts), _word_log_ratios(word_counts)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, for scoring unlabeled documents later."""
        ratios = {"ngrams": self.ngram_log_ratios, "words": self.word_log_ratios}
        save_arrays(spark, path, features=astuple(self.features), **ratios)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportanceModel:
        """Load a model written by `save`."""
        arrays = load_arrays(spark, path)
        return cls(
            FeatureSettings(*arrays["features"].tolist()),
            arrays["ngrams"],
            arrays["words"],
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Score each document, returning doc_id and log_weight (at most 0).

        The ratio is capped at 1, since good texts needn't be ranked against each other. Null texts
        and texts without words have zero target probability, so their log weight is -infinity.
        """
        features = self.features
        ratios = self.ngram_log_ratios, self.word_log_ratios
        ratios_bc = docs.sparkSession.sparkContext.broadcast(ratios)

        def score_batch(rows: pa.RecordBatch) -> Columns:
            ngram_log_ratios, word_log_ratios = ratios_bc.value
            words = _tokenize(rows)
            text_idx, buckets = features.ngrams(words)
            length_norm = np.maximum(
                (2 * words.lengths - 1) / features.nominal_length, 1
            )
            ngram_score = (
                np.bincount(text_idx, ngram_log_ratios[buckets], len(rows))
                / length_norm
            )
            text_idx, buckets = features.vocabulary(words)
            word_penalty = np.bincount(text_idx, word_log_ratios[buckets], len(rows))
            log_weight = np.where(
                words.lengths > 0, np.minimum(ngram_score + word_penalty, 0), -np.inf
            )
            return {"doc_id": rows["doc_id"], "log_weight": log_weight}

        weights = map_slices(
            prepare_document_texts(docs), score_batch, "doc_id long, log_weight double"
        )
        return materialize(weights)


def resample(
    weights: DataFrame,
    k: int | None = None,
    min_log_weight: float = MIN_LOG_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Draw a weighted sample of `k` documents without replacement, using Gumbel top-k.

    Omit `k` to filter instead of sampling a fixed size: it defaults to the number of documents
    with at least `min_log_weight`. The noise is a hash of doc_id and `seed`, so task retries are
    deterministic. Ties are broken by ascending doc_id, and null weights sort last.

    Returns doc_id, log_weight, rank (the 1-based sampling order) and keep.
    """
    if k is None:
        k = weights.filter(F.col("log_weight") >= min_log_weight).count()
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    sort_key = (F.col("log_weight") - F.log(-F.log(uniform))).alias("key")
    keyed = weights.select("doc_id", "log_weight", sort_key)
    ranked = number_rows(keyed, [F.desc("key"), "doc_id"], "at")
    return ranked.selectExpr(
        "doc_id", "log_weight", "at + 1 AS rank", f"at < {int(k)} AS keep"
    )


def select_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit an importance model from `labels` (doc_id, quality, toxic) and `resample` the documents.

    Non-toxic documents with quality 1 form the target; toxic documents are negative examples.
    A null quality is excluded from the target, and a null toxic is treated as 0.
    """
    is_toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    target = labels.filter("quality = 1").filter(~is_toxic)
    return resample(
        ImportanceModel.fit(docs, target, labels.filter(is_toxic)).weigh(docs)
    )
