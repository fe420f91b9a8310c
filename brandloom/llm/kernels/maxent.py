"""A maximum-entropy language model with hashed features and a hierarchical softmax.

A word's probability is the product of the conditional probabilities along its path in the class
tree. Each factor is a softmax over WIDTH children. Its logits are the children's unigram log
probabilities plus one row of weights per context feature, looked up by hashing the feature
together with the class. With all weights at zero, this reduces to the unigram model.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from brandloom.llm.kernels.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges
from brandloom.llm.kernels.words import HashedWords, hash_words

WIDTH = 8
# Feature templates, as distances to preceding tokens: bigram, trigram and skip-gram.
TEMPLATES = ((1,), (1, 2), (2,))
# End-of-text token, also used to left-pad the context at the start of a text.
END_TOKEN = np.uint64(0)
BATCH_TOKENS = 2048

_CONTEXT_LENGTH = max(map(max, TEMPLATES))
_MAX_LOGIT = 30
_HASH_MULTIPLIER = np.uint32(GOLDEN_GAMMA >> 32)
# Acts as AdaGrad's initial accumulator value, which damps updates to rare features.
_DAMPING = 4


def tokenize(texts: Sequence[bytes]) -> HashedWords:
    """Hash the words of each text and append END_TOKEN."""
    hashes, lengths = hash_words(texts)
    return HashedWords(np.insert(hashes, np.cumsum(lengths), END_TOKEN), lengths + 1)


def _hash_contexts(tokens: HashedWords) -> np.ndarray:
    """Return one context hash per template and token. Contexts never cross text boundaries."""
    starts = lengths_to_offsets(tokens.lengths + _CONTEXT_LENGTH)
    positions = concat_ranges(starts[:-1] + _CONTEXT_LENGTH, tokens.lengths)
    padded = np.full(starts[-1], END_TOKEN)
    padded[positions] = tokens.hashes
    contexts = np.zeros((len(TEMPLATES), len(positions)), np.uint64)
    for context, distances in zip(contexts, TEMPLATES):
        for distance in distances:
            context *= GOLDEN_GAMMA
            context += padded[positions - distance]
    return (contexts * GOLDEN_GAMMA >> 32).astype(np.uint32)


class WordClasses(NamedTuple):
    """A Huffman tree of word classes, so that frequent words need few softmax factors.

    `shares` has one row per class with its children's conditional unigram probabilities. The path
    of word w is `choices[starts[w]:starts[w + 1]]`, each step encoded as class * WIDTH + child.
    """

    shares: np.ndarray
    choices: np.ndarray
    starts: np.ndarray

    @classmethod
    def from_masses(cls, masses: np.ndarray) -> WordClasses:
        vocab_size = len(masses)
        heap = sorted(zip(masses.tolist(), range(vocab_size)))
        class_masses = []
        parent_edges = np.full(2 * vocab_size + 1, -1)
        # The least frequent class takes the remainder, so that all others have WIDTH children.
        num_children = min(vocab_size, (vocab_size - 2) % (WIDTH - 1) + 2)
        while len(heap) > 1 or not class_masses:
            child_masses, children = zip(
                *(heapq.heappop(heap) for _ in range(num_children))
            )
            parent_edges[list(children)] = len(class_masses) * WIDTH + np.arange(
                num_children
            )
            heapq.heappush(heap, (sum(child_masses), vocab_size + len(class_masses)))
            class_masses.append(child_masses + (0,) * (WIDTH - num_children))
            num_children = WIDTH
        levels = [parent_edges[:vocab_size]]
        while (levels[-1] >= 0).any():
            levels.append(
                np.where(
                    levels[-1] >= 0, parent_edges[vocab_size + levels[-1] // WIDTH], -1
                )
            )
        paths = np.column_stack(levels)
        class_masses = np.array(class_masses)
        return cls(
            shares=(class_masses / class_masses.sum(axis=1, keepdims=True)).astype(
                np.float32
            ),
            choices=paths[paths >= 0].astype(np.uint32),
            starts=lengths_to_offsets((paths >= 0).sum(axis=1)),
        )


class _SoftmaxFactors(NamedTuple):
    """The softmax factors for a batch of tokens. `chosen` indexes their flattened outputs."""

    per_token: np.ndarray
    rows: np.ndarray
    chosen: np.ndarray
    logits: np.ndarray
    masses: np.ndarray
    totals: np.ndarray


def _iter_softmax_factors(
    weights: np.ndarray, classes: WordClasses, tokens: HashedWords, word_ids: np.ndarray
) -> Iterator[_SoftmaxFactors]:
    """Run the forward pass lazily, so that each batch uses the latest weights."""
    contexts = _hash_contexts(tokens)
    shift = np.uint32(32 - (weights.shape[1] - 1).bit_length())
    ones = np.ones(WIDTH, np.float32)
    for start in range(0, len(word_ids), BATCH_TOKENS):
        batch = slice(start, start + BATCH_TOKENS)
        path_starts = classes.starts[word_ids[batch]]
        path_lengths = classes.starts[word_ids[batch] + 1] - path_starts
        edges = classes.choices[concat_ranges(path_starts, path_lengths)]
        class_idx = edges // WIDTH
        child_idx = edges % WIDTH
        features = np.repeat(contexts[:, batch], path_lengths, axis=1)
        features ^= class_idx * _HASH_MULTIPLIER
        features *= _HASH_MULTIPLIER
        rows = (features >> shift).astype(np.intp)
        logits = weights[0].take(rows[0], axis=0)
        for table, table_rows in zip(weights[1:], rows[1:]):
            logits += table.take(table_rows, axis=0)
        masses = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits))
        masses *= classes.shares.take(class_idx, axis=0)
        target_idx = np.arange(len(class_idx)) * WIDTH + child_idx
        yield _SoftmaxFactors(
            path_lengths, rows, target_idx, logits, masses, masses @ ones
        )


def compute_context_log_ratios(
    weights: np.ndarray, classes: WordClasses, tokens: HashedWords, word_ids: np.ndarray
) -> np.ndarray:
    """Return log10(probability in context / unigram probability) for each token.

    `weights` is indexed by template, hash and child. `word_ids` holds each token's vocabulary
    index in `classes`.
    """
    log_ratios = []
    for factors in _iter_softmax_factors(weights, classes, tokens, word_ids):
        per_factor = factors.logits.ravel()[factors.chosen] - np.log(
            factors.totals, dtype=np.float64
        )
        log_ratios.append(
            np.add.reduceat(per_factor, lengths_to_offsets(factors.per_token)[:-1])
        )
    return np.concatenate(log_ratios) / np.log(10)


def update_weights(
    weights: np.ndarray,
    accumulators: np.ndarray,
    classes: WordClasses,
    tokens: HashedWords,
    word_ids: np.ndarray,
    learning_rate: float,
) -> None:
    """Update `weights` with mini-batch AdaGrad. `accumulators` sums each row's squared gradients."""
    for factors in _iter_softmax_factors(weights, classes, tokens, word_ids):
        gradients = factors.masses * (1 / factors.totals)[:, None]
        gradients.ravel()[factors.chosen] -= 1
        squared_norms = np.einsum("ij,ij->i", gradients, gradients)
        # View pairs of weights as complex numbers to halve the cost of the scatter-adds.
        gradient_pairs = np.ascontiguousarray(gradients.view(np.complex64).T).view(
            np.float32
        )
        for table, accumulator, rows in zip(weights, accumulators, factors.rows):
            np.add.at(accumulator, rows, squared_norms)
            rates = -learning_rate / np.sqrt(accumulator.take(rows) + _DAMPING)
            updates = (gradient_pairs * np.column_stack([rates, rates]).ravel()).view(
                np.complex64
            )
            for column, update in zip(table.view(np.complex64).T, updates):
                np.add.at(column, rows, update)
