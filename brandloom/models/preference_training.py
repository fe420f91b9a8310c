"""Train the preference model with iterative parameter mixing (McDonald et al., 2010).

In each epoch, every shard runs mini-batch AdaGrad on the logistic loss, starting from the
global parameters, and the results are averaged. Each epoch is a single Spark job and does not
shuffle the examples.

Spark's FMClassifier makes only one update per pass, has no warm start, and doesn't expose the
parameters between passes. Daily retraining has to avoid all three limitations.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.functions.sparse_text import strip_label
from brandloom.models.arrays import matrix_to_list_array
from brandloom.models.preference import PreferenceModel, parse_entries, forward_pass
from brandloom.models.shards import Block, Shards
from brandloom.operators.examples import DEFAULT_SEED

_MIN_SHARDS = 8

# Appends extra features, derived from other columns, to each example's `line`.
FeatureTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. The same examples and settings give the same model on any cluster or session.

    `examples_per_shard` bounds per-task memory. Larger datasets are averaged over more shards.
    """

    epochs: int = 10
    learning_rate: float = 0.2
    l2_weight: float = 0.002
    factors: int = 8
    batch_size: int = 512
    examples_per_shard: int = 1_000_000
    seed: int = DEFAULT_SEED


def _to_block(batch: pa.RecordBatch) -> Block:
    offsets, indices, values = parse_entries(batch["entries"])
    return (
        batch["label"].to_numpy().astype(np.int8),
        offsets,
        indices,
        values.astype(np.float32),
    )


def _to_blocks(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[Block]:
    """Yield blocks aligned to `batch_size`, so mini-batches don't depend on Arrow batch boundaries."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        aligned_size = len(combined) - len(combined) % batch_size
        if aligned_size:
            yield _to_block(combined[:aligned_size])
        remainder = [combined[aligned_size:]] if aligned_size < len(combined) else []
    yield from map(_to_block, remainder)


def _iter_mini_batches(blocks: list[Block], batch_size: int) -> Iterator[Block]:
    for labels, offsets, indices, values in blocks:
        for start in range(0, len(labels), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            entries = slice(batch_offsets[0], batch_offsets[-1])
            yield labels[start : start + batch_size], batch_offsets - batch_offsets[
                0
            ], indices[entries], values[entries]


def loss_gradient(parameters: np.ndarray, batch: Block, l2_weight: float) -> np.ndarray:
    """Compute the gradient of a batch's summed loss, with L2 on each example's active features."""
    labels, offsets, indices, values = batch
    indices = indices.astype(np.intp)
    lengths = np.diff(offsets)
    scores, factor_sums = forward_pass(parameters, offsets, indices, values)
    # Compute the sigmoid via tanh to avoid overflow.
    errors = 0.5 + 0.5 * np.tanh(0.5 * (scores + parameters[0, -1])) - labels
    # The score's derivative is x for a linear weight and x * (factor_sums - v * x) for a factor.
    entry_grads = (
        np.repeat(np.vstack([errors, errors * factor_sums]), lengths, axis=1) * values
    )
    sum_by_feature = partial(np.bincount, indices, minlength=parameters.shape[1])
    gradient = np.stack([sum_by_feature(grad) for grad in entry_grads])
    gradient[1:] -= parameters[1:] * sum_by_feature(entry_grads[0] * values)
    gradient[0, -1] = errors.sum()
    return gradient + l2_weight * sum_by_feature() * parameters


def _train_local_epoch(
    blocks: list[Block],
    states: np.ndarray,
    l2_weights: Sequence[float],
    settings: TrainingSettings,
) -> np.ndarray:
    """Run one AdaGrad epoch on a shard for each L2 weight.

    Returns each run's parameters and accumulated squared gradients, flattened and scaled by the
    shard size, followed by that size. Summing over shards gives the terms of the weighted mean.
    """
    states = states.copy()
    for batch in _iter_mini_batches(blocks, settings.batch_size):
        for (parameters, squared_grad_sum), l2_weight in zip(states, l2_weights):
            gradient = loss_gradient(parameters, batch, l2_weight)
            squared_grad_sum += gradient**2
            parameters -= settings.learning_rate * gradient / np.sqrt(squared_grad_sum)
    return sum(len(labels) for labels, *_ in blocks) * np.append(states, 1.0)


def train_l2_grid(
    examples: DataFrame,
    initial_model: PreferenceModel,
    settings: TrainingSettings,
    l2_weights: Sequence[float],
    feature_transform: FeatureTransform | None = None,
    train_lines: int | None = None,
) -> list[list[PreferenceModel]]:
    """Train all L2 weights in shared passes and return each one's model after every epoch.

    Reads only the train split of `examples` (label, split, line, lot). `feature_transform` runs
    after the shuffle, because numeric columns are much smaller than their text encoding.
    The training rows are counted first unless `train_lines` provides the count.
    """

    def prepare_features(df: DataFrame) -> DataFrame:
        transformed = df if feature_transform is None else feature_transform(df)
        return transformed.select("lot", "label", strip_label("line").alias("entries"))

    train = examples.filter("split = 'train' AND line IS NOT NULL")
    num_examples = train.count() if train_lines is None else train_lines
    if num_examples == 0:
        return [[initial_model] * settings.epochs for _ in l2_weights]
    to_blocks = partial(_to_blocks, batch_size=settings.batch_size)
    num_shards = max(math.ceil(num_examples / settings.examples_per_shard), _MIN_SHARDS)
    states = np.array(
        [(initial_model.parameters, np.ones_like(initial_model.parameters))]
        * len(l2_weights)
    )
    runs = [[] for _ in l2_weights]
    with Shards(train, "lot", num_shards, to_blocks, prepare_features) as shards:
        for _ in range(settings.epochs):
            train_shard = partial(
                _train_local_epoch,
                states=states,
                l2_weights=l2_weights,
                settings=settings,
            )
            weighted_sum = shards.total(train_shard)
            states = weighted_sum[:-1].reshape(states.shape) / weighted_sum[-1]
            for run, (parameters, _) in zip(runs, states):
                run.append(PreferenceModel(initial_model.categories, parameters))
    return runs


def train_epochs(
    examples: DataFrame,
    initial_model: PreferenceModel,
    settings: TrainingSettings,
    feature_transform: FeatureTransform | None = None,
    train_lines: int | None = None,
) -> list[PreferenceModel]:
    """Train with the configured L2 weight and return the model after each epoch."""
    l2_weights = [settings.l2_weight]
    return train_l2_grid(
        examples, initial_model, settings, l2_weights, feature_transform, train_lines
    )[0]


def score_examples(examples: DataFrame, models: Sequence[PreferenceModel]) -> DataFrame:
    """Return split, label, `model` (index in `models`) and raw `score` per example and model."""
    model_parameters = [model.parameters for model in models]

    @F.arrow_udf("array<double>")
    def compute_raw_scores(texts: pa.Array) -> pa.Array:
        entries = parse_entries(texts)
        return matrix_to_list_array(
            np.column_stack(
                [p[0, -1] + forward_pass(p, *entries)[0] for p in model_parameters]
            )
        )

    scores = F.posexplode_outer(compute_raw_scores(strip_label("line"))).alias(
        "model", "score"
    )
    return examples.filter("line IS NOT NULL").select("split", "label", scores)
