"""Unit tests for the preference model trainer, using synthetic data with a known interaction."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from brandloom.models.preference import PreferenceModel, parse_entries, forward_pass
from brandloom.models.preference_training import (
    TrainingSettings,
    loss_gradient,
    score_examples,
    train_epochs,
    train_l2_grid,
)
from brandloom.models.shards import FAN_IN, Shards
from tests.helpers import brute_force_auc, create_df

EXAMPLES_SCHEMA = "label int, split string, line string, lot long"
INITIAL_MODEL = PreferenceModel.untrained(range(4), factors=4, seed=1)
FAST_SETTINGS = TrainingSettings(epochs=2, batch_size=16)


def make_synthetic_examples(size: int) -> list[tuple]:
    """Generate examples labeled by customer-brand category match, which linear terms cannot fit."""
    rng, rows = random.Random(4), []
    for example_id in range(size):
        customer_category = rng.randrange(4)
        brand_category = rng.randrange(4)
        label = int(customer_category == brand_category)
        split = rng.choice(["train", "train", "validate", "test"])
        rows.append(
            (
                label,
                split,
                f"{label} {customer_category}:1.0 {4 + brand_category}:1.0",
                example_id,
            )
        )
    return [*rows, (1, "train", None, size)]


def test_gradient_matches_finite_differences_of_regularized_loss():
    feature_lines = ["0:0.3 1:0.7 2:1.0 5:1", "1:1.0 3:-0.4", "0:1.0"]
    labels = np.array([1, 0, 1])
    entries = parse_entries(pa.array(feature_lines))
    parameters = np.random.default_rng(5).normal(size=(3, 7))

    def compute_loss(params: np.ndarray) -> float:
        scores = params[0, -1] + forward_pass(params, *entries)[0]
        penalty = 0.1 / 2 * (params[:, entries[1]] ** 2).sum()
        return (np.logaddexp(0, scores) - labels * scores).sum() + penalty

    steps = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = loss_gradient(parameters, (labels, *entries), l2_weight=0.1)
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_synthetic_feature_interaction(spark):
    examples_df = create_df(spark, EXAMPLES_SCHEMA, make_synthetic_examples(1600))
    model = train_epochs(examples_df, INITIAL_MODEL, TrainingSettings())[-1]
    test_df = score_examples(examples_df, [model]).filter("split = 'test'")
    assert brute_force_auc(test_df.select("score", "label").collect()) > 0.99


def test_training_is_independent_of_holdout_rows_row_order_and_other_grid_values(spark):
    rows = make_synthetic_examples(400)
    baseline_models = train_epochs(
        create_df(spark, EXAMPLES_SCHEMA, rows), INITIAL_MODEL, FAST_SETTINGS
    )
    train_df = create_df(
        spark, EXAMPLES_SCHEMA, [row for row in reversed(rows) if row[1] == "train"]
    )
    high_l2_models, default_l2_models = train_l2_grid(
        train_df.repartition(3),
        INITIAL_MODEL,
        FAST_SETTINGS,
        [0.5, FAST_SETTINGS.l2_weight],
    )
    assert np.array_equal(
        baseline_models[-1].parameters, default_l2_models[-1].parameters
    )
    assert (
        np.abs(high_l2_models[-1].parameters[1:]).sum()
        < np.abs(default_l2_models[-1].parameters[1:]).sum()
    )


def test_shard_tree_aggregation_recovers_from_task_failure_and_cache_loss(spark):
    def to_blocks(batches):
        return ((batch["id"].to_numpy(),) for batch in batches)

    def count_and_sum(blocks):
        if (
            TaskContext.get().partitionId() == 3
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("the first attempt fails on purpose")
        return np.array([(len(ids), ids.sum()) for (ids,) in blocks]).sum(axis=0)

    with Shards(spark.range(1000), "id", FAN_IN + 2, to_blocks) as shards:
        assert list(shards.total(count_and_sum)) == [1000, 499500]
        spark.catalog.clearCache()
        assert list(shards.total(count_and_sum)) == [1000, 499500]


def test_training_is_independent_of_arrow_batch_size(spark, session_settings):
    examples_df = create_df(spark, EXAMPLES_SCHEMA, make_synthetic_examples(1000))
    baseline_model = train_epochs(examples_df, INITIAL_MODEL, FAST_SETTINGS)[-1]
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert (
        train_epochs(examples_df, INITIAL_MODEL, FAST_SETTINGS)[-1].parameters
        == baseline_model.parameters
    ).all()
