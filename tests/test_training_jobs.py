"""Training jobs report correct metrics and produce models that generalize on the sample data."""

import math
from itertools import product

import numpy as np
import pytest

from brandloom.models.attributes import ATTRIBUTES
from brandloom.plans import training
from brandloom.plans.serving import Ranker
from brandloom.queries.training import preference_model_warm_start
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse
from tests import shop
from tests.helpers import to_multiset, brute_force_auc, brute_force_score, group_rows


@pytest.fixture(scope="module")
def prepared(spark, sample_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    training.prepare_examples_and_profiles(
        Inputs.from_folder(spark, sample_dir), warehouse
    )
    return warehouse


@pytest.fixture(scope="module")
def lines(prepared) -> dict[str, list]:
    examples_df = prepared[outputs.TRAINING_EXAMPLES].read()
    return group_rows(examples_df.filter("line IS NOT NULL").collect(), "split")


def score_with_saved_model(warehouse: Warehouse, rows: list) -> list[tuple[float, int]]:
    """Score each example with the saved model and return (score, label) pairs."""
    parameter_rows = warehouse[outputs.PREFERENCE_MODEL].read().collect()
    parameters = {row.feature_index: row for row in parameter_rows}
    return [(brute_force_score(parameters, row.line[2:]), row.label) for row in rows]


def test_saved_model_reproduces_probabilities_and_beats_random_baseline(
    prepared, lines
):
    predictions_by_split = group_rows(training.train_model(prepared).collect(), "split")
    auc_by_split = {
        split: brute_force_auc((row.probability, row.label) for row in rows)
        for split, rows in predictions_by_split.items()
    }
    assert auc_by_split["train"] >= 0.65 and auc_by_split["test"] >= 0.6
    report = prepared[outputs.PREFERENCE_MODEL].read_report()
    assert report["validate_auc"] == pytest.approx(auc_by_split["validate"])
    expected = [
        (row.pcid, row.brand, label, 1 / (1 + math.exp(-score)))
        for row, (score, label) in zip(
            lines["test"], score_with_saved_model(prepared, lines["test"])
        )
    ]
    assert to_multiset(prepared[outputs.TEST_PROBABILITIES].read()) == to_multiset(
        expected
    )
    assert to_multiset(training.export_weights(prepared)) == to_multiset(
        prepared[outputs.PREFERENCE_MODEL].read()
    )


def test_best_epoch_is_saved_with_correct_metrics(prepared, lines):
    epochs = training.train_keeping_best_epoch(prepared).collect()
    [best_epoch] = [row for row in epochs if row.best]
    assert [row.epoch for row in epochs] == list(range(1, 11))
    assert epochs[-1].train_loss < epochs[0].train_loss
    assert best_epoch.validate_auc == max(row.validate_auc for row in epochs)
    assert best_epoch.line_count == sum(map(len, lines.values()))
    scores_and_labels = score_with_saved_model(prepared, lines["validate"])
    assert best_epoch.validate_auc == pytest.approx(brute_force_auc(scores_and_labels))
    losses = [
        np.logaddexp(0, score) - label * score for score, label in scores_and_labels
    ]
    assert best_epoch.validate_loss == pytest.approx(np.mean(losses))


def test_tuning_saves_and_reports_test_auc_for_best_trial_only(prepared, lines):
    trials = training.tune_model(prepared).collect()
    [best_trial] = [row for row in trials if row.chosen]
    grid = list(product((10, 30), (0.0002, 0.002, 0.02)))
    assert [(row.epochs, row.l2_weight) for row in trials] == grid
    assert best_trial.validate_auc == max(row.validate_auc for row in trials)
    assert [row for row in trials if row.test_auc is not None] == [best_trial]
    assert best_trial.test_auc == pytest.approx(
        brute_force_auc(score_with_saved_model(prepared, lines["test"]))
    )
    assert best_trial.test_auc >= 0.6
    saved_settings = prepared[outputs.PREFERENCE_MODEL].read_report()["settings"]
    assert (saved_settings["epochs"], saved_settings["l2_weight"]) == (
        best_trial.epochs,
        best_trial.l2_weight,
    )


def test_profile_model_has_no_training_serving_skew(prepared):
    predictions_df = training.train_with_profiles(prepared)
    predictions_by_split = group_rows(predictions_df.collect(), "split")
    assert (
        brute_force_auc(
            (row.probability, row.label) for row in predictions_by_split["test"]
        )
        >= 0.6
    )

    means = prepared[outputs.PROFILE_MODEL].read_report()["scaling"]["means"]
    for name in ATTRIBUTES:
        values = np.array([row[name] for row in predictions_by_split["train"]])
        signed_logs = np.sign(values) * np.log1p(np.abs(values))
        assert means[name] == pytest.approx(signed_logs.mean(), abs=1e-6)

    candidates_df = predictions_df.selectExpr("pcid AS userid", "brand")
    serving_predictions = (
        Ranker.load(prepared, with_profiles=True).score(candidates_df).collect()
    )
    serving_predictions = {
        (row.userid, row.brand): 1 / (1 + math.exp(-row.score))
        for row in serving_predictions
    }
    for row in predictions_by_split["test"]:
        assert serving_predictions[row.pcid, row.brand] == pytest.approx(
            row.probability
        )


def test_warm_start_remaps_category_indices(spark, odd_dir):
    features = preference_model_warm_start(spark, odd_dir).collect()
    previous_indices = {row.feature_index: row.previous_index for row in features}
    # The new category gets index 2 in the customer block and 8 in the brand block.
    assert {row.cate1 for row in features if row.previous_index is None} == {
        shop.NEW_CATEGORY
    }
    assert [previous_indices[index] for index in range(-1, 14)] == [
        *(-1, 0, 1, None, 2, 3, 4),
        *(5, 6, None, 7, 8, 9, 10, 11),
    ]


def test_warm_start_resumes_from_saved_model(prepared):
    training.train_model(prepared, training.WARM_START)
    previous_auc = prepared[outputs.PREFERENCE_MODEL].read_report()["validate_auc"]
    warm_start_rows = training.continue_training(prepared, prepared).collect()
    assert warm_start_rows[0].start_auc == pytest.approx(previous_auc)
    assert warm_start_rows[0].validate_auc >= 0.6
    assert any(row.weight != row.previous_weight for row in warm_start_rows)
