"""End-to-end recommendations from behavioural data alone, for shops with no upstream source of
candidates or labels.

Short-term recall generates candidate brands from seven days of dwell time. These include brands
the customer has never viewed, so a long-term preference model, trained on customer clicks and
attributes, selects the one to show.
"""

from datetime import date

from pyspark.sql import DataFrame

from brandloom.plans import dwell, profiles, serving, training
from brandloom.plans.features import FEATURE_INPUTS
from brandloom.plans.recall import CATALOG_INPUTS, current_catalog
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse


def train_ranker_with_profiles(inputs: Inputs, warehouse: Warehouse) -> serving.Ranker:
    """Publish features and profiles, train and save a model on both, and return its ranker."""
    training.prepare_examples_and_profiles(inputs, warehouse)
    training.train_with_profiles(warehouse)
    return serving.Ranker.load(warehouse, with_profiles=True)


def _train_from_clicks(inputs: Inputs, run: Warehouse) -> serving.Ranker:
    profiles.publish_labels(inputs, run)
    labelled_inputs = inputs.replacing(
        brand_target=run[outputs.PREFERENCE_LABELS].read()
    )
    return train_ranker_with_profiles(labelled_inputs, run)


def recommend_from_behaviour(
    inputs: Inputs, warehouse: Warehouse, target_date: str | date
) -> DataFrame:
    """Overwrite dwell_candidate_lists and top_brand, and return the latter.

    Labels, features and the model are stored in `runs/<date>/from_behaviour`, separately from
    those of the date's daily batch.
    """
    run = warehouse.for_date(target_date).subfolder("from_behaviour")
    inputs.require(
        *dwell.DWELL_INPUTS, *profiles.PROFILE_INPUTS, *FEATURE_INPUTS, *CATALOG_INPUTS
    )
    ranker, catalog, _ = run_in_parallel(
        inputs.spark,
        lambda: _train_from_clicks(inputs, run),
        lambda: current_catalog(inputs),
        lambda: dwell.publish_dwell_recall(inputs, warehouse, target_date),
    )
    candidate_lists = warehouse[outputs.DWELL_CANDIDATE_LISTS].read()
    return serving.publish_top_brand(warehouse, ranker, candidate_lists, catalog)
