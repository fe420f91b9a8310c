"""Jobs that score candidates and publish recommendations for serving."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from brandloom.models.attributes import AttributeScaling
from brandloom.models.preference import PreferenceModel
from brandloom.operators import rerank
from brandloom.operators.candidates import candidate_pairs
from brandloom.operators.pairs import FeatureSet, with_affinity
from brandloom.plans.features import FEATURE_INPUTS, current_features, stored_features
from brandloom.plans.recall import CATALOG_INPUTS, current_catalog
from brandloom.plans.training import load_model
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse

SERVING_INPUTS = ("candidate_lists", *CATALOG_INPUTS)


@dataclass(frozen=True)
class Ranker:
    """A preference model and the features it uses for scoring."""

    model: PreferenceModel
    features: FeatureSet

    @classmethod
    def load(cls, warehouse: Warehouse, with_profiles: bool = False) -> Ranker:
        """Load the saved model and features; `with_profiles` selects the profile-based model."""
        table = warehouse[
            outputs.PROFILE_MODEL if with_profiles else outputs.PREFERENCE_MODEL
        ]
        model, features = run_in_parallel(
            warehouse.spark,
            lambda: load_model(table),
            lambda: stored_features(warehouse),
        )
        if with_profiles:
            features = AttributeScaling(
                **table.read_report()["scaling"]
            ).extend_features(
                features,
                warehouse[outputs.CUSTOMER_PROFILES].read(),
                warehouse[outputs.BRAND_PROFILES].read(),
            )
        return cls(model, features)

    def score(self, candidates: DataFrame) -> DataFrame:
        """Score each candidate that has features, including duplicates.

        Returns userid, pos, brand, is_match and score.
        """
        return self.model.score_pairs(candidates, self.features, unpack=candidate_pairs)

    def best_of_catalog(
        self, catalog: DataFrame, k: int = rerank.RERANK_LENGTH
    ) -> DataFrame:
        """Return each customer's top `k` brands in the catalog, regardless of candidate lists."""
        brand_ids = catalog.selectExpr("brand AS brd_id")
        eligible_brands = self.features.brands.join(brand_ids, "brd_id", "left_semi")
        return self.model.best_brands(replace(self.features, brands=eligible_brands), k)


def publish_rerank_lists(
    warehouse: Warehouse, ranker: Ranker, candidates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Overwrite and return rerank_lists. If scoring fails, the error propagates and the
    existing table is left unchanged.
    """
    reranked = rerank.rerank_lists(ranker.score(candidates), catalog)
    return warehouse[outputs.RERANK_LISTS].overwrite(reranked)


def publish_top_brand(
    warehouse: Warehouse, ranker: Ranker, candidates: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Overwrite and return top_brand, the single brand recommended to each customer."""
    return warehouse[outputs.TOP_BRAND].overwrite(
        rerank.top_brand(ranker.score(candidates), catalog)
    )


def build_features_and_catalog(inputs: Inputs) -> tuple[FeatureSet, DataFrame]:
    """Build the features and catalog needed to re-rank without a preceding training run."""
    inputs.require(*FEATURE_INPUTS, *SERVING_INPUTS)
    features, catalog = run_in_parallel(
        inputs.spark, lambda: current_features(inputs), lambda: current_catalog(inputs)
    )
    return features, catalog


def publish_affinity_lists(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Re-rank by category share overlap only, as a fallback when no model is available."""
    features, catalog = build_features_and_catalog(inputs)
    scored = with_affinity(inputs["candidate_lists"], features, unpack=candidate_pairs)
    return warehouse[outputs.AFFINITY_LISTS].overwrite(
        rerank.rerank_lists(scored, catalog)
    )
