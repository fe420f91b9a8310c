"""Candidate queries and re-ranking, with or without the preference model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.functions.days import Days
from brandloom.models.preference import sigmoid
from brandloom.operators import candidates, evaluation
from brandloom.operators.rerank import deduplicate_pairs
from brandloom.plans import exchange, serving
from brandloom.plans.dwell import dwell_pairs
from brandloom.plans.end_to_end import train_ranker_with_profiles
from brandloom.plans.features import FEATURE_INPUTS, current_features
from brandloom.plans.recall import (
    CATALOG_INPUTS,
    RECALL_INPUTS,
    current_catalog,
    recalled_brands,
)
from brandloom.plans.serving import SERVING_INPUTS, Ranker
from brandloom.plans.training import TRAINING_INPUTS
from brandloom.queries.dates import TARGET_DATE
from brandloom.queries.features import (
    BRAND_FEATURES_SQL,
    CUSTOMER_FEATURES_SQL,
    pair_features_sql,
)
from brandloom.queries.recall import (
    BRAND_CATALOG_SQL,
    TOP_BRANDS_SQL,
    serving_lists_sql,
)
from brandloom.queries.training import build_trained_warehouse
from brandloom.session import run_in_parallel
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import materialize
from brandloom.sources.tables import Warehouse


def prepare_serving(inputs: Inputs) -> tuple[Warehouse, Ranker, DataFrame]:
    """Train and save a model, then return its warehouse, the loaded ranker and the catalog."""
    inputs.require(*TRAINING_INPUTS, *CATALOG_INPUTS)
    warehouse, catalog = run_in_parallel(
        inputs.spark,
        lambda: build_trained_warehouse(inputs),
        lambda: current_catalog(inputs),
    )
    return warehouse, Ranker.load(warehouse), catalog


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the candidate lists into one row per customer, position and brand."""
    return candidates.candidate_pairs(
        Inputs.from_folder(spark, data_dir)["candidate_lists"]
    )


CANDIDATE_PAIRS_SQL = """
SELECT userid, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS brand
FROM (SELECT userid, string_split(brand, ',') AS items FROM candidate_lists)
"""


def candidate_vectors_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature vector of every scorable candidate as unlabelled sparse text."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    candidate_lists, *_ = inputs.require("candidate_lists", *FEATURE_INPUTS)
    return exchange.export_candidate_vectors(
        warehouse, candidate_lists, current_features(inputs)
    )


CANDIDATE_VECTORS_SQL = f"""
SELECT userid, pos, brand, is_match, line FROM ({pair_features_sql(CANDIDATE_PAIRS_SQL)})
"""


def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates by re-ranking outcome: rankable, or the reason they are dropped."""
    inputs = Inputs.from_folder(spark, data_dir)
    features, catalog = serving.build_features_and_catalog(inputs)
    return candidates.candidate_funnel(inputs["candidate_lists"], features, catalog)


CANDIDATE_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN userid IS NULL OR userid NOT IN (SELECT pcid FROM ({CUSTOMER_FEATURES_SQL}))
            THEN 'no_customer_features'
        WHEN brand NOT IN (SELECT brd_id FROM ({BRAND_FEATURES_SQL})) THEN 'no_brand_features'
        WHEN brand NOT IN (SELECT brand FROM ({BRAND_CATALOG_SQL})) THEN 'not_in_catalog'
        ELSE 'rankable' END AS outcome
    FROM ({CANDIDATE_PAIRS_SQL})
)
SELECT outcome, count(brand) AS candidates, count(DISTINCT userid) AS customers,
       count(DISTINCT brand) AS brands
FROM (SELECT unnest({list(candidates.OUTCOMES)}) AS outcome) LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""


def candidate_sources_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge long-term recall with the candidate lists, tagging each brand with its origin."""
    inputs = Inputs.from_folder(spark, data_dir)
    lists, *_ = inputs.require(*SERVING_INPUTS, *RECALL_INPUTS)
    return candidates.merge_candidates(
        recalled_brands(inputs), lists, current_catalog(inputs)
    )


POOLED_CANDIDATES_SQL = f"""
SELECT * FROM (
    SELECT userid, brand, rnk AS recall_rnk, score AS recall_score, list_pos,
           if(rnk IS NULL, 'short_term', if(list_pos IS NULL, 'long_term', 'both')) AS origin
    FROM (SELECT * FROM ({TOP_BRANDS_SQL}) WHERE score IS NOT NULL)
    FULL JOIN (SELECT userid, brand, min(pos) AS list_pos FROM ({CANDIDATE_PAIRS_SQL})
               WHERE userid IS NOT NULL GROUP BY ALL) USING (userid, brand))
WHERE brand IN (SELECT brand FROM ({BRAND_CATALOG_SQL}))
"""


def affinity_rerank_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's top eight candidates, ranked by category share overlap."""
    inputs = Inputs.from_folder(spark, data_dir)
    return serving.publish_affinity_lists(inputs, Warehouse.temporary(spark))


def top_entries_sql(scores_sql: str) -> str:
    """Each customer's best eight entries, from a statement that gives userid, brand and score."""
    return f"""
    SELECT userid,
           row_number() OVER (PARTITION BY userid ORDER BY score DESC, brand, brd_nm)::INT AS rnk,
           brand, score, brd_nm, cnt
    FROM ({scores_sql}) JOIN ({BRAND_CATALOG_SQL}) USING (brand) QUALIFY rnk <= 8
    """


AFFINITY_LISTS_SQL = serving_lists_sql(
    top_entries_sql(
        f"SELECT *, affinity AS score FROM ({pair_features_sql(CANDIDATE_PAIRS_SQL)})"
    )
)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's raw score and probability for every scorable candidate."""
    inputs = Inputs.from_folder(spark, data_dir)
    candidate_lists, *_ = inputs.require("candidate_lists", *TRAINING_INPUTS)
    scored = deduplicate_pairs(
        Ranker.load(build_trained_warehouse(inputs)).score(candidate_lists)
    )
    probability = sigmoid(F.col("score")).alias("probability")
    return scored.select("userid", "brand", "is_match", "score", probability)


def candidate_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates through text files: export their feature vectors, write the saved
    model's scores to files without keys, and join each score back to its candidate.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    candidate_lists, *_ = inputs.require("candidate_lists", *TRAINING_INPUTS)
    warehouse = build_trained_warehouse(inputs)
    ranker = Ranker.load(warehouse)
    vectors = exchange.export_candidate_vectors(
        warehouse, candidate_lists, ranker.features
    )
    text_folder = (warehouse.root / exchange.CANDIDATE_TEXT).path
    score_folder = exchange.score_text_files(warehouse, ranker.model, text_folder)
    return exchange.attach_scores(vectors, score_folder)


def rerank_lists_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidates with the saved model and publish each customer's top eight."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse, ranker, catalog = prepare_serving(inputs)
    return serving.publish_rerank_lists(
        warehouse, ranker, inputs["candidate_lists"], catalog
    )


def profile_rerank_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's top eight using the model with long-term profile features."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    candidate_lists, *_ = inputs.require(*SERVING_INPUTS)
    ranker, catalog = run_in_parallel(
        spark,
        lambda: train_ranker_with_profiles(inputs, warehouse),
        lambda: current_catalog(inputs),
    )
    return serving.publish_rerank_lists(warehouse, ranker, candidate_lists, catalog)


def top_brand_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's highest-scoring candidate as the brand to display."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse, ranker, catalog = prepare_serving(inputs)
    return serving.publish_top_brand(
        warehouse, ranker, inputs["candidate_lists"], catalog
    )


def all_brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight catalog brands per customer, even for those without candidates."""
    _, ranker, catalog = prepare_serving(Inputs.from_folder(spark, data_dir))
    return ranker.best_of_catalog(catalog)


def rerank_backtest(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Backtest each customer's top-scored brand and first candidate against later views."""
    inputs = Inputs.from_folder(spark, data_dir)
    viewed_pairs = dwell_pairs(inputs, Days.only(target_date)).select("userid", "brand")
    (_, ranker, catalog), visits = run_in_parallel(
        spark, lambda: prepare_serving(inputs), lambda: materialize(viewed_pairs)
    )
    return evaluation.rerank_backtest(
        ranker.score(inputs["candidate_lists"]), catalog, visits
    )
