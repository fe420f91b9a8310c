"""Offline evaluation of recommendations: baselines, backtests and exposure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.operators.catalog import filter_in_catalog
from brandloom.operators.events import filter_valid_events, with_brand
from brandloom.operators.metrics import auc, label_counts
from brandloom.operators.pairs import FeatureSet, with_affinity
from brandloom.operators.recall import RECALL_LENGTH
from brandloom.operators.rerank import deduplicate_pairs
from brandloom.sources.scratch import materialize


def baseline_auc(labels: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute brand preference AUC for the untrained 'match' and 'affinity' baselines.

    Returns one row per scorer: positives, negatives and auc over all labelled rows, the number
    of `customers` with both labels, and their mean per-customer AUC as `customer_auc`.
    """
    labelled = labels.selectExpr("pcid AS userid", "brand", "is_prefer AS label")
    scored = with_affinity(labelled.filter("label IN (0, 1)"), features)
    scores = materialize(
        label_counts(scored, "userid", "is_match", "score")
    ).selectExpr(
        "userid",
        "positives",
        "negatives",
        "stack(2, 'match', double(is_match), 'affinity', double(score)) AS (scorer, score)",
    )
    customer_auc = (
        auc(scores, ["scorer", "userid"], small_groups=True)
        .groupBy("scorer")
        .agg(F.count("auc").alias("customers"), F.avg("auc").alias("customer_auc"))
    )
    scorers = labels.sparkSession.sql(
        "VALUES ('match'), ('affinity') AS scorers(scorer)"
    )
    return (
        scorers.join(auc(scores, ["scorer"]), "scorer", "left")
        .join(customer_auc, "scorer", "left")
        .fillna(0, ["positives", "negatives", "customers"])
    )


def get_brand_interactions(
    events: DataFrame, products: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Return userid and brand for events of these types on branded products, keeping duplicates."""
    interactions = with_brand(filter_valid_events(events, event_types), products)
    return interactions.selectExpr("pcid AS userid", "brd_id AS brand")


def recall_backtest(
    recalled: DataFrame, ground_truth: DataFrame, k: int = RECALL_LENGTH
) -> DataFrame:
    """Compare ranked brands with those that the customers turned to `later` (userid, brand).

    One row per list length `k`, over the customers with both a list and a later brand:
    customers, hit_customers, mean_recall and mean_reciprocal_rank.
    """
    relevant = ground_truth.selectExpr("userid", "brand", "true AS is_wanted")
    per_customer = (
        recalled.filter("brand IS NOT NULL AND score IS NOT NULL")
        .select("userid", "brand", "rnk")
        .unionByName(relevant, allowMissingColumns=True)
        .groupBy("userid", "brand")
        .agg(F.min("rnk").alias("rnk"), F.bool_or("is_wanted").alias("is_wanted"))
        .groupBy("userid")
        .agg(
            F.count("rnk").alias("listed"),
            F.count("is_wanted").alias("wanted"),
            F.expr("collect_list(if(is_wanted, rnk, NULL)) AS hits"),
        )
        .filter("listed > 0 AND wanted > 0")
    )
    metrics_at_k = (
        per_customer.selectExpr("*", f"explode(sequence(1, {k})) AS k")
        .selectExpr("k", "wanted", "filter(hits, rnk -> rnk <= k) AS hits")
        .groupBy("k")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(size(hits) > 0) AS hit_customers"),
            F.expr("avg(size(hits) / wanted) AS mean_recall"),
            F.expr("avg(coalesce(1 / array_min(hits), 0D)) AS mean_reciprocal_rank"),
        )
    )
    cutoffs = recalled.sparkSession.sql(f"SELECT explode(sequence(1, {k})) AS k")
    return cutoffs.join(metrics_at_k, "k", "left").fillna(
        0, ["customers", "hit_customers"]
    )


def rerank_backtest(
    scored: DataFrame, catalog: DataFrame, visits: DataFrame
) -> DataFrame:
    """Per customer with later `visits` (distinct userid, brand): their lists' first showable
    candidate, the model's best one, and whether each of the two, or any, was visited.
    """
    candidates = (
        filter_in_catalog(deduplicate_pairs(scored), catalog)
        .join(
            visits.selectExpr("userid", "brand", "true AS hit"),
            ["userid", "brand"],
            "left",
        )
        .fillna(False, "hit")
    )
    top_candidates = candidates.groupBy("userid").agg(
        F.expr("min(struct(pos, brand, hit)) AS first"),
        F.expr("min(struct(-score, brand, hit)) AS model"),
        F.expr("bool_or(hit) AS any_hit"),
    )
    return top_candidates.join(visits.select("userid").distinct(), "userid").selectExpr(
        "userid",
        "first.brand AS first_brand",
        "first.hit AS first_hit",
        "any_hit",
        "model.brand AS model_brand",
        "model.hit AS model_hit",
    )


def brand_exposure(recalled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute exposure metrics for each catalog brand.

    Returns cnt, `customers` (published lists containing the brand), `first_places` (lists
    ranking it first), `reach` (share of all customers with a list) and `mean_score`.
    """
    published = filter_in_catalog(recalled.filter("score IS NOT NULL"), catalog)
    per_brand = materialize(
        published.withColumn(
            "best_rnk", F.min("rnk").over(Window.partitionBy("userid"))
        )
        .groupBy("brand")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(rnk = best_rnk) AS first_places"),
            F.expr("sum(rint(score * 100)) / (100 * count(*)) AS mean_score"),
        )
    )
    # Each list has exactly one top-ranked brand, so this sum is the number of lists.
    num_lists = per_brand.select(F.sum("first_places")).scalar()
    brands = catalog.select("brand", "cnt").distinct().join(per_brand, "brand", "left")
    return brands.fillna(0, ["customers", "first_places"]).select(
        "brand",
        "cnt",
        "customers",
        "first_places",
        F.try_divide("customers", num_lists).alias("reach"),
        "mean_score",
    )
