"""Explode and merge short-term candidate lists, and report why candidates are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.catalog import filter_in_catalog
from brandloom.operators.joins import look_up
from brandloom.operators.pairs import FeatureSet

OUTCOMES = ("no_customer_features", "no_brand_features", "not_in_catalog", "rankable")


def candidate_pairs(lists: DataFrame) -> DataFrame:
    """Explode the comma-separated `brand` column into one row per item, with a zero-based `pos`.

    Other columns are preserved. Items are neither trimmed nor deduplicated.
    """
    other_cols = (name for name in lists.columns if name != "brand")
    return lists.selectExpr(
        *other_cols, "posexplode(split(brand, ',')) AS (pos, brand)"
    )


def merge_candidates(
    recalled: DataFrame, lists: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Merge long-term recall and short-term lists into one row per customer and catalog brand,
    with recall_rnk, recall_score, list_pos and the derived `origin`.
    """
    long_term = recalled.filter("score IS NOT NULL")
    short_term = candidate_pairs(lists.filter("userid IS NOT NULL"))
    origin_expr = """CASE WHEN list_pos IS NULL THEN 'long_term'
                     WHEN recall_rnk IS NULL THEN 'short_term' ELSE 'both' END"""
    merged = (
        long_term.unionByName(short_term, allowMissingColumns=True)
        .groupBy("userid", "brand")
        .agg(
            F.min("rnk").alias("recall_rnk"),
            F.min("score").alias("recall_score"),
            F.min("pos").alias("list_pos"),
        )
    )
    return filter_in_catalog(merged, catalog).selectExpr(
        "userid",
        "brand",
        "recall_rnk",
        "recall_score",
        "list_pos",
        f"{origin_expr} origin",
    )


def candidate_funnel(
    lists: DataFrame, features: FeatureSet, catalog: DataFrame
) -> DataFrame:
    """Count `candidates` and distinct `customers` and `brands` for each of `OUTCOMES`."""
    customers = features.customers.selectExpr("pcid AS userid", "true AS has_customer")
    brands = features.brands.selectExpr("brd_id AS brand", "true AS has_brand")
    catalog_brands = catalog.selectExpr("brand", "true AS is_showable").distinct()
    candidates = candidate_pairs(look_up(lists, customers, "userid", "left"))
    for lookup_table in (brands, catalog_brands):
        candidates = look_up(candidates, lookup_table, "brand", "left")
    outcome = (
        F.when(F.isnull("has_customer"), "no_customer_features")
        .when(F.isnull("has_brand"), "no_brand_features")
        .when(F.isnull("is_showable"), "not_in_catalog")
        .otherwise("rankable")
    )
    counts = candidates.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("candidates"),
        F.count_distinct("userid").alias("customers"),
        F.count_distinct("brand").alias("brands"),
    )
    outcomes = lists.sparkSession.tvf.explode(F.lit(list(OUTCOMES))).toDF("outcome")
    return outcomes.join(counts, "outcome", "left").fillna(0)
