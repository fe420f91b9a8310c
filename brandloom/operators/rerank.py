"""Re-ranking of scored candidates (userid, pos, brand, is_match, score) for display."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.catalog import deduplicate_brands
from brandloom.operators.joins import look_up
from brandloom.operators.lists import to_lists
from brandloom.operators.ordering import top_per_group

RERANK_LENGTH = 8


def deduplicate_pairs(scored: DataFrame) -> DataFrame:
    """Return one row per customer and brand, with the minimum `pos` across all lists."""
    return scored.groupBy("userid", "brand", "is_match", "score").agg(
        F.min("pos").alias("pos")
    )


def rank_entries(entries: DataFrame, k: int = RERANK_LENGTH) -> DataFrame:
    """Return each customer's top `k` entries by score, breaking ties by brand, then name."""
    top_k = top_per_group(entries, "userid", [F.desc("score"), "brand", "brd_nm"], k)
    return top_k.select("userid", "rnk", "brand", "score", "brd_nm", "cnt")


def top_entries(
    scored: DataFrame, catalog: DataFrame, k: int = RERANK_LENGTH
) -> DataFrame:
    """Apply `rank_entries` to catalog candidates. Each duplicate or brand alias gets its own rank."""
    return rank_entries(look_up(scored, catalog, "brand"), k)


def rerank_lists(
    scored: DataFrame, catalog: DataFrame, k: int = RERANK_LENGTH
) -> DataFrame:
    """Format `top_entries` for serving. Scores keep full precision, so they round-trip exactly."""
    return to_lists(top_entries(scored, catalog, k), F.col("score").cast("string"))


def top_brand(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each userid's count of catalog `candidates` and the top brand, brd_nm and score."""
    in_catalog = look_up(scored, deduplicate_brands(catalog), "brand")
    # collect_set is bounded by the catalog size, however many lists a customer has.
    per_customer = in_catalog.groupBy("userid").agg(
        F.expr("bigint(size(collect_set(brand))) AS candidates"),
        F.expr("min(struct(-score AS place, brand, brd_nm, score)) AS best"),
    )
    return per_customer.select(
        "userid", "candidates", "best.brand", "best.brd_nm", "best.score"
    )
