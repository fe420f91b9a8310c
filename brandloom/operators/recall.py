"""Long-term recall: the brands that each customer views, adds to cart and orders most.

Daily rows are pre-aggregated per customer and brand before partitioning by customer, so
each window partition has at most one row per brand, even for a crawler.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.functions import hundredths
from brandloom.operators.catalog import filter_in_scope
from brandloom.operators.daily_counts import ACTIONS
from brandloom.operators.joins import look_up
from brandloom.operators.lists import to_lists
from brandloom.operators.ordering import top_per_group
from brandloom.operators.totals import sum_within

RECALL_LENGTH = 10


def brand_totals(daily_counts: DataFrame, scope: DataFrame) -> DataFrame:
    """Sum the three action counts per in-scope `userid` and `brand`, including unbranded goods."""
    counts = daily_counts.selectExpr("pcid AS userid", "brd_id AS brand", *ACTIONS)
    return filter_in_scope(sum_within(counts, "userid", "brand"), scope, "userid")


def _scores_in_hundredths(totals: DataFrame) -> DataFrame:
    by_views = Window.partitionBy("userid").orderBy("view_cnt")
    by_positives = Window.partitionBy("userid").orderBy("positive_cnt")
    full_window = by_views.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = totals.withColumn(
        "positive_cnt", F.expr("cart_cnt + ord_cnt")
    ).withColumns(
        {
            "others": F.count("*").over(full_window) - 1,
            "fewer_views": F.rank().over(by_views) - 1,
            "fewer_positives": F.rank().over(by_positives) - 1,
        }
    )
    percent_ranks = {
        "n_view": hundredths.ratio_half_up("fewer_views", "greatest(others, 1)"),
        "n_positive": hundredths.ratio_half_up(
            "fewer_positives", "greatest(others, 1)"
        ),
    }
    return (
        ranked.withColumns(percent_ranks)
        .withColumn("odds_for", F.expr("n_view * n_positive"))
        .withColumn(
            "all_odds", F.expr("odds_for + (100 - n_view) * (100 - n_positive)")
        )
        .withColumn("score", hundredths.ratio_half_up("odds_for", "all_odds"))
    )


def preference_scores(totals: DataFrame) -> DataFrame:
    """Score every row of `brand_totals`.

    `n_view` (a) and `n_positive` (b) are the per-customer percent ranks of views and
    of cart additions plus orders. They are combined like two independent probabilities:
    score = ab / (ab + (1-a)(1-b)). The score is null where one rank is 0 and the other 1.
    """
    score_cols = (
        hundredths.hundredths_to_number(name).alias(name)
        for name in ("n_view", "n_positive", "score")
    )
    scored = _scores_in_hundredths(totals)
    return scored.select("userid", "brand", "view_cnt", "positive_cnt", *score_cols)


def top_brands(
    totals: DataFrame, k: int = RECALL_LENGTH, undefined_as_zero: bool = False
) -> DataFrame:
    """Return `userid`, `brand`, `score` and `rnk` for each customer's top `k` brands by score.

    Ties are broken by most views, then by lowest brand code. Undefined scores
    rank last and stay null, unless `undefined_as_zero` is set.
    """
    scored = _scores_in_hundredths(totals)
    if undefined_as_zero:
        scored = scored.fillna(0, "score")
    order_by = [F.desc_nulls_last("score"), F.desc("n_view"), F.asc_nulls_last("brand")]
    top_k = top_per_group(scored, "userid", order_by, k)
    return top_k.select(
        "userid",
        "brand",
        hundredths.hundredths_to_number("score").alias("score"),
        "rnk",
    )


def recall_lists(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Format `top_brands` for serving. Unscored and non-catalog brands are dropped, not replaced."""
    entries = look_up(ranked.filter("score IS NOT NULL"), catalog, "brand")
    entries = entries.withColumn("score", F.expr("bigint(rint(score * 100))"))
    return to_lists(entries, hundredths.format_hundredths("score"))
