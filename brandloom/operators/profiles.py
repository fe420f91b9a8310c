"""Long-term customer and brand profiles, and the model's training labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.operators.daily_counts import (
    ACTIONS,
    aggregate_brand_metrics,
    with_action_counts,
)
from brandloom.operators.events import (
    branded_events,
    deduplicate_events,
    filter_valid_events,
    with_brand,
)
from brandloom.operators.totals import sum_within

PREFERRED_RANK_THRESHOLD = 0.5


def customer_profiles(category_views: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate history and the event log per pcid into clicked `categories`, their
    `click_ratios`, `click_total`, and `purchase_amt` net of refunds.
    """
    valid = filter_valid_events(events, ["section", "order"])
    recent = deduplicate_events(
        valid, "pcid", "event_type", "sect_b_cd", "amount"
    ).selectExpr(
        "pcid",
        "sect_b_cd",
        "bigint(event_type = 'section') AS view_cnt",
        "if(event_type = 'order', amount, 0) AS amount",
    )
    history = category_views.filter("pcid IS NOT NULL").select(
        "pcid", "sect_b_cd", "view_cnt"
    )
    combined = recent.unionByName(history, allowMissingColumns=True)
    customers = valid.select("pcid").union(history.select("pcid"))
    per_category = sum_within(
        combined.withColumnRenamed("view_cnt", "clicks"),
        "pcid",
        "sect_b_cd",
        like=customers,
    )
    clicked = F.expr("sect_b_cd IS NOT NULL AND clicks > 0")
    per_customer = per_category.groupBy("pcid").agg(
        F.sort_array(
            F.collect_list(F.when(clicked, F.struct("sect_b_cd", "clicks")))
        ).alias("mix"),
        F.sum(F.when(clicked, F.col("clicks")).otherwise(0)).alias("click_total"),
        F.expr("coalesce(sum(amount), 0) AS purchase_amt"),
    )
    return per_customer.selectExpr(
        "pcid",
        "mix.sect_b_cd AS categories",
        "transform(mix.clicks, clicks -> clicks / click_total) AS click_ratios",
        "click_total",
        "purchase_amt",
    )


def brand_profiles(
    history: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute `viewers`, `cart_cnt`, `buyers` and `ord_amt` per brd_id from history and events."""
    columns = ("brd_id", "pcid", *ACTIONS)
    conversions = branded_events(
        events, products, ["cart", "order"], "pcid", "event_type", "amount"
    )
    # Views only feed the distinct viewer count, so redelivered events need no deduplication.
    views = with_brand(
        filter_valid_events(events, ["view"]).select("pcid", "prd_id"), products
    )
    view_events = views.selectExpr("brd_id", "pcid", "'view' AS event_type")
    recent = conversions.unionByName(view_events, allowMissingColumns=True)
    recent = with_action_counts(recent).select(*columns, "amount")
    historical = history.filter("pcid IS NOT NULL AND brd_id IS NOT NULL").select(
        *columns
    )
    return aggregate_brand_metrics(
        recent.unionByName(historical, allowMissingColumns=True), "brd_id"
    )


def preference_labels(history: DataFrame) -> DataFrame:
    """Label each pcid and brand with `click_cnt`, its percent rank among the customer's brands
    (`click_rank`), and `is_prefer`, which is 1 for the upper half.
    """
    valid = history.filter("pcid IS NOT NULL AND brd_id IS NOT NULL")
    totals = sum_within(valid.select("pcid", "brd_id", "view_cnt"), "pcid", "brd_id")
    clicks = totals.selectExpr(
        "pcid", "brd_id AS brand", "coalesce(view_cnt, 0) AS click_cnt"
    )
    rank = F.percent_rank().over(Window.partitionBy("pcid").orderBy("click_cnt"))
    is_preferred = F.col("click_rank") >= PREFERRED_RANK_THRESHOLD
    return clicks.withColumn("click_rank", rank).withColumn(
        "is_prefer", is_preferred.cast("int")
    )
