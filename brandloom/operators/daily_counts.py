"""Daily aggregates of the browsing log. Callers select the date range by filtering the log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import format_dt
from brandloom.operators.events import (
    PRODUCT_EVENTS,
    branded_events,
    deduplicate_events,
    filter_valid_events,
)

# Maps each count column to the event type it counts.
ACTIONS = {"view_cnt": "view", "cart_cnt": "cart", "ord_cnt": "order"}


def _with_dt(df: DataFrame) -> DataFrame:
    return df.select(format_dt("day").alias("dt"), "*").drop("day")


def with_action_counts(events: DataFrame) -> DataFrame:
    """One-hot encode the event type into the three count columns."""
    return events.selectExpr(
        "*",
        *(
            f"bigint(event_type = '{event_type}') AS {name}"
            for name, event_type in ACTIONS.items()
        ),
    )


def count_actions(brand_events: DataFrame) -> DataFrame:
    """Count views, cart additions and orders per dt, pcid and brd_id from deduplicated events."""
    grouped = with_action_counts(brand_events).groupBy("day", "pcid", "brd_id")
    return _with_dt(grouped.agg(*(F.sum(name).alias(name) for name in ACTIONS)))


def aggregate_brand_metrics(actions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `viewers`, `cart_cnt`, `buyers` and `ord_amt` by `keys`.

    `actions` must have pcid, the three count columns and amount. Pre-aggregating by customer
    gives both distinct counts in one pass and avoids skew from large brands.
    """
    per_customer = actions.groupBy(*keys, "pcid").agg(
        F.expr("bool_or(view_cnt > 0) AS viewed"),
        F.expr("bool_or(ord_cnt > 0) AS bought"),
        F.expr("sum(cart_cnt) AS cart_cnt"),
        F.expr("sum(if(ord_cnt > 0, amount, 0)) AS ord_amt"),
    )
    return per_customer.groupBy(*keys).agg(
        F.expr("count_if(viewed) AS viewers"),
        F.expr("coalesce(sum(cart_cnt), 0) AS cart_cnt"),
        F.expr("count_if(bought) AS buyers"),
        F.expr("coalesce(sum(ord_amt), 0) AS ord_amt"),
    )


def daily_cust_brand(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute view_cnt, cart_cnt and ord_cnt per dt, pcid and brd_id."""
    columns = ("day", "pcid", "event_type")
    return count_actions(branded_events(events, products, PRODUCT_EVENTS, *columns))


def daily_brand(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute viewers, cart_cnt, buyers and ord_amt per dt and brd_id."""
    columns = ("day", "pcid", "event_type", "amount")
    actions = with_action_counts(
        branded_events(events, products, PRODUCT_EVENTS, *columns)
    )
    return _with_dt(aggregate_brand_metrics(actions, "day", "brd_id"))


def _count_daily_views(
    events: DataFrame, event_type: str, page_col: str, has_copies: bool
) -> DataFrame:
    views = filter_valid_events(events, [event_type]).filter(f"{page_col} IS NOT NULL")
    keys = ("day", "pcid", page_col)
    deduplicated = deduplicate_events(views, *keys) if has_copies else views
    return _with_dt(deduplicated.groupBy(*keys).agg(F.count("*").alias("view_cnt")))


def daily_cust_category(events: DataFrame, has_copies: bool = True) -> DataFrame:
    """Count category page views (view_cnt) per dt, pcid and sect_b_cd."""
    return _count_daily_views(events, "section", "sect_b_cd", has_copies)


def daily_cust_product(events: DataFrame, has_copies: bool = True) -> DataFrame:
    """Count product page views (view_cnt) per dt, pcid and prd_id."""
    return _count_daily_views(events, "view", "prd_id", has_copies)


def consolidate_history(history: DataFrame) -> DataFrame:
    """Aggregate customer-brand history to one row per key, before any log counts are merged."""
    keys = ("dt", "pcid", "brd_id")
    totals = history.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in ACTIONS))
    return totals.selectExpr(
        "*", "'history' AS origin", *(f"0L AS log_{name}" for name in ACTIONS)
    )


def add_log_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Upsert the log's `counts` into the stored history.

    Each row tracks the log's contribution, which is replaced rather than incremented. The merge
    is therefore idempotent, and safe to rerun after more events are appended to the same log.
    """
    joined = stored.alias("old").join(
        counts.alias("log"), ["dt", "pcid", "brd_id"], "full"
    )
    merge_template = (
        "coalesce(zeroifnull(old.{0} - old.log_{0}) + log.{0}, old.{0}) AS {0}"
    )
    origin_expr = """CASE WHEN log.view_cnt IS NULL THEN old.origin
                     WHEN old.origin IN ('history', 'both') THEN 'both' ELSE 'log' END AS origin"""
    log_exprs = (
        f"coalesce(log.{name}, old.log_{name}) AS log_{name}" for name in ACTIONS
    )
    return joined.selectExpr(
        "dt",
        "pcid",
        "brd_id",
        *map(merge_template.format, ACTIONS),
        origin_expr,
        *log_exprs,
    )
