"""Approximate aggregations using bounded-size sketches, where exact results are expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import Days
from brandloom.operators.events import branded_events, with_brand

# 2^14 HyperLogLog registers: a standard error of 0.8%, in at most 16 KB.
SKETCH_BITS = 14
REACH_SPANS = (7, 30, 180)
# The quantile rank error is at most 1/2000 of a brand's view count.
QUANTILE_ACCURACY = 2000


def _visitor_sketch() -> Column:
    # Hash the ID first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull("pcid"), F.xxhash64("pcid")), SKETCH_BITS
    )


def estimate_visitors(visits: DataFrame) -> DataFrame:
    """Return the exact `row_count` and approximate distinct `visitors` per brd_id and cate1."""
    return visits.groupBy("brd_id", "cate1").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(_visitor_sketch()).alias("visitors"),
    )


def daily_visitor_sketches(product_views: DataFrame, products: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog `sketch` of visitors per brd_id and dt."""
    visits = with_brand(product_views.filter("pcid IS NOT NULL"), products)
    return visits.groupBy("brd_id", "dt").agg(_visitor_sketch().alias("sketch"))


def brand_reach(
    sketches: DataFrame, target_date: str | date, spans: Sequence[int] = REACH_SPANS
) -> DataFrame:
    """Return `active_days` and approximate `visitors` per brd_id and trailing span_days window."""
    span_cols = (
        F.when(Days.ending(target_date, span).holds_dt(), span) for span in spans
    )
    return (
        sketches.filter(Days.ending(target_date, max(spans)).holds_dt())
        .withColumn("span_days", F.explode(F.array_compact(F.array(*span_cols))))
        .groupBy("brd_id", "span_days")
        .agg(
            F.count("*").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"),
        )
    )


def dwell_quantiles(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact `views` and `max_dwell`, and approximate p50, p90 and p99 dwell, per brand."""
    views = branded_events(
        events.filter("dwell_sec >= 0"), products, ["view"], "dwell_sec"
    )
    quantiles = F.percentile_approx("dwell_sec", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        views.groupBy(F.col("brd_id").alias("brand"))
        .agg(
            F.expr("count(*) views"),
            F.expr("max(dwell_sec) max_dwell"),
            quantiles.alias("q"),
        )
        .selectExpr(
            "brand", "views", "max_dwell", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
