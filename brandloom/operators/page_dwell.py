"""Product page dwell time, derived from each customer's event sequence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.operators.events import (
    EVENT_TYPES,
    deduplicate_events,
    filter_valid_events,
)
from brandloom.operators.joins import look_up

IDLE_SECONDS = 1800

_MICROSECONDS = 1_000_000


def _with_next_time(
    events: DataFrame, raw_events: DataFrame, idle_seconds: int
) -> DataFrame:
    """Add `next_time`, which is accurate whenever the next event is within the idle timeout.

    Events go into time buckets slightly longer than the timeout, so a crawler's events are sorted
    across many tasks. Each bucket also gets the next bucket's first timestamp. That comes from
    `raw_events`, the same events before deduplication, where a bucket's rows tend to be co-located
    and so are aggregated map-side. Duplicates don't affect the minimum.
    """
    bucket_micros = (idle_seconds + 1) * _MICROSECONDS
    bucket = F.expr(f"(time - pmod(time, {bucket_micros}L)) DIV {bucket_micros}L")
    bucketed = events.withColumn("slot", bucket)
    times = raw_events.select("pcid", F.unix_micros("event_ts").alias("time"))
    first_times = times.groupBy("pcid", bucket.alias("slot")).agg(
        F.min("time").alias("time")
    )
    combined = bucketed.unionByName(
        first_times.withColumn("slot", F.col("slot") - 1), True
    )
    window = Window.partitionBy("pcid", "slot").orderBy("time", "event_id")
    return combined.withColumn("next_time", F.lead("time").over(window))


def measured_views(
    events: DataFrame, products: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return deduplicated views with `brand`, `measured_sec`, `dwell` and the dwell's `source`.

    `measured_sec` is the whole seconds until the customer's next event of any known type, or null
    if there is none within `idle_seconds`. `dwell` is the logged time if non-negative ('reported'),
    falling back to `measured_sec` ('measured'), then 0 ('none').
    """
    valid = filter_valid_events(events, EVENT_TYPES)
    branded = look_up(
        valid, products.selectExpr("prd_id", "brd_id AS brand"), "prd_id", "left"
    )
    columns = "pcid", "event_type", "event_ts", "received_at", "prd_id", "brand"
    deduped = deduplicate_events(branded, *columns, "dwell_sec").withColumn(
        "time", F.unix_micros("event_ts")
    )
    gap_seconds = F.expr(f"(next_time - time) DIV {_MICROSECONDS}")
    return (
        _with_next_time(deduped, valid, idle_seconds)
        .filter("event_type = 'view'")
        .withColumn("measured_sec", F.when(gap_seconds <= idle_seconds, gap_seconds))
        .selectExpr(
            "event_id",
            *columns,
            "measured_sec",
            "if(dwell_sec >= 0, dwell_sec, zeroifnull(measured_sec)) AS dwell",
            """CASE WHEN dwell_sec >= 0 THEN 'reported'
                    WHEN measured_sec IS NOT NULL THEN 'measured' ELSE 'none' END AS source""",
        )
    )
