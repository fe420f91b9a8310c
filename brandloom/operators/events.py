"""Validate, deduplicate and enrich raw browsing events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import format_dt, to_utc_date
from brandloom.operators import partitions
from brandloom.operators.day_tasks import DayPartitioner
from brandloom.operators.joins import fits_broadcast, look_up
from brandloom.sources.scratch import materialize

PRODUCT_EVENTS = ("view", "cart", "order")
EVENT_TYPES = ("section", *PRODUCT_EVENTS)

# Fraction of rows sampled to detect heavily duplicated event IDs. All rows are still deduplicated.
_SAMPLE_FRACTION = 0.01


def filter_valid_events(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Keep events of exactly these types with a customer and timestamp, and add their UTC `day`."""
    return (
        events.filter(F.col("event_type").isin(*event_types))
        .filter("pcid IS NOT NULL AND event_ts IS NOT NULL")
        .withColumn("day", to_utc_date("event_ts"))
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select event_id and the given columns, dropping redelivered events.

    Rows with the same event_id are exact duplicates, so DISTINCT on these columns is enough.
    Duplicates are combined before the shuffle, and wide columns such as the referrer are pruned.
    """
    return events.select("event_id", *columns).distinct()


def with_brand(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add `brd_id` by joining on `prd_id`, dropping rows with unknown or unbranded products."""
    return look_up(
        rows, products.filter("brd_id IS NOT NULL").select("prd_id", "brd_id"), "prd_id"
    )


def branded_events(
    events: DataFrame, products: DataFrame, event_types: Sequence[str], *columns: str
) -> DataFrame:
    """Return valid, deduplicated events on branded products, with `brd_id` and the given columns."""
    return deduplicate_events(
        with_brand(filter_valid_events(events, event_types), products),
        "brd_id",
        *columns
    )


def _day_number() -> Column:
    """Return the event's UTC epoch day. Events with a null timestamp are partitioned as day 0."""
    return F.zeroifnull(F.unix_date(to_utc_date("event_ts")))


def _day_tasks_and_hot_ids(events: DataFrame) -> tuple[DayPartitioner, list[int]]:
    """In one pass, build a partitioner and find IDs estimated to exceed 10% of `ROWS_PER_TASK`."""
    sampled_id = F.when(F.rand(seed=0) < _SAMPLE_FRACTION, F.col("event_id"))
    counts = events.groupBy(_day_number().alias("day"), sampled_id.alias("id")).count()
    is_hot = F.col("count") / _SAMPLE_FRACTION > partitions.ROWS_PER_TASK / 10
    hot_ids = F.collect_list(F.when(is_hot, F.col("id")))
    daily_stats = counts.groupBy("day").agg(F.sum("count"), hot_ids).collect()
    partitioner = DayPartitioner.of(
        events.sparkSession, {day: size for day, size, _ in daily_stats}
    )
    return partitioner, [
        event_id for _, _, day_hot_ids in daily_stats for event_id in day_hot_ids
    ]


def _deduplicate_hot_ids(events: DataFrame, hot_ids: Sequence[int]) -> DataFrame:
    """Deduplicate only the events in `hot_ids`, recording the number of removed rows in `dropped`."""
    df = events.withColumn("dropped", F.lit(0))
    if not hot_ids:
        return df
    is_hot = F.col("event_id").isin(*hot_ids).eqNullSafe(True)
    grouped = events.filter(is_hot).groupBy(*events.columns)
    deduplicated = materialize(grouped.agg((F.count("*") - 1).alias("dropped")))
    return df.filter(~is_hot).unionByName(deduplicated)


def _deduplicate_and_enrich(
    events: DataFrame, products: DataFrame, by_day: bool
) -> DataFrame:
    """Return one row per event, with its original row count (`copies`) and product columns."""
    partitioner, hot_ids = _day_tasks_and_hot_ids(events) if by_day else (None, [])
    prepared = _deduplicate_hot_ids(events, hot_ids)
    keys = ["event_id"]
    if by_day:
        prepared = partitioner.assign(prepared, _day_number(), "event_id")
        keys = ["event_id", "task"]

    def maybe_repartition(rows: DataFrame) -> DataFrame:
        return partitioner.gather(rows) if by_day else rows

    occurrence_count = (F.count("*") + F.sum("dropped")).alias("copies")
    if fits_broadcast(products):
        enriched = maybe_repartition(prepared).join(products, "prd_id", "left")
        return enriched.groupBy(*enriched.drop("dropped").columns).agg(occurrence_count)
    # Join only the key columns to products, so full rows are shuffled just once.
    agg_exprs = (
        F.first(name).alias(name) for name in events.columns if name != "event_id"
    )
    matched_products = look_up(
        prepared.select(*keys, "prd_id"), products, "prd_id"
    ).drop("prd_id")
    deduplicated = (
        maybe_repartition(prepared).groupBy(*keys).agg(*agg_exprs, occurrence_count)
    )
    return deduplicated.join(
        maybe_repartition(matched_products).dropDuplicates(keys), keys, "left"
    )


def validate_events(
    events: DataFrame, products: DataFrame, by_day: bool = False
) -> DataFrame:
    """Return one row per event, with `copies`, `dt`, `late`, the product's brand and category,
    and a `status`: 'ok' or the first validation failure.

    With `by_day`, rows per day are counted eagerly, and the deduplication shuffle also clusters
    each day into a few partitions, ready for a date-partitioned write.
    """
    is_section = F.col("event_type") == "section"
    is_known_type = F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
    status = (
        F.when(F.isnull("pcid"), "no_customer")
        .when(F.isnull("event_ts"), "no_time")
        .when(~is_known_type, "unknown_type")
        .when(is_section & F.isnull("sect_b_cd"), "no_category")
        .when(~is_section & F.isnull("is_listed"), "unknown_product")
        .otherwise("ok")
    )
    event_date = to_utc_date("event_ts")
    return (
        _deduplicate_and_enrich(
            events, products.withColumn("is_listed", F.lit(True)), by_day
        )
        .withColumns(
            {
                "status": status,
                "dt": format_dt(event_date),
                "late": to_utc_date("received_at") > event_date,
            }
        )
        .select(*events.columns, "copies", "status", "dt", "late", "brd_id", "cate1")
    )
