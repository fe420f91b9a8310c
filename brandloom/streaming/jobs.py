"""Streaming jobs that append each micro-batch to output tables, keyed by batch ID.

Appends are idempotent per batch ID, so a batch that Spark retries after a failure has no further
effect, and results don't depend on arrival order or batch boundaries. The checkpoint is stored
in the warehouse alongside the table; the two must be kept together.

Without a trigger `interval` (such as "5 minutes"), a job processes the available data and stops.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brandloom.operators import dwell, features, recall, rerank
from brandloom.operators.catalog import filter_in_scope
from brandloom.operators.daily_counts import count_actions
from brandloom.operators.events import PRODUCT_EVENTS, filter_valid_events, with_brand
from brandloom.plans.serving import Ranker
from brandloom.sources import outputs
from brandloom.sources.files import Location
from brandloom.sources.ledgers import Ledger, LedgerSpec
from brandloom.sources.scratch import staged
from brandloom.sources.tables import Warehouse
from brandloom.streaming.seen_events import deduplicate_events

# Takes a micro-batch and its batch ID, which tables use as an idempotency key.
BatchHandler = Callable[[DataFrame, str], None]


def _get_stream_folder(warehouse: Warehouse, output: LedgerSpec) -> Location:
    return warehouse.root / "streams" / output.name


def _start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    output: LedgerSpec,
    interval: str | None,
) -> StreamingQuery:
    checkpoint = _get_stream_folder(warehouse, output) / "checkpoint"
    if warehouse[output].exists() and not checkpoint.exists():
        # Batch IDs would restart at 0, and the table would skip those it has already committed.
        raise RuntimeError(
            f"{output.name} exists, but its checkpoint {checkpoint} is gone"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, epoch_id: handler(df, f"batch-{epoch_id}")
        )
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def _start_deduplicated_stream(
    events: DataFrame,
    columns: Sequence[str],
    handler: BatchHandler,
    warehouse: Warehouse,
    output: LedgerSpec,
    interval: str | None,
) -> StreamingQuery:
    """Like `_start_stream`, but pass deduplicated events with the given columns to `handler`."""
    state_folder = _get_stream_folder(warehouse, output) / "seen_events"

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        handler(deduplicate_events(batch_df, batch_id, state_folder), batch_id)

    projected_df = events.select("event_id", "received_at", *columns)
    return _start_stream(projected_df, process_batch, warehouse, output, interval)


def _update_totals_and_derived(
    totals: Ledger,
    counts_df: DataFrame,
    derived: Ledger,
    derive_fn: Callable[[DataFrame], DataFrame],
    batch_id: str,
) -> None:
    """Update the running totals, then recompute affected customers' rows from all their totals."""
    totals.append(counts_df, batch_id)
    changed_keys_df = totals.change(batch_id).select(*derived.spec.keys)
    derived.append(derive_fn(totals.read(changed_keys_df)), batch_id)


def keep_daily_counts(
    events: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain live_daily_cust_brand: views, cart adds and orders per day, customer and brand."""
    output = outputs.LIVE_CUST_BRAND

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        warehouse[output].append(
            count_actions(with_brand(batch_df, products)), batch_id
        )

    valid_df = filter_valid_events(events, PRODUCT_EVENTS)
    columns = ["day", "pcid", "event_type", "prd_id"]
    return _start_deduplicated_stream(
        valid_df, columns, process_batch, warehouse, output, interval
    )


def keep_dwell_windows(
    events: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain live_dwell_windows: views and dwell time per brand and sliding seven-day window."""
    output = outputs.LIVE_DWELL_WINDOWS

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        daily_df = dwell.sum_dwell(
            dwell.with_view_metrics(with_brand(batch_df, products)), "day", "brd_id"
        )
        partial_sums_df = dwell.explode_target_dates(daily_df).withColumnRenamed(
            "brd_id", "brand"
        )
        warehouse[output].append(partial_sums_df, batch_id)

    views_df = filter_valid_events(events, ["view"])
    columns = ["day", "prd_id", "dwell_sec"]
    return _start_deduplicated_stream(
        views_df, columns, process_batch, warehouse, output, interval
    )


def keep_customer_shares(
    events: DataFrame,
    scope: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain live_customer_shares: each in-scope customer's shares of category page views."""
    output = outputs.LIVE_CUSTOMER_SHARES
    keys = ["pcid", "sect_b_cd"]
    totals = warehouse[outputs.LIVE_CATEGORY_TOTALS]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts_df = filter_in_scope(
            batch_df.groupBy(*keys).agg(F.count("*").alias("view_cnt")), scope, "pcid"
        )
        _update_totals_and_derived(
            totals, counts_df, warehouse[output], features.share_lists, batch_id
        )

    views_df = filter_valid_events(events, ["section"]).filter("sect_b_cd IS NOT NULL")
    return _start_deduplicated_stream(
        views_df, keys, process_batch, warehouse, output, interval
    )


def keep_recall(
    daily_counts: DataFrame,
    scope: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain live_recall: each in-scope customer's top brands across all daily counts so far.

    Totals are kept for all brands, so a brand that drops out of the top list can re-enter it.
    """
    output = outputs.LIVE_RECALL
    totals = warehouse[outputs.LIVE_BRAND_TOTALS]

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts_df = recall.brand_totals(batch_df, scope)
        _update_totals_and_derived(
            totals, counts_df, warehouse[output], recall.top_brands, batch_id
        )

    return _start_stream(daily_counts, process_batch, warehouse, output, interval)


def start_rerank_stream(
    candidate_lists: DataFrame,
    ranker: Ranker,
    catalog: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain live_rerank: each customer's top entries across all their candidate lists so far.

    Scores never change, so the stored top entries are the only state required.
    """
    output = outputs.LIVE_RERANK

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with staged(rerank.top_entries(ranker.score(batch_df), catalog)) as new_df:
            existing_df = warehouse[output].read(new_df.select("userid"))
            warehouse[output].append(
                rerank.rank_entries(existing_df.unionByName(new_df)), batch_id
            )

    return _start_stream(candidate_lists, process_batch, warehouse, output, interval)


@dataclass(frozen=True)
class CountingStream:
    """A job's `start` function, streaming input (`arriving`), `static` input and `output` table."""

    start: Callable[..., StreamingQuery]
    arriving: str
    static: str
    output: LedgerSpec


COUNTING_STREAMS = {
    "daily-counts": CountingStream(
        keep_daily_counts, "shop_events", "products", outputs.LIVE_CUST_BRAND
    ),
    "dwell-windows": CountingStream(
        keep_dwell_windows, "shop_events", "products", outputs.LIVE_DWELL_WINDOWS
    ),
    "customer-shares": CountingStream(
        keep_customer_shares,
        "shop_events",
        "scope_customers",
        outputs.LIVE_CUSTOMER_SHARES,
    ),
    "recall": CountingStream(
        keep_recall, "daily_cust_brand", "scope_customers", outputs.LIVE_RECALL
    ),
}
