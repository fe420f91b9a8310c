"""The incremental daily pipeline: raw event log to history tables, features and brand lists.

The log is ingested in deliveries, each holding the events received since the previous one.
Duplicates share the same `received_at`, so even a late-arriving event is in exactly one delivery.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import Days, utc_midnight, parse_date
from brandloom.operators import daily_counts
from brandloom.operators.events import PRODUCT_EVENTS, filter_valid_events
from brandloom.plans.daily_batch import BATCH_INPUTS, BatchSettings, run_daily_batch
from brandloom.plans.features import RunningTables
from brandloom.plans.loads import ingest_events
from brandloom.plans.refresh import deliver_views
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse

DELIVERY_INPUTS = ("shop_events", "products", "scope_customers", *outputs.HISTORIES)


def _ingest_received_events(
    inputs: Inputs, run: Warehouse, prev_day: str | None, day: str
) -> DataFrame:
    """Ingest events received after `prev_day` and through `day`, and return the accepted ones."""
    table = run[outputs.EVENTS.accepted]
    received_at = F.col("received_at")
    if not table.exists():
        events = inputs["shop_events"].filter(
            received_at < utc_midnight(Days.only(day).end)
        )
        if prev_day is not None:
            events = events.filter(received_at >= utc_midnight(Days.only(prev_day).end))
        ingest_events(inputs.replacing(shop_events=events), run)
    return table.read()


def _apply_delivery(
    inputs: Inputs,
    warehouse: Warehouse,
    prev_day: str | None,
    day: str,
    tables: RunningTables,
) -> None:
    events = _ingest_received_events(inputs, warehouse.for_date(day), prev_day, day)
    branded = filter_valid_events(events, PRODUCT_EVENTS).filter("brd_id IS NOT NULL")
    by_category = daily_counts.daily_cust_category(events, has_copies=False)
    by_product = daily_counts.daily_cust_product(events, has_copies=False)

    def append_history(name: str, counts: DataFrame) -> DataFrame:
        """Append to a history table, and return the rows not yet applied to the features."""
        history = warehouse[outputs.HISTORIES[name]]
        history.append(inputs[name], "history")
        history.append(counts, day)
        return history.read() if prev_day is None else history.change(day)

    _, category_views, product_views = run_in_parallel(
        inputs.spark,
        partial(
            append_history, "daily_cust_brand", daily_counts.count_actions(branded)
        ),
        partial(append_history, "daily_sect_view_cnt", by_category),
        partial(append_history, "daily_prd_view_cnt", by_product),
    )
    deliver_views(inputs, warehouse, day, category_views, product_views, tables)


def update_from_log(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: str | date,
    tables: RunningTables = RunningTables(),
) -> None:
    """Update the history tables and features with events received through a complete UTC day.

    The first delivery also bootstraps the three history tables from the inputs. An interrupted
    delivery is completed first, and rerunning an already processed day is a no-op.
    """
    day = parse_date(target_date).isoformat()
    inputs.require(*DELIVERY_INPUTS)
    if warehouse[outputs.COUNTED_VIEWS].exists():
        raise ValueError(
            "these running features are fed from the daily tables, not from the log"
        )
    started_dir, finished_dir = (
        warehouse.root / "deliveries" / state for state in ("begun", "finished")
    )
    days = [
        name.removesuffix(".json")
        for name in started_dir.names()
        if name.endswith(".json")
    ]
    if not days or days[-1] < day:
        (started_dir / f"{day}.json").write_record({"received_through": day})
        days.append(day)
    finished_markers = finished_dir.names()
    for prev_day, delivery_day in zip([None, *days], days):
        if f"{delivery_day}.json" not in finished_markers:
            _apply_delivery(inputs, warehouse, prev_day, delivery_day, tables)
            (finished_dir / f"{delivery_day}.json").write_record(
                {"received_after": prev_day}
            )


def run_daily_loop(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: str | date,
    settings: BatchSettings = BatchSettings(),
    tables: RunningTables = RunningTables(),
) -> None:
    """Run `update_from_log`, then the daily batch on the updated history and features."""
    inputs.require(*DELIVERY_INPUTS, *BATCH_INPUTS)
    update_from_log(inputs, warehouse, target_date, tables)
    history = warehouse[outputs.HISTORIES["daily_cust_brand"]].read()
    batch_inputs = inputs.replacing(daily_cust_brand=history)
    run_daily_batch(
        batch_inputs, warehouse, target_date, settings=replace(settings, refreshed=True)
    )
