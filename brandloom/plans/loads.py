"""Jobs that load the raw clickstream log into tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import Days, utc_midnight, to_dt
from brandloom.operators import daily_counts
from brandloom.operators.events import validate_events
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import staged
from brandloom.sources.tables import TableSpec, Warehouse

MODES = ("all", "day")


@dataclass(frozen=True)
class DailyLoad:
    """A daily load's target table, aggregation function and required lookup tables."""

    table: TableSpec
    count: Callable[..., DataFrame]
    lookups: tuple[str, ...] = ()


DAILY_LOADS = {
    "cust_brand": DailyLoad(
        outputs.DAILY_CUST_BRAND, daily_counts.daily_cust_brand, ("products",)
    ),
    "brand": DailyLoad(outputs.DAILY_BRAND, daily_counts.daily_brand, ("products",)),
    "cust_category": DailyLoad(
        outputs.DAILY_CUST_CATEGORY, daily_counts.daily_cust_category
    ),
    "cust_product": DailyLoad(
        outputs.DAILY_CUST_PRODUCT, daily_counts.daily_cust_product
    ),
}


def ingest_events(
    inputs: Inputs, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Write deduplicated events to the accepted and quarantine tables, and return both.

    Overwrites all days, or only the given `days` plus the events with a null timestamp.
    """
    events, products = inputs.require("shop_events", "products")
    partitions = None
    if days is not None:
        partitions = [to_dt(day) for day in days.dates()]
        events = events.filter(days.holds_instant("event_ts") | F.isnull("event_ts"))
    return outputs.EVENTS.store(
        warehouse, validate_events(events, products, by_day=True), partitions
    )


def days_to_load(
    mode: str, start_date: str | date | None, target_date: str | date
) -> Days:
    """Return the start through target dates for mode 'all', or only the target date for 'day'."""
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {MODES}, not {mode!r}")
    if mode == "all" and start_date is None:
        raise ValueError("mode 'all' needs a start date")
    return Days.between(start_date if mode == "all" else target_date, target_date)


def load_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    kind: str,
    mode: str,
    target_date: str | date,
    start_date: str | date | None = None,
    output_table: str | None = None,
    received_before: str | date | None = None,
) -> DataFrame:
    """Run one of `DAILY_LOADS`, overwrite only the selected date partitions, and return the table.

    `received_before` reproduces a load as it would have run at the start of that day (UTC).
    """
    load = DAILY_LOADS[kind]
    days = days_to_load(mode, start_date, target_date)
    events, *lookups = inputs.require("shop_events", *load.lookups)
    events = events.filter(days.holds_instant("event_ts"))
    if received_before is not None:
        events = events.filter(F.col("received_at") < utc_midnight(received_before))
    table = warehouse[replace(load.table, name=output_table or load.table.name)]
    table.replace_partitions(load.count(events, *lookups), map(to_dt, days.dates()))
    return table.read()


def merge_log_into_history(
    inputs: Inputs, warehouse: Warehouse, days: Days
) -> DataFrame:
    """Merge the event counts for `days` into a stored copy of the customer-brand history.

    The copy is created on the first run. The log must contain all events since the history ended.
    """
    history, events, products = inputs.require(
        "daily_cust_brand", "shop_events", "products"
    )
    table = warehouse[outputs.CUST_BRAND_HISTORY]
    if not table.exists():
        table.write(daily_counts.consolidate_history(history))
    counts = daily_counts.daily_cust_brand(
        events.filter(days.holds_instant("event_ts")), products
    )
    with staged(counts) as updates:
        table.merge(updates, daily_counts.add_log_counts)
    merged_df = table.read().select(
        "dt", "pcid", "brd_id", *daily_counts.ACTIONS, "origin"
    )
    # dt is never null, but Spark reads an empty-string partition value back as null.
    return merged_df.fillna("", "dt")
