"""Jobs that publish the long-term recall (candidate generation) lists."""

from datetime import date

from pyspark.sql import Column, DataFrame

from brandloom.functions.days import Days
from brandloom.operators import recall
from brandloom.operators.catalog import build_brand_catalog
from brandloom.plans.change_feeds import apply_differences
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import materialize
from brandloom.sources.tables import Warehouse

RECALL_INPUTS = ("daily_cust_brand", "scope_customers")
CATALOG_INPUTS = ("deal_items", "brand_info")


def current_catalog(inputs: Inputs) -> DataFrame:
    """Build and materialize the brand catalog so Spark knows its size and can broadcast it."""
    return materialize(build_brand_catalog(*inputs.require(*CATALOG_INPUTS)))


def recalled_brands(
    inputs: Inputs, date_filter: Column | None = None, undefined_as_zero: bool = False
) -> DataFrame:
    """Return each in-scope customer's top brands, over all days or those matching `date_filter`."""
    counts, scope = inputs.require(*RECALL_INPUTS)
    totals = recall.brand_totals(
        counts if date_filter is None else counts.filter(date_filter), scope
    )
    return recall.top_brands(totals, undefined_as_zero=undefined_as_zero)


def publish_recall_lists(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return recall_lists, computed over the full history."""
    inputs.require(*RECALL_INPUTS, *CATALOG_INPUTS)
    recall_df = recall.recall_lists(recalled_brands(inputs), current_catalog(inputs))
    return warehouse[outputs.RECALL_LISTS].overwrite(recall_df)


def update_window_lists(
    inputs: Inputs, warehouse: Warehouse, catalog: DataFrame, target_date: str | date
) -> None:
    """Update the rolling seven-day lists to `target_date`, and write a change feed for serving.

    The first run writes only the lists, which the serving layer reads as an initial full load.
    """
    window = Days.ending(target_date)
    recall_df = recall.recall_lists(recalled_brands(inputs, window.holds_dt()), catalog)
    table = warehouse[outputs.WINDOW_RECALL_LISTS]
    feed = warehouse[outputs.WINDOW_RECALL_CHANGES]
    apply_differences(table, feed, recall_df, window.last.isoformat())
