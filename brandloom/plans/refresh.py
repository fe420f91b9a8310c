"""Jobs that update features incrementally from batches of daily rows, without rescanning history.

Each batch has an ID, such as its date; the first batch is the full history. Updates are
idempotent: replaying a batch or retrying it after a failure never double-counts. Shuffle and
write volume scale with the size of the batch, not the size of the stored state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import Days
from brandloom.operators import features
from brandloom.operators.layout import FeatureLayout
from brandloom.plans.change_feeds import apply_differences
from brandloom.plans.features import (
    FEATURE_INPUTS,
    RunningTables,
    serve_incremental_features,
)
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import staged, staging
from brandloom.sources.tables import Warehouse


def _scope_digest(scope: DataFrame) -> str:
    return str(
        scope.selectExpr("sum(CAST(xxhash64(userid) AS DECIMAL(38)))").first()[0]
    )


def _customers_with_scope_changes(
    scope: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return the pcids that are in scope without features, or out of scope with features."""
    in_scope = scope.selectExpr("userid AS pcid", "true AS served")
    grouped = in_scope.union(features_df.selectExpr("pcid", "false")).groupBy("pcid")
    return (
        grouped.agg(F.expr("min(served) = max(served) AS moved"))
        .filter("moved")
        .select("pcid")
    )


def refresh_customer_features(
    warehouse: Warehouse,
    batch_id: str,
    category_views: DataFrame,
    scope: DataFrame,
    tables: RunningTables = RunningTables(),
) -> FeatureLayout:
    """Add category views to the running totals, update the affected features, and return
    the resulting layout.

    Totals are kept for all customers, because the scope can change from day to day. Features
    are recomputed only for customers who have new views or who entered or left the scope.
    A new category changes the feature indices and triggers a full recompute.
    """
    totals = warehouse[outputs.CATEGORY_TOTALS]
    categories = warehouse[outputs.KNOWN_CATEGORIES]
    totals.append(features.category_totals(category_views), batch_id)
    synced_version = categories.notes().get("totals", 0)
    if synced_version < totals.version:
        changed_categories = (
            totals.changes_since(synced_version).select("sect_b_cd").distinct()
        )
        categories.append(
            changed_categories, str(totals.version), totals=totals.version
        )
    layout = FeatureLayout.of(categories.read())
    table = warehouse[tables.customers]
    previous_metadata = table.notes()
    metadata = {
        "totals": totals.version,
        "layout": layout.digest,
        "scope": _scope_digest(scope),
    }
    if previous_metadata == metadata:
        return layout

    with staging() as stage:
        affected = None
        if previous_metadata.get("layout") == layout.digest:
            affected = totals.changes_since(previous_metadata["totals"]).select("pcid")
            if previous_metadata["scope"] != metadata["scope"]:
                affected = stage(
                    affected.union(_customers_with_scope_changes(scope, table.read()))
                )
        features_df = features.customer_features(totals.read(affected), scope, layout)
        feed = warehouse[outputs.change_feed(table.spec)]
        apply_differences(table, feed, features_df, batch_id, affected, **metadata)
    return layout


def add_new_visitors(
    warehouse: Warehouse, batch_id: str, product_views: DataFrame, products: DataFrame
) -> None:
    """Store and count a batch's first-time visitors for each brand and category."""
    seen = warehouse[outputs.KNOWN_VISITORS]
    counts = warehouse[outputs.VISITOR_COUNTS]
    if not seen.has(batch_id):
        visits = features.brand_visits(
            product_views.filter("pcid IS NOT NULL"), products
        ).distinct()
        if seen.exists():
            with staged(visits) as batch:
                seen.append(
                    batch.join(seen.read(batch), batch.columns, "left_anti"), batch_id
                )
        else:
            seen.append(visits, batch_id)
    for pending_id in seen.change_ids()[counts.version :]:
        grouped = seen.change(pending_id).groupBy("brd_id", "cate1")
        counts.append(grouped.agg(F.count("*").alias("visitors")), pending_id)


def refresh_brand_features(
    warehouse: Warehouse,
    batch_id: str,
    layout: FeatureLayout,
    tables: RunningTables = RunningTables(),
) -> None:
    """Update brand features from the (brand, category) counts written by `add_new_visitors`."""
    counts = warehouse[outputs.VISITOR_COUNTS]
    table = warehouse[tables.brands]
    metadata = {"counts": counts.version, "layout": layout.digest}
    if table.notes() != metadata:
        features_df = features.brand_features(counts.read(), layout)
        feed = warehouse[outputs.change_feed(table.spec)]
        apply_differences(table, feed, features_df, batch_id, **metadata)


def deliver_views(
    inputs: Inputs,
    warehouse: Warehouse,
    batch_id: str,
    category_views: DataFrame,
    product_views: DataFrame,
    tables: RunningTables = RunningTables(),
) -> None:
    """Update customer and brand features, and pin the new versions for training and re-ranking."""
    scope, products = inputs.require("scope_customers", "products")
    layout, _ = run_in_parallel(
        inputs.spark,
        lambda: refresh_customer_features(
            warehouse, batch_id, category_views, scope, tables
        ),
        lambda: add_new_visitors(warehouse, batch_id, product_views, products),
    )
    refresh_brand_features(warehouse, batch_id, layout, tables)
    serve_incremental_features(warehouse, layout, tables)


def refresh_features(
    inputs: Inputs,
    warehouse: Warehouse,
    days: Days,
    tables: RunningTables = RunningTables(),
) -> None:
    """Incrementally update the features from the daily tables for the given date range.

    Any day can be reprocessed, for example to pick up late-arriving rows. Each day's
    contribution so far is stored, and only the delta is applied.
    """
    category_views, _, product_views, _ = inputs.require(*FEATURE_INPUTS)
    processed = warehouse[outputs.COUNTED_VIEWS]
    totals = warehouse[outputs.CATEGORY_TOTALS]
    if (warehouse.root / "deliveries").exists():
        raise ValueError(
            "these running features are fed from the log, not from the daily tables"
        )
    for pending_id in sorted({*processed.change_ids()} - {*totals.change_ids()}):
        totals.append(
            features.category_totals(processed.change(pending_id)), pending_id
        )

    keys = processed.spec.keys
    in_range = days.holds_dt()
    current = category_views.filter(in_range).selectExpr(
        *keys, "view_cnt", "1L AS row_cnt"
    )
    reversals = (
        processed.read().filter(in_range).selectExpr(*keys, "-view_cnt", "-row_cnt")
    )
    sums = (F.sum(name).alias(name) for name in ("view_cnt", "row_cnt"))
    delta = (
        current.union(reversals)
        .groupBy(*keys)
        .agg(*sums)
        .filter("view_cnt != 0 OR row_cnt != 0")
    )
    batch_id = f"{days.first}_{days.last}_{processed.version + 1}"
    processed.append(delta, batch_id)
    visits = product_views.filter(in_range)
    deliver_views(
        inputs, warehouse, batch_id, processed.change(batch_id), visits, tables
    )
