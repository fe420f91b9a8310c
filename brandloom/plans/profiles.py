"""Jobs that publish long-term profile attributes, labels and visitor sketches."""

from pyspark.sql import DataFrame

from brandloom.functions.days import Days, to_dt
from brandloom.operators import profiles
from brandloom.operators.sketches import daily_visitor_sketches
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import materialize
from brandloom.sources.tables import Warehouse

PROFILE_INPUTS = ("daily_sect_view_cnt", "daily_cust_brand", "shop_events", "products")


def publish_customer_profiles(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite customer_profiles with per-category click ratios and purchase amount."""
    df = profiles.customer_profiles(
        *inputs.require("daily_sect_view_cnt", "shop_events")
    )
    return warehouse[outputs.CUSTOMER_PROFILES].overwrite(df)


def publish_brand_profiles(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite brand_profiles with viewers, cart additions, buyers and order amount."""
    df = profiles.brand_profiles(
        *inputs.require("daily_cust_brand", "shop_events", "products")
    )
    return warehouse[outputs.BRAND_PROFILES].overwrite(df)


def publish_labels(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Write labels in the brand_target schema; return them with their underlying click counts."""
    labels = materialize(profiles.preference_labels(inputs["daily_cust_brand"]))
    warehouse[outputs.PREFERENCE_LABELS].write(labels)
    return labels


def store_visitor_sketches(
    inputs: Inputs, warehouse: Warehouse, days: Days
) -> DataFrame:
    """Overwrite the per-brand visitor sketches for `days`, and return the full sketch table."""
    views, products = inputs.require("daily_prd_view_cnt", "products")
    table = warehouse[outputs.VISITOR_SKETCHES]
    sketches = daily_visitor_sketches(views.filter(days.holds_dt()), products)
    table.replace_partitions(sketches, map(to_dt, days.dates()))
    return table.read()
