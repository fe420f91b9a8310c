"""Approximate visitor counts and dwell quantiles."""

from pyspark.sql import DataFrame, SparkSession

from brandloom.functions.days import Days
from brandloom.operators import sketches
from brandloom.operators.features import brand_visits
from brandloom.plans.features import BRAND_FEATURE_INPUTS
from brandloom.plans.profiles import store_visitor_sketches
from brandloom.queries.dates import HISTORY_END
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse


def brand_category_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per brand and category without shuffling visitor IDs."""
    inputs = Inputs.from_folder(spark, data_dir)
    return sketches.estimate_visitors(
        brand_visits(*inputs.require(*BRAND_FEATURE_INPUTS))
    )


def brand_reach_approx(
    spark: SparkSession, data_dir: str, target_date: str = HISTORY_END
) -> DataFrame:
    """Estimate visitors per brand over the last 7, 30 and 180 days from stored daily sketches."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    date_range = Days.ending(target_date, max(sketches.REACH_SPANS))
    return sketches.brand_reach(
        store_visitor_sketches(inputs, warehouse, date_range), target_date
    )


def brand_dwell_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper quantiles of page dwell per brand to detect pages left open."""
    inputs = Inputs.from_folder(spark, data_dir)
    return sketches.dwell_quantiles(*inputs.require("shop_events", "products"))
