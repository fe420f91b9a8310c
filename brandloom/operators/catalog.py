"""Build the brand catalog and filter rows by catalog or customer scope."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.joins import look_up


def build_brand_catalog(deal_items: DataFrame, brand_info: DataFrame) -> DataFrame:
    """Return `brand`, `brd_nm` and `cnt` (deal item count) for each named brand that has items.

    A brand with multiple distinct names has one row per name.
    """
    item_counts = deal_items.groupBy(F.col("brd_id").alias("brand")).agg(
        F.count("*").alias("cnt")
    )
    brand_names = brand_info.selectExpr("brand_cd AS brand", "brand_nm AS brd_nm")
    return (
        brand_names.filter("brd_nm IS NOT NULL").distinct().join(item_counts, "brand")
    )


def deduplicate_brands(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog, keeping each brand's first name in code point order."""
    return catalog.groupBy("brand", "cnt").agg(F.min("brd_nm").alias("brd_nm"))


def filter_in_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose `brand` is in the catalog. Brands with multiple names don't duplicate rows."""
    return look_up(df, catalog.select("brand"), "brand", "left_semi")


def filter_in_scope(df: DataFrame, scope: DataFrame, customer_col: str) -> DataFrame:
    """Keep rows for customers in `scope`. Repeated scope entries don't duplicate rows."""
    # Spark would push a semi join below the aggregation that produced `df`. If it then didn't
    # broadcast the scope, all of a crawler's raw rows would be shuffled into one task.
    return df.join(
        scope.selectExpr(f"userid AS {customer_col}").distinct(), customer_col
    )
