"""Category shares of customers and brands, and their encoding as sparse features.

Shares stay in long format, one row per entity and category, so a window or list over
one entity holds at most one row per category.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.functions import hundredths
from brandloom.operators.catalog import filter_in_scope
from brandloom.operators.joins import look_up
from brandloom.operators.layout import FeatureLayout
from brandloom.operators.totals import sum_within

# Minimum rounded share, in hundredths, for a category to count as strong.
STRONG_SHARE_THRESHOLD = 10


def with_shares(
    counts: DataFrame, entity_key: str | list[str], count_col: str
) -> DataFrame:
    """Add the entity's `total` and each row's `share` in hundredths (null if the total is 0)."""
    with_total = counts.withColumn(
        "total", F.sum(count_col).over(Window.partitionBy(entity_key))
    )
    return with_total.withColumn(
        "share", hundredths.percent_half_even(count_col, "total")
    )


def category_totals(category_views: DataFrame) -> DataFrame:
    """Sum `view_cnt` over all days per pcid and sect_b_cd."""
    views = category_views.filter("sect_b_cd IS NOT NULL")
    return sum_within(
        views.select("pcid", "sect_b_cd", "view_cnt"), "pcid", "sect_b_cd"
    )


def _served_shares(totals: DataFrame, scope: DataFrame) -> DataFrame:
    valid_totals = totals.filter("view_cnt IS NOT NULL").withColumnRenamed(
        "sect_b_cd", "cate1"
    )
    return with_shares(filter_in_scope(valid_totals, scope, "pcid"), "pcid", "view_cnt")


def customer_shares(totals: DataFrame, scope: DataFrame) -> DataFrame:
    """Return pcid, cate1, view_cnt, total, share and strong from `category_totals` output."""
    return _served_shares(totals, scope).select(
        "pcid",
        "cate1",
        "view_cnt",
        "total",
        hundredths.hundredths_to_number("share").alias("share"),
        F.expr(f"coalesce(share >= {STRONG_SHARE_THRESHOLD}, false) AS strong"),
    )


def share_lists(totals: DataFrame) -> DataFrame:
    """Return each pcid's `total` and arrays of its `categories` with a positive share, their
    `shares`, and its `strong` categories.
    """
    entries = F.expr(
        "sort_array(collect_list(if(share > 0, struct(sect_b_cd, share), NULL))) AS kept"
    )
    return (
        with_shares(totals, "pcid", "view_cnt")
        .groupBy("pcid", "total")
        .agg(entries)
        .selectExpr(
            "pcid",
            "total",
            "kept.sect_b_cd AS categories",
            "transform(kept.share, share -> share / 100) AS shares",
            f"filter(kept, entry -> entry.share >= {STRONG_SHARE_THRESHOLD}).sect_b_cd AS strong",
        )
    )


def share_matrix(shares: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Pivot `customer_shares` to pcid, total and one column per category code, 0 if missing."""
    by_code = F.expr("map_from_entries(collect_list(struct(cate1, share))) AS by_code")
    columns = (f"coalesce(by_code[{code}L], 0D) AS `{code}`" for code in codes)
    return (
        shares.groupBy("pcid", "total")
        .agg(by_code)
        .selectExpr("pcid", "total", *columns)
    )


def brand_visits(
    product_views: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Return brd_id, cate1, pcid and `columns` for views of products with a brand and category."""
    valid_products = products.filter("brd_id IS NOT NULL AND cate1 IS NOT NULL")
    return look_up(product_views, valid_products, "prd_id").select(
        "brd_id", "cate1", "pcid", *columns
    )


def count_visitors(visits: DataFrame) -> DataFrame:
    """Return the exact distinct customer count, as `visitors`, per brd_id and cate1."""
    return visits.groupBy("brd_id", "cate1").agg(
        F.count_distinct("pcid").alias("visitors")
    )


def brand_shares(visitors: DataFrame, categories: DataFrame) -> DataFrame:
    """Flag `count_visitors` rows in `categories` as `indexed` and add the `share` among those."""
    flagged = visitors.join(
        categories.selectExpr("cate1", "true AS indexed"), "cate1", "left"
    )
    flagged = flagged.withColumn("counted", F.expr("if(indexed, visitors, NULL)"))
    return with_shares(flagged, "brd_id", "counted").select(
        "brd_id",
        "cate1",
        "visitors",
        F.expr("coalesce(indexed, false) AS indexed"),
        hundredths.hundredths_to_number("share").alias("share"),
    )


def encode_shares(shares: DataFrame, keys: Sequence[str], offset: int) -> DataFrame:
    """Encode each key's positive shares as `feat1` and its strong categories as `feat2`."""
    text = F.concat_ws(
        ":", F.expr(f"cat_id + {offset}"), hundredths.format_hundredths("share")
    )
    entry = F.when(F.col("share") > 0, F.struct("cat_id", "share", text.alias("text")))
    grouped = shares.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped.selectExpr(
        *keys,
        "array_join(entries.text, ' ') AS feat1",
        f"filter(entries, entry -> entry.share >= {STRONG_SHARE_THRESHOLD}).cat_id AS feat2",
    )


def _encode(shares: DataFrame, entity_key: str, offset: int) -> DataFrame:
    return encode_shares(shares.filter("share > 0"), [entity_key], offset)


def customer_features(
    totals: DataFrame, scope: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Build `feat1` (view shares as sparse text) and `feat2` (strong category indices) for each
    in-scope pcid. Customers with no positive share are omitted.
    """
    return _encode(
        look_up(_served_shares(totals, scope), layout.numbering, "cate1"), "pcid", 0
    )


def brand_features(visitors: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Build `feat1` and `feat2` per brd_id from visitor shares over the layout's categories."""
    shares = with_shares(visitors.join(layout.numbering, "cate1"), "brd_id", "visitors")
    return _encode(shares, "brd_id", layout.brand_offset)
