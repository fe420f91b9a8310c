"""Join customer and brand features onto customer-brand pairs.

Pairs are rows of userid and brand. For packed input, such as a candidate list, callers pass an
`unpack` function. It runs after the customer features are joined, so that one row per list is
shuffled rather than one per pair.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandloom.functions.sparse_text import share_map
from brandloom.operators.joins import look_up
from brandloom.operators.layout import FeatureLayout

Unpack = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FeatureSet:
    """Customer features (pcid, feat1, feat2) and brand features (brd_id, ...) sharing a layout.

    Both should be read from storage, so that Spark has size statistics when planning joins.
    For time-varying features, `versioned_by` lists extra join keys that pairs must also match.
    """

    layout: FeatureLayout
    customers: DataFrame
    brands: DataFrame
    versioned_by: tuple[str, ...] = ()


def as_given(pairs: DataFrame) -> DataFrame:
    """Return `pairs` unchanged; the no-op `unpack` for input that has one row per pair."""
    return pairs


def with_pair_value(
    pairs: DataFrame,
    features: FeatureSet,
    parse_features: Callable[[str], Column],
    value_expr: Column,
    unpack: Unpack = as_given,
    how: str = "inner",
) -> DataFrame:
    """Add `is_match` (customer and brand share a strong category) and the column `value_expr`.

    `parse_features` converts feature text into `of_customer` and `of_brand`, which `value_expr`
    reads. Pairs missing either side's features are dropped, or kept with nulls if `how="left"`.
    """
    version_cols = features.versioned_by
    customers = features.customers.selectExpr(
        "pcid AS userid", "feat1", "feat2 AS customer_strong", *version_cols
    )
    brands = features.brands.select(
        F.col("brd_id").alias("brand"),
        parse_features("feat1").alias("of_brand"),
        F.col("feat2").alias("brand_strong"),
        *version_cols,
    )
    with_customer = look_up(pairs, customers, "userid", how, version_cols)
    with_customer = with_customer.withColumn("of_customer", parse_features("feat1"))
    joined = look_up(unpack(with_customer), brands, "brand", how, version_cols)
    joined = joined.withColumn(
        "is_match", F.arrays_overlap("customer_strong", "brand_strong")
    )
    return joined.select(*unpack(pairs).columns, "is_match", value_expr)


def with_lines(
    pairs: DataFrame,
    features: FeatureSet,
    unpack: Unpack = as_given,
    how: str = "inner",
) -> DataFrame:
    """Add `is_match` and `line`, the model's input as sparse text."""
    match_flag = f"if(is_match, ' {features.layout.match_index}:1', '')"
    line = F.expr(f"concat(of_customer, ' ', of_brand, {match_flag}) AS line")
    return with_pair_value(pairs, features, F.col, line, unpack, how)


def with_affinity(
    pairs: DataFrame, features: FeatureSet, unpack: Unpack = as_given
) -> DataFrame:
    """Add `is_match` and `score`, the dot product of the customer's and brand's category shares,
    as an exact decimal.
    """
    customer_share = (
        f"coalesce(of_customer[own.key - {features.layout.brand_offset}], 0)"
    )
    dot_product = f"""aggregate(map_entries(of_brand), 0L,
                            (total, own) -> total + own.value * {customer_share})"""
    score = F.expr(f"CAST({dot_product} * 0.0001 AS DECIMAL(18, 4)) AS score")
    return with_pair_value(pairs, features, share_map, score, unpack)
