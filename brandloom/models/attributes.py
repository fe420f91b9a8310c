"""Long-term customer and brand attributes as additional features for the preference model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.joins import look_up
from brandloom.operators.pairs import FeatureSet
from brandloom.sources.scratch import materialize

CUSTOMER_ATTRIBUTES = ("purchase_amt",)
BRAND_ATTRIBUTES = ("viewers", "cart_cnt", "buyers", "ord_amt")
ATTRIBUTES = CUSTOMER_ATTRIBUTES + BRAND_ATTRIBUTES

# Standard deviations per scaled unit, so attributes are on a similar scale to the share features.
_NUM_STDDEVS = 4


def _signed_log(col_name: str) -> str:
    return f"signum({col_name}) * log1p(abs(double({col_name})))"


def _join_profiles(
    df: DataFrame, profiles: DataFrame, join_key: str, attribute_cols: Sequence[str]
) -> DataFrame:
    return look_up(
        df, profiles.select(join_key, *attribute_cols), join_key, "left"
    ).fillna(0, list(attribute_cols))


def with_attributes(
    df: DataFrame, customers: DataFrame, brands: DataFrame
) -> DataFrame:
    """Join the unscaled attributes on pcid and brand, defaulting to 0 for missing profiles."""
    df = _join_profiles(df, customers, "pcid", CUSTOMER_ATTRIBUTES)
    return _join_profiles(
        df, brands.withColumnRenamed("brd_id", "brand"), "brand", BRAND_ATTRIBUTES
    )


@dataclass(frozen=True)
class AttributeScaling:
    """Standardizes attributes after a signed log transform, which compresses long tails and keeps
    refunds negative. Attribute feature indices start at `first_index`.
    """

    first_index: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, first_index: int) -> AttributeScaling:
        """Fit the scaling on a DataFrame with all attribute columns. Pass training rows only."""
        # Six decimals are enough, and mask floating-point differences from task completion order.
        agg_exprs = [
            f"round({agg_func}({_signed_log(name)}), 6) AS {agg_func}_{name}"
            for name in ATTRIBUTES
            for agg_func in ("avg", "stddev_pop")
        ]
        stats = train_df.selectExpr(*agg_exprs).first()
        means = {name: stats[f"avg_{name}"] or 0.0 for name in ATTRIBUTES}
        stddevs = {name: stats[f"stddev_pop_{name}"] or 1.0 for name in ATTRIBUTES}
        return cls(first_index, means, stddevs)

    def extend(
        self, df: DataFrame, text: str, attribute_cols: Sequence[str] = ATTRIBUTES
    ) -> DataFrame:
        """Scale `attribute_cols` and append them to the sparse text column `text`."""
        entries = (
            f"' {self.first_index + ATTRIBUTES.index(name)}:', string(({_signed_log(name)} "
            f"- {self.means[name]}D) / {_NUM_STDDEVS * self.deviations[name]}D)"
            for name in attribute_cols
        )
        return df.withColumn(text, F.expr(f"concat({text}, {', '.join(entries)})"))

    def extend_features(
        self, features: FeatureSet, customers: DataFrame, brands: DataFrame
    ) -> FeatureSet:
        """Add scaled profile attributes to `features`, for scoring with a model that uses them."""
        customers = _join_profiles(
            features.customers, customers, "pcid", CUSTOMER_ATTRIBUTES
        )
        brands = _join_profiles(features.brands, brands, "brd_id", BRAND_ATTRIBUTES)
        customers = self.extend(customers, "feat1", CUSTOMER_ATTRIBUTES).drop(
            *CUSTOMER_ATTRIBUTES
        )
        brands = self.extend(brands, "feat1", BRAND_ATTRIBUTES).drop(*BRAND_ATTRIBUTES)
        return FeatureSet(features.layout, materialize(customers), materialize(brands))
