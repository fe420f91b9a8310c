"""Feature index layout of the model's input vector."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from brandloom.operators.ordering import number_dimension

MAX_LISTED_CATEGORIES = 100_000


def known_categories(category_views: DataFrame) -> DataFrame:
    """Return the distinct top-level categories in the page views, as `cate1`."""
    return (
        category_views.selectExpr("sect_b_cd AS cate1")
        .filter("cate1 IS NOT NULL")
        .distinct()
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Vector layout for n categories, indexed by ascending code in `numbering` (cate1, cat_id).

    0 .. n-1    the customer's share of each category
    n .. 2n-1   the brand's share of each category
    2n          unused
    2n+1        1 if customer and brand share a strong category
    """

    numbering: DataFrame
    categories: int

    @classmethod
    def of(cls, category_views: DataFrame) -> FeatureLayout:
        """Build a layout from every sect_b_cd present, regardless of customer or view count."""
        return cls(
            *number_dimension(known_categories(category_views), ["cate1"], "cat_id")
        )

    @property
    def brand_offset(self) -> int:
        return self.categories

    @property
    def match_index(self) -> int:
        return 2 * self.categories + 1

    @property
    def width(self) -> int:
        return self.match_index + 1

    @cached_property
    def digest(self) -> str:
        """Fingerprint that distinguishes category mappings, even those of the same size."""
        checksum = self.numbering.selectExpr("bit_xor(xxhash64(cate1))").collect()[0][0]
        return f"{self.categories}:{checksum}"

    def offsets(self) -> DataFrame:
        """Return one row with the offsets of the customer block, brand block and match flag."""
        return self.numbering.sparkSession.sql(
            f"SELECT 0L AS pcid_emb, {self.brand_offset}L AS brand_emb, "
            f"{self.match_index}L AS ismatch"
        )

    def codes(self) -> tuple[int, ...]:
        """Return the sorted category codes, for naming model features or wide-table columns."""
        if self.categories > MAX_LISTED_CATEGORIES:
            raise ValueError(
                f"{self.categories} large categories are too many for one vector"
            )
        return tuple(sorted(row.cate1 for row in self.numbering.collect()))
