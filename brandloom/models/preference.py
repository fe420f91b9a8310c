"""The preference model: a second-order factorization machine (Rendle, 2010).

raw score = intercept + sum of w[i] x[i] + sum over i < j of (v[i] . v[j]) x[i] x[j]

The score decomposes into a customer term, a brand term, and a dot product of their pooled
factors. These are precomputed once per customer and brand, so scoring a pair takes a few
multiplications in the JVM regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.models.arrays import flatten_list_array, matrix_to_list_array, to_matrix
from brandloom.models.best_brands import BRANDS_PER_TASK, best_brands, dot_products
from brandloom.operators.layout import MAX_LISTED_CATEGORIES, FeatureLayout
from brandloom.operators.pairs import FeatureSet, Unpack, as_given, with_pair_value

MAX_FEATURES = 3 * MAX_LISTED_CATEGORIES
_INIT_SCALE = 0.05


def parse_entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse non-empty sparse feature strings into row offsets, feature indices and values."""
    tokens = pc.split_pattern(pc.replace_substring(texts, ":", " "), " ")
    numbers = tokens.values.cast(pa.float64()).to_numpy()
    return tokens.offsets.to_numpy() // 2, numbers[::2].astype(np.int32), numbers[1::2]


def forward_pass(
    parameters: np.ndarray, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's score without the intercept, and its pooled factors (one column per row)."""
    # Per factor, the pairwise interactions sum to ((sum of v x)^2 - sum of (v x)^2) / 2.
    terms = parameters.take(indices, axis=1) * values
    terms[0] -= 0.5 * sum(terms[1:] ** 2)
    sums = np.add.reduceat(terms, offsets[:-1], axis=1)
    return sums[0] + 0.5 * sum(sums[1:] ** 2), sums[1:]


def sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def _encode_strong_categories(
    table: pa.Table | pa.RecordBatch, categories: np.ndarray
) -> np.ndarray:
    """Multi-hot encode each row's strong categories against `categories`, which must be sorted."""
    row_idx, strong_codes = flatten_list_array(table["feat2"])
    is_known = np.isin(strong_codes.to_numpy(), categories)
    matrix = np.zeros((table.num_rows, len(categories)), np.float32)
    matrix[
        row_idx[is_known],
        np.searchsorted(categories, strong_codes.to_numpy()[is_known]),
    ] = 1
    return matrix


def _make_brand_scorer(brands: pa.Table):
    brand_summaries = np.ascontiguousarray(to_matrix(brands["summary"]).T)
    categories = np.unique(pc.list_flatten(brands["feat2"]).to_numpy())
    brand_multi_hot = _encode_strong_categories(brands, categories).T

    def score_batch(customers: pa.RecordBatch) -> np.ndarray:
        customer_summaries = to_matrix(customers["summary"])
        is_match = (
            _encode_strong_categories(customers, categories) @ brand_multi_hot > 0
        )
        scores = dot_products(customer_summaries[:, 2:], brand_summaries[2:])
        scores += np.add.outer(customer_summaries[:, 0], brand_summaries[0])
        scores += np.add.outer(customer_summaries[:, 1], brand_summaries[1]) * is_match
        return scores

    return score_batch


@dataclass(frozen=True, eq=False)
class PreferenceModel:
    """`parameters` has one column per feature and a final column for the intercept (index -1).
    The first row holds the weights and the remaining rows hold the factors. `categories` are
    the category codes of the feature layout the model was built for.
    """

    categories: tuple[int, ...]
    parameters: np.ndarray

    @property
    def width(self) -> int:
        """The number of features."""
        return self.parameters.shape[1] - 1

    @classmethod
    def untrained(
        cls, categories: Sequence[int], factors: int, seed: int, num_attributes: int = 0
    ) -> PreferenceModel:
        """Initialize zero weights and small random factors; attributes follow the match flag."""
        num_features = 2 * len(categories) + 2 + num_attributes
        parameters = np.zeros((1 + factors, num_features + 1))
        parameters[1:, :-1] = np.random.default_rng(seed).normal(
            0, 1, (factors, num_features)
        )
        return cls(tuple(categories), _INIT_SCALE * parameters)

    @classmethod
    def from_rows(
        cls, df: DataFrame, categories: Sequence[int] | None = None
    ) -> PreferenceModel:
        """Load and validate a model from the feature_index, weight and factors columns.

        Pass `categories` for externally produced tables that lack the block and cate1 columns.
        """
        table = df.limit(MAX_FEATURES + 1).toArrow().sort_by("feature_index")
        if categories is None:
            categories = table.filter(pc.field("block") == "customer")[
                "cate1"
            ].to_pylist()
        is_contiguous = table["feature_index"].to_pylist() == list(
            range(-1, table.num_rows - 1)
        )
        if (
            not is_contiguous
            or not 2 * len(categories) + 2 < table.num_rows <= MAX_FEATURES
        ):
            raise ValueError(
                "a model needs one row for the intercept and for each feature"
            )
        factors = table["factors"][1:]
        if factors.null_count or len(pc.list_value_length(factors).unique()) > 1:
            raise ValueError("all features of a model need the same number of factors")
        params_by_index = np.pad(to_matrix(factors), ((1, 0), (1, 0)))
        params_by_index[:, 0] = table["weight"].to_numpy()
        if not np.isfinite(params_by_index).all():
            raise ValueError("all parameters of a model must be finite")
        return cls(
            tuple(categories),
            np.ascontiguousarray(np.roll(params_by_index, -1, axis=0).T),
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Export feature_index, block, cate1, weight and factors; index -1 is the intercept."""
        n, num_features = len(self.categories), self.width
        blocks = ["intercept", *["customer"] * n, *["brand"] * n, "unused", "match"]
        codes = [None, *self.categories, *self.categories]
        factors = [[], *self.parameters[1:, :-1].T.tolist()]
        columns = {
            "feature_index": pa.array(range(-1, num_features), pa.int32()),
            "block": blocks + ["attribute"] * (num_features + 1 - len(blocks)),
            "cate1": pa.array(
                codes + [None] * (num_features + 1 - len(codes)), pa.int64()
            ),
            "weight": np.roll(self.parameters[0], 1),
            "factors": pa.array(factors, pa.list_(pa.float64())),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def carried_over(self, categories: Sequence[int], seed: int) -> PreferenceModel:
        """Remap the model to a new category layout, matching parameters by category code.
        Parameters of removed categories are dropped, and new categories start untrained.
        """
        old_n = len(self.categories)
        new_n = len(categories)
        factors = len(self.parameters) - 1
        num_attributes = self.width - (2 * old_n + 2)
        model = PreferenceModel.untrained(categories, factors, seed, num_attributes)
        _, old_idx, new_idx = np.intersect1d(
            self.categories, categories, return_indices=True
        )
        model.parameters[:, new_idx] = self.parameters[:, old_idx]
        model.parameters[:, new_n + new_idx] = self.parameters[:, old_n + old_idx]
        model.parameters[:, 2 * new_n :] = self.parameters[:, 2 * old_n :]
        return model

    def score_text(self, feature_text: Column) -> Column:
        """Compute the raw score of an unlabelled sparse feature string."""
        parameters = self.parameters

        @F.arrow_udf("double")
        def raw_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                parameters[0, -1] + forward_pass(parameters, *parse_entries(texts))[0]
            )

        return raw_score(feature_text)

    def score_vector(self, indices: Column, values: Column) -> Column:
        """Compute the raw score of a sparse vector; null if its arrays are null or empty."""
        parameters = self.parameters

        @F.arrow_udf("double")
        def raw_score(indices: pa.Array, values: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(indices).fill_null(0).to_numpy()
            offsets = np.append(0, np.cumsum(lengths[lengths > 0]))
            entries = (pc.list_flatten(lists).to_numpy() for lists in (indices, values))
            scores = np.full(len(lengths), parameters[0, -1])
            scores[lengths > 0] += forward_pass(parameters, offsets, *entries)[0]
            return pa.array(scores, mask=lengths == 0)

        return raw_score(indices, values)

    def score_pairs(
        self, pairs: DataFrame, features: FeatureSet, unpack: Unpack = as_given
    ) -> DataFrame:
        """Add `is_match` and the raw `score` to the (userid, brand) rows that have features."""
        factor_indices = range(2, len(self.parameters) + 1)
        terms = [
            *(f"of_customer[{i}] * of_brand[{i}]" for i in factor_indices),
            "(of_customer[0] + of_brand[0])",
            "if(is_match, of_customer[1] + of_brand[1], 0D)",
        ]
        score = F.expr(f"{' + '.join(terms)} AS score")
        return with_pair_value(
            pairs, features, self._summary(features.layout), score, unpack
        )

    def best_brands(
        self, features: FeatureSet, k: int, brands_per_task: int = BRANDS_PER_TASK
    ) -> DataFrame:
        """Return userid, rnk, brand and score for each customer's top `k` across all brands."""
        summary = self._summary(features.layout)("feat1").alias("summary")
        customers = features.customers.select(
            F.col("pcid").alias("userid"), "feat2", summary
        )
        brands = features.brands.select(
            F.col("brd_id").alias("brand"), "feat2", summary
        )
        return best_brands(customers, brands, _make_brand_scorer, k, brands_per_task)

    def _summary(self, layout: FeatureLayout) -> Callable[[str], Column]:
        """Build a UDF that maps a customer's or brand's feature string to an array of its base
        score term, the additional term applied on a match, and its pooled factors.
        """
        if layout.codes() != self.categories:
            raise ValueError(
                "the model was made for another category numbering than the features"
            )
        parameters = self.parameters
        match_params = self.parameters[:, layout.match_index]

        @F.arrow_udf("array<double>")
        def summary(texts: pa.Array) -> pa.Array:
            base_scores, pooled = forward_pass(parameters, *parse_entries(texts))
            # The intercept and match flag weight are split evenly between customer and brand.
            match_scores = sum(
                pooled * match_params[1:, None],
                np.full(len(base_scores), match_params[0] / 2),
            )
            return matrix_to_list_array(
                np.vstack([base_scores + parameters[0, -1] / 2, match_scores, pooled]).T
            )

        return summary
