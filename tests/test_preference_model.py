"""All factorization machine scoring methods match a brute-force reference implementation."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from brandloom.models.preference import PreferenceModel
from brandloom.operators.layout import FeatureLayout
from brandloom.operators.pairs import FeatureSet
from tests.helpers import (
    to_multiset,
    top_k_brands,
    brute_force_score,
    parse_entries,
    create_df,
)

CATEGORY_CODES = (5, 40, 101)
CUSTOMERS = [
    ("a", "0:0.5 2:0.5", [0, 2]),
    ("twin", "0:0.5 2:0.5", [0, 2]),
    ("", "1:1.0", [1]),
    ("thin", "0:0.05 1:0.09", []),
]
BRANDS = [
    ("9", "3:1.0", [0]),
    ("10", "3:1.0", [0]),
    ("100", "3:1.0", [0]),
    ("2", "3:0.05 4:0.95", [1]),
    ("3", "3:0.3 4:0.3 5:0.4", [0, 1, 2]),
    ("4", "5:0.09", []),
]
FEATURE_LINES = {
    (customer, brand): f"{customer_features} {brand_features}"
    + (" 7:1" if set(customer_categories) & set(brand_categories) else "")
    for (customer, customer_features, customer_categories), (
        brand,
        brand_features,
        brand_categories,
    ) in product(CUSTOMERS, BRANDS)
}
MODEL = PreferenceModel(CATEGORY_CODES, np.random.default_rng(3).normal(size=(4, 9)))


@pytest.fixture(scope="module")
def features(spark) -> FeatureSet:
    category_index_df = create_df(
        spark, "cat_id long, cate1 long", enumerate(CATEGORY_CODES)
    )
    return FeatureSet(
        FeatureLayout(category_index_df, len(CATEGORY_CODES)),
        create_df(spark, "pcid string, feat1 string, feat2 array<long>", CUSTOMERS),
        create_df(spark, "brd_id string, feat1 string, feat2 array<long>", BRANDS),
    )


@pytest.fixture(scope="module")
def expected(spark) -> dict[tuple[str, str], float]:
    parameters = {row.feature_index: row for row in MODEL.to_rows(spark).collect()}
    return {
        pair: brute_force_score(parameters, line)
        for pair, line in FEATURE_LINES.items()
    }


def test_score_text_matches_brute_force(spark, expected):
    lines_df = create_df(
        spark, "line string", [(line,) for line in FEATURE_LINES.values()]
    )
    scores = [
        score for (score,) in lines_df.select(MODEL.score_text(F.col("line"))).collect()
    ]
    assert scores == pytest.approx(list(expected.values()))


def test_score_vector_matches_brute_force(spark, expected):
    vectors = [
        (None, None),
        *(zip(*parse_entries(line)) for line in FEATURE_LINES.values()),
        ([], []),
    ]
    vectors = create_df(
        spark, "indices array<int>, numbers array<double>", map(tuple, vectors)
    )
    scores_df = vectors.select(MODEL.score_vector(F.col("indices"), F.col("numbers")))
    actual = [score for (score,) in scores_df.collect()]
    assert actual == pytest.approx([None, *expected.values(), None])


def test_score_pairs_matches_brute_force(spark, features, expected):
    pairs_df = create_df(
        spark, "userid string, brand string", [*FEATURE_LINES, ("a", "09"), (None, "9")]
    )
    assert to_multiset(MODEL.score_pairs(pairs_df, features)) == to_multiset(
        (*pair, FEATURE_LINES[pair].endswith(" 7:1"), score)
        for pair, score in expected.items()
    )


@pytest.mark.parametrize("k", [2, 8])
@pytest.mark.parametrize("brands_per_task", [2, 100], ids=["in_tiles", "broadcast"])
def test_best_brands_matches_brute_force_top_k(features, expected, k, brands_per_task):
    expected_rows = []
    for customer, *_ in CUSTOMERS:
        scores = {brand: expected[customer, brand] for brand, *_ in BRANDS}
        expected_rows += [
            (customer, rank, *brand_score)
            for rank, brand_score in enumerate(top_k_brands(scores, k), 1)
        ]
    assert to_multiset(MODEL.best_brands(features, k, brands_per_task)) == to_multiset(
        expected_rows
    )


def test_model_round_trips_through_parameter_table(spark):
    parameters_df = MODEL.to_rows(spark)
    assert parameters_df.select("feature_index", "block", "cate1").collect() == [
        (-1, "intercept", None),
        *((index, "customer", code) for index, code in enumerate(CATEGORY_CODES)),
        *((index, "brand", code) for index, code in enumerate(CATEGORY_CODES, 3)),
        (6, "unused", None),
        (7, "match", None),
    ]
    loaded_model = PreferenceModel.from_rows(parameters_df.orderBy("weight"))
    assert loaded_model.to_rows(spark).collect() == parameters_df.collect()


@pytest.mark.parametrize(
    "column, broken, complaint",
    [
        ("feature_index", "4", "one row"),
        ("factors", "array(1D)", "same number of factors"),
        ("factors", "NULL", "same number of factors"),
        ("weight", "NULL", "finite"),
        ("factors", "array(1D, double('NaN'), 1D)", "finite"),
    ],
)
def test_rejects_invalid_parameter_table(spark, column, broken, complaint):
    corrupted_col = F.expr(f"if(feature_index = 3, {broken}, {column})")
    with pytest.raises(ValueError, match=complaint):
        PreferenceModel.from_rows(
            MODEL.to_rows(spark).withColumn(column, corrupted_col)
        )


def test_rejects_features_with_mismatched_category_index(features):
    with pytest.raises(ValueError, match="another category numbering"):
        replace(MODEL, categories=(5, 41, 101)).best_brands(features, 1)


def test_reindexing_categories_preserves_scores(spark):
    # Category 40 is removed and 1, 2 and 50 are added; 5 moves to index 2 and 101 to index 4.
    reindexed_model = MODEL.carried_over((1, 2, 5, 50, 101), seed=1)
    old_params, new_params = (
        {r.feature_index: r for r in m.to_rows(spark).collect()}
        for m in (MODEL, reindexed_model)
    )
    assert brute_force_score(
        new_params, "2:0.5 4:0.5 7:0.2 9:0.8 11:1"
    ) == pytest.approx(brute_force_score(old_params, "0:0.5 2:0.5 3:0.2 5:0.8 7:1"))
    assert [row.weight for row in new_params.values() if row.cate1 in (1, 2, 50)] == [
        0
    ] * 6
