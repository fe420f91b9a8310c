from pyspark.sql import functions as F

from brandloom.operators import recall
from brandloom.operators.lists import from_lists
from tests.helpers import to_multiset, create_df

TOTALS_SCHEMA = (
    "userid string, brand string, view_cnt long, cart_cnt long, ord_cnt long"
)
CATALOG_SCHEMA = "brand string, brd_nm string, cnt long"


def test_score_combines_view_and_positive_ranks(spark):
    totals = [
        ("a", "1", 1, 0, 0),
        ("a", "2", 2, 1, 1),
        ("a", "3", 3, 1, 0),
        ("a", "4", 4, 2, 1),
        ("a", "5", 5, 4, 0),
        ("lone", "1", 9, 9, 9),
    ]
    scores_df = recall.preference_scores(create_df(spark, TOTALS_SCHEMA, totals))
    assert to_multiset(scores_df.drop("view_cnt", "positive_cnt")) == to_multiset(
        [
            ("a", "1", 0.0, 0.0, 0.0),
            ("a", "2", 0.25, 0.5, 0.25),
            ("a", "3", 0.5, 0.25, 0.25),
            ("a", "4", 0.75, 0.75, 0.9),
            ("a", "5", 1.0, 1.0, 1.0),
            ("lone", "1", 0.0, 0.0, 0.0),
        ]
    )


def test_scores_match_floating_point_formula_for_all_rank_pairs(spark):
    # Customer s has 101 brands; the one with v views has (v + s) mod 101 cart additions.
    totals = [
        (str(s), str(v), v, (v + s) % 101, 0) for s in range(101) for v in range(101)
    ]
    scores_df = recall.preference_scores(create_df(spark, TOTALS_SCHEMA, totals))
    a, b = F.col("n_view"), F.col("n_positive")
    expected = F.round(F.try_divide(a * b, a * b + (1 - a) * (1 - b)), 2)
    rows = scores_df.select(a, b, "score", expected.alias("expected")).collect()
    assert len({(row.n_view, row.n_positive) for row in rows}) == 101 * 101
    assert [row for row in rows if row.score != row.expected] == []


def test_undefined_scores_rank_last_unless_treated_as_zero(spark):
    totals_df = create_df(
        spark,
        TOTALS_SCHEMA,
        [("a", "1", 9, 0, 0), ("a", "2", 1, 0, 0), ("a", "3", 5, 5, 0)],
    )
    assert to_multiset(recall.top_brands(totals_df)) == to_multiset(
        [("a", "3", 1.0, 1), ("a", "2", 0.0, 2), ("a", "1", None, 3)]
    )
    assert to_multiset(
        recall.top_brands(totals_df, undefined_as_zero=True)
    ) == to_multiset([("a", "3", 1.0, 1), ("a", "1", 0.0, 2), ("a", "2", 0.0, 3)])


def test_top_brands_breaks_ties_lexicographically_by_brand_code(spark):
    totals_df = create_df(
        spark,
        TOTALS_SCHEMA,
        [("a", brand, 1, 0, 0) for brand in (None, "9", "10", "100")],
    )
    top_brands_df = recall.top_brands(totals_df, k=2).select("rnk", "brand")
    assert sorted(top_brands_df.collect()) == [(1, "10"), (2, "100")]


def test_recall_lists_round_trip_with_one_entry_per_brand_name(spark):
    top_brands = [
        ("a", "9", 1.0, 1),
        ("a", "5", 0.7, 2),
        ("a", "10", 0.57, 3),
        ("a", "7", None, 4),
    ]
    top_brands = create_df(
        spark, "userid string, brand string, score double, rnk int", top_brands
    )
    catalog = [("9", "b, c", 3), ("9", "B", 3), ("10", "", 12), ("7", "Unscored", 1)]
    lists_df = recall.recall_lists(
        top_brands, create_df(spark, CATALOG_SCHEMA, catalog)
    )
    assert lists_df.collect() == [
        ("a", "9,9,10", "1.0,1.0,0.57", "B^b, c^", "3,3,12", "")
    ]
    assert from_lists(lists_df).collect() == [
        ("a", 1, "9", 1.0, "B", 3, True),
        ("a", 2, "9", 1.0, "b, c", 3, True),
        ("a", 3, "10", 0.57, "", 12, True),
    ]
