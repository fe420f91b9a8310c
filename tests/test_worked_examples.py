"""Small test cases with hand-calculated expected results. All IDs and events are synthetic."""

import pytest

from brandloom.operators import candidates, dwell, evaluation, quality
from brandloom.operators.dwell import Eligibility
from brandloom.operators.pairs import FeatureSet
from brandloom.plans.dwell import backtest_dwell_recall
from brandloom.queries import features, loads
from brandloom.queries.dwell import dwell_eligible_pairs, dwell_window_backfill
from brandloom.sources.inputs import Inputs
from tests.helpers import to_multiset, create_df, run_queries
from tests.shop import make_event, write_tables

NOON = "2024-03-02 12:00:00"
FIRST_VIEW = make_event(1, "a", "view", NOON, prd_id="p")
INPUT_TABLES = {
    "products": [("p", "7", 5), ("q", None, 5)],
    "scope_customers": [("a",)],
    "shop_events": [
        FIRST_VIEW,
        FIRST_VIEW,
        make_event(2, "a", "view", "2024-03-02 12:30:00.900", prd_id="p", dwell_sec=-1),
        make_event(3, "a", "section", "2024-03-02 13:00:01.900", sect_b_cd=5),
        make_event(4, "b", "view", NOON, prd_id="q", dwell_sec=9),
        make_event(5, "b", "cart", NOON, "2024-03-04", prd_id="p"),
        make_event(6, "b", "order", "2024-03-03", prd_id="p", amount=50),
        make_event(7, "b", "order", "2024-03-03", prd_id="p", amount=-20),
        make_event(8, "a", "ping", "2024-03-02 12:00:01"),
    ],
    "daily_cust_brand": [
        ("a", brand, clicks, 0, 0, "20240101")
        for brand, clicks in zip("1234", (1, 3, 3, 8))
    ],
    "daily_sect_view_cnt": [
        ("a", 5, 1, "20240101"),
        ("a", 5, 1, "20240102"),
        ("a", 5, -2, "20240103"),
        ("a", 6, 3, "20240104"),
    ],
    "daily_prd_view_cnt": [("a", "p", 1, "20240102"), ("a", "p", 1, "20240105")],
    "brand_target": [("a", "4", 1), ("a", "2", 1), ("a", "9", 0), ("a", "9", 1)],
}
EXPECTED = {
    loads.page_dwell_measure: (
        "event_id brand measured_sec dwell source",
        [
            (1, "7", 1800, 1800, "measured"),
            (2, "7", None, 0, "none"),
            (4, None, 0, 9, "reported"),
        ],
    ),
    loads.daily_brand_load: (
        "dt brd_id viewers cart_cnt buyers ord_amt",
        [("20240302", "7", 1, 1, 0, 0), ("20240303", "7", 0, 0, 1, 30)],
    ),
    loads.daily_cust_category_load: (
        "dt pcid sect_b_cd view_cnt",
        [("20240302", "a", 5, 1)],
    ),
    loads.daily_cust_product_load: (
        "pcid prd_id view_cnt",
        [("a", "p", 2), ("b", "q", 1)],
    ),
    loads.event_delay_report: (
        "delay_days events redeliveries share",
        [(0, 7, 1, 0.875), (2, 1, 0, 0.125)],
    ),
    loads.customer_profile_publish: (
        "pcid categories click_ratios click_total purchase_amt",
        [("a", [5, 6], [0.25, 0.75], 4, 0), ("b", [], [], 0, 30)],
    ),
    loads.brand_profile_publish: (
        "brd_id viewers cart_cnt buyers ord_amt",
        [("7", 1, 1, 1, 30), *((brand, 1, 0, 0, 0) for brand in "1234")],
    ),
    # The two tied brands share the lower percent rank, 1/3.
    loads.preference_labels_publish: (
        "brand is_prefer",
        [("1", 0), ("2", 0), ("3", 0), ("4", 1)],
    ),
    loads.label_agreement_report: (
        "delivered from_clicks pairs",
        [
            ("preferred", "preferred", 1),
            ("preferred", "not_preferred", 1),
            ("contradictory", "unlabelled", 1),
            ("unlabelled", "not_preferred", 2),
        ],
    ),
    features.feature_history_backfill: (
        "id valid_from valid_to feat1",
        [
            ("a", "20240101", "20240103", "0:1.0"),
            ("a", "20240104", None, "1:1.0"),
            ("7", "20240102", None, "2:1.0"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    return run_queries(
        spark, write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES), *EXPECTED
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    columns, expected = EXPECTED[query]
    assert to_multiset(
        [row[name] for name in columns.split()] for row in results[query]
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("customers", "rule", "admitted"),
    [
        (100_001, Eligibility(), {"1000", "rest"}),
        (99_900, Eligibility(), {"999", "1000", "rest"}),
        (5_000, Eligibility(min_visitors=1000), {"1000", "rest"}),
        (5_000, Eligibility(min_visitors=10**9), set()),
    ],
)
def test_brand_eligibility_threshold(spark, customers, rule, admitted):
    brand_expr = "CASE WHEN id < 999 THEN '999' WHEN id < 1999 THEN '1000' ELSE 'rest' END AS brand"
    pairs_df = spark.range(customers).selectExpr(
        "0 AS target_date", "id AS userid", brand_expr, "1 dwell"
    )
    eligibility_df = dwell.compute_brand_eligibility(
        dwell.with_customer_brand_count(pairs_df), rule
    )
    assert {
        row.brand for row in eligibility_df.filter("eligible").collect()
    } == admitted


def test_hybrid_recall_ranks_unvisited_brands_by_mean_dwell_alongside_visited(spark):
    visits = [("a", "1", 10), ("a", "2", 40), ("b", "1", 30), ("b", "3", 25)]
    pairs_df = create_df(spark, "userid string, brand string, dwell long", visits)
    assert sorted(
        dwell.hybrid_recall(
            pairs_df, dwell.top_unvisited_by_mean_dwell(pairs_df), 2
        ).collect()
    ) == [
        ("a", 1, "2", 40, True),
        ("a", 2, "3", 25, False),
        ("b", 1, "2", 40, False),
        ("b", 2, "1", 30, True),
    ]


@pytest.fixture(scope="module")
def recalled(spark):
    """Recall results where brand 9 is not in the catalog and b's score for brand 1 is null."""
    rows = [("a", 1, "9", 0.9), ("a", 2, "1", 0.5), ("a", 3, "2", 0.25)]
    rows += [("b", 1, "2", 0.75), ("b", 2, "1", None)]
    return create_df(spark, "userid string, rnk int, brand string, score double", rows)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("1", "One", 4), ("1", "Uno", 4), ("2", "Two", 1), ("3", "Three", 2)]
    return create_df(spark, "brand string, brd_nm string, cnt long", rows)


@pytest.fixture(scope="module")
def lists(spark):
    return create_df(
        spark,
        "userid string, brand string",
        [("a", "2,3,2,9"), ("b", "1"), (None, "1")],
    )


def test_brand_exposure_gives_top_position_to_first_catalog_brand(recalled, catalog):
    assert to_multiset(evaluation.brand_exposure(recalled, catalog)) == to_multiset(
        [("1", 4, 1, 1, 0.5, 0.5), ("2", 1, 2, 1, 1.0, 0.5), ("3", 2, 0, 0, 0.0, None)]
    )


def test_merge_candidates_keeps_first_position_per_source(recalled, lists, catalog):
    assert to_multiset(
        candidates.merge_candidates(recalled, lists, catalog)
    ) == to_multiset(
        [
            ("a", "1", 2, 0.5, None, "long_term"),
            ("a", "2", 3, 0.25, 0, "both"),
            ("a", "3", None, None, 1, "short_term"),
            ("b", "1", None, None, 0, "short_term"),
            ("b", "2", 1, 0.75, None, "long_term"),
        ]
    )


def test_candidate_funnel_attributes_drops_to_first_failed_check(spark, lists, catalog):
    customers_df = create_df(spark, "pcid string", ["a"])
    brands_df = create_df(spark, "brd_id string", "29")
    funnel_df = candidates.candidate_funnel(
        lists, FeatureSet(None, customers_df, brands_df), catalog
    )
    assert {row.outcome: row[1:] for row in funnel_df.collect()} == {
        "no_customer_features": (2, 1, 1),
        "no_brand_features": (1, 1, 1),
        "not_in_catalog": (1, 1, 1),
        "rankable": (2, 1, 1),
    }


def test_null_key_counts_as_null_row_but_not_orphan(spark):
    brand_rows = [("1", "One"), ("1", "One"), (None, "X")]
    item_rows = enumerate(["1", "5", "5", None])
    tables = {
        "brand_info": create_df(spark, "brand_cd string, brand_nm string", brand_rows),
        "deal_items": create_df(spark, "item_id long, brd_id string", item_rows),
    }
    expected = [("brand_info", 3, 1, 1, 0), ("deal_items", 4, 0, 1, 2)]
    assert to_multiset(quality.quality_report(tables)) == to_multiset(expected)


@pytest.fixture(scope="module")
def week_dir(tmp_path_factory) -> str:
    """Customer a has views on both boundaries of the week ending March 7; b has too few brands."""
    views = [
        ("a", "1", "2024-03-01", 10),
        ("a", "2", "2024-03-02", 20),
        ("a", "3", "2024-03-07 23:59:59", 30),
        ("a", "1", "2024-03-08", 5),
        ("b", "1", "2024-03-07", 99),
        *(
            ("c", brand, "2024-03-01", seconds)
            for brand, seconds in zip("124", (1, 2, 25))
        ),
    ]
    events = [
        make_event(
            event_id, pcid, "view", event_time, prd_id=f"p{brand}", dwell_sec=seconds
        )
        for event_id, (pcid, brand, event_time, seconds) in enumerate(views)
    ]
    tables = {
        "shop_events": events,
        "products": [(f"p{brand}", brand, 5) for brand in "1234"],
    }
    return write_tables(tmp_path_factory.mktemp("week"), tables)


def test_customer_with_too_few_brands_still_counts_as_visitor(spark, week_dir):
    assert sorted(dwell_eligible_pairs(spark, week_dir, "2024-03-07").collect()) == [
        ("a", "1", 10, 3, 3),
        ("a", "2", 20, 2, 3),
        ("a", "3", 30, 1, 3),
        ("c", "1", 1, 3, 3),
        ("c", "2", 2, 2, 3),
        ("c", "4", 25, 1, 3),
    ]


def test_each_backfilled_date_has_its_own_window(spark, week_dir):
    windows_df = dwell_window_backfill(spark, week_dir, "2024-03-07", "2024-03-09")
    assert to_multiset(
        windows_df.filter("brand = '1'").select("userid", "dwell", "begin_dt", "end_dt")
    ) == to_multiset(
        [
            ("a", 10, "20240301", "20240308"),
            ("c", 1, "20240301", "20240308"),
            ("a", 5, "20240302", "20240309"),
        ]
    )


def test_backtest_unvisited_brand_outranks_revisited_brand(spark, week_dir):
    # Only customer a returns, revisiting brand 1. It ranks third among their visited brands,
    # and fourth once brand 4 is included with its mean dwell.
    rows = backtest_dwell_recall(
        Inputs.from_folder(spark, week_dir), "2024-03-07"
    ).collect()
    metrics = {
        (row.method, row.k): (row.mean_recall, row.mean_reciprocal_rank) for row in rows
    }
    for method, rank in ("visited_only", 3), ("brand_mean", 4):
        for k in range(1, 11):
            assert metrics[method, k] == ((1, 1 / rank) if k >= rank else (0, 0))
