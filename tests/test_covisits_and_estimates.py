import math
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from brandloom.operators import sketches
from brandloom.operators.covisits import find_covisit_neighbours
from brandloom.queries import estimates
from brandloom.queries.dwell import WEEKLY_DWELL_SQL, brand_covisit_neighbours
from brandloom.queries.loads import BRANDED_EVENTS_SQL
from tests.helpers import to_multiset, top_k_brands, create_df, run_sql

VISITS_SQL = "daily_prd_view_cnt JOIN products USING (prd_id) WHERE brd_id IS NOT NULL"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def brute_force_neighbours(visits: list[tuple[str, str]], k: int) -> list[tuple]:
    visitors = defaultdict(set)
    for userid, brand in visits:
        visitors[brand].add(userid)

    def cosine(left: set, right: set) -> float:
        exact = Decimal(len(left & right)) / Decimal(len(left) * len(right)).sqrt()
        return float(exact.quantize(Decimal("0.000001"), ROUND_HALF_UP))

    rows = []
    for brand, users in visitors.items():
        scores = {
            code: cosine(users, other)
            for code, other in visitors.items()
            if users & other
        }
        del scores[brand]
        for rnk, (neighbour, similarity) in enumerate(top_k_brands(scores, k), 1):
            rows.append(
                (brand, rnk, neighbour, len(users & visitors[neighbour]), similarity)
            )
    return rows


def test_neighbours_match_brute_force(spark, odd_dir):
    visits = [
        (row["userid"], row["brand"]) for row in run_sql(WEEKLY_DWELL_SQL, odd_dir)
    ]
    assert to_multiset(brand_covisit_neighbours(spark, odd_dir)) == to_multiset(
        brute_force_neighbours(visits, 10)
    )


def test_neighbours_are_independent_of_block_and_batch_size(spark, session_settings):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(6)
    visits = {(f"c{rng.randrange(60)}", str(rng.randrange(30))) for _ in range(250)}
    visits |= {("crawler", str(brand)) for brand in range(40)}
    visits |= {(f"c{customer}", "popular") for customer in range(60)} | {
        ("loner", "isolated")
    }
    visits_df = create_df(spark, "userid string, brand string", visits)
    actual_df = find_covisit_neighbours(
        visits_df, k=4, brands_per_slice=15, visits_per_shard=35
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_neighbours(visits, 4))


def assert_close_counts(actual: dict, exact: dict) -> None:
    assert actual.keys() == exact.keys()
    errors = [(abs(actual[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error > max(0.05 * count, 2) for error, count in errors) <= 0.01 * len(
        errors
    )


def test_category_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT brd_id, cate1, count(*) AS size, count(DISTINCT pcid) AS visitors
        FROM {VISITS_SQL} AND cate1 IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual = estimates.brand_category_visitors_approx(spark, data_dir).collect()
    assert_close_counts(
        {row[:3]: row.visitors for row in actual},
        {(row["brd_id"], row["cate1"], row["size"]): row["visitors"] for row in exact},
    )


def test_visitor_estimates_handle_high_cardinality_and_null_or_empty_ids(spark):
    large_df = spark.range(600_000).selectExpr("'large'", "1L", "string(id DIV 3)")
    edge_cases = [("nobody", 1, None), ("blank", 1, "")]
    df = create_df(spark, "brd_id string, cate1 long, pcid string", edge_cases).union(
        large_df
    )
    actual = dict(sketches.estimate_visitors(df).select("brd_id", "visitors").collect())
    assert actual == {
        "nobody": 0,
        "blank": 1,
        "large": pytest.approx(200_000, rel=0.03),
    }


def test_reach_counts_distinct_visitors(spark, data_dir):
    exact = {}
    for window_days, start_date in {
        7: "20240223",
        30: "20240131",
        180: "20230903",
    }.items():
        statement = f"""
        SELECT brd_id, count(DISTINCT dt) AS days, count(DISTINCT pcid) AS visitors
        FROM {VISITS_SQL} AND pcid IS NOT NULL AND dt BETWEEN '{start_date}' AND '20240229' GROUP BY ALL"""
        for row in run_sql(statement, data_dir):
            exact[row["brd_id"], window_days, row["days"]] = row["visitors"]
    actual = estimates.brand_reach_approx(spark, data_dir).collect()
    assert_close_counts({row[:3]: row.visitors for row in actual}, exact)


def test_dwell_quantiles_have_bounded_rank_error(spark, data_dir):
    statement = f"""
    SELECT brd_id, list(dwell_sec ORDER BY dwell_sec) AS times FROM ({BRANDED_EVENTS_SQL})
    WHERE event_type = 'view' AND dwell_sec >= 0 GROUP BY ALL"""
    exact = {row["brd_id"]: row["times"] for row in run_sql(statement, data_dir)}
    actual = estimates.brand_dwell_quantiles_approx(spark, data_dir).collect()
    assert sorted(row.brand for row in actual) == sorted(exact)
    for row in actual:
        times = exact[row.brand]
        assert (row.views, row.max_dwell) == (len(times), times[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_index = max(math.ceil((quantile - 0.005) * len(times)) - 2, 0)
            assert (
                estimate
                in times[min_index : math.floor((quantile + 0.005) * len(times)) + 2]
            )
