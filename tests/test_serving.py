"""Published outputs match brute-force scoring and ranking with the trained model's parameters."""

import math
from collections import defaultdict

import pytest

from brandloom.queries import serving, streams
from brandloom.queries.dwell import WEEKLY_DWELL_SQL
from brandloom.queries.features import pair_features_sql
from brandloom.queries.recall import BRAND_CATALOG_SQL
from brandloom.queries.training import preference_model_weights
from tests.helpers import (
    to_multiset,
    top_k_brands,
    brute_force_score,
    group_rows,
    run_queries,
    run_sql,
)

ALL_PAIRS_SQL = f"""
SELECT DISTINCT userid, unnest((SELECT list(brand) FROM ({BRAND_CATALOG_SQL}))) AS brand
FROM scope_customers
"""


@pytest.fixture(scope="module")
def results(spark, odd_dir) -> dict:
    """Run the queries under test. Training is deterministic, so they all use the same model."""
    return run_queries(
        spark,
        odd_dir,
        preference_model_weights,
        serving.candidate_scores,
        serving.candidate_text_scores,
        serving.rerank_lists_publish,
        serving.top_brand_publish,
        serving.all_brand_ranking,
        serving.rerank_backtest,
        streams.stream_candidate_rerank,
    )


@pytest.fixture(scope="module")
def parameters(results) -> dict:
    return {row.feature_index: row for row in results[preference_model_weights]}


@pytest.fixture(scope="module")
def candidates(parameters, odd_dir) -> list[dict]:
    rows = run_sql(serving.CANDIDATE_VECTORS_SQL, odd_dir)
    return [row | {"score": brute_force_score(parameters, row["line"])} for row in rows]


@pytest.fixture(scope="module")
def entries(candidates, odd_dir) -> dict[str, list[dict]]:
    """Return each customer's candidates by descending score, with one entry per brand name."""
    catalog_by_brand = group_rows(run_sql(BRAND_CATALOG_SQL, odd_dir), "brand")
    joined_rows = [
        row | catalog_row
        for row in candidates
        for catalog_row in catalog_by_brand.get(row["brand"], [])
    ]
    joined_rows.sort(key=lambda row: (-row["score"], row["brand"], row["brd_nm"]))
    return group_rows(joined_rows, "userid")


def test_each_candidate_is_scored_once(results, candidates):
    expected = {
        (r["userid"], r["brand"], r["is_match"], r["score"]) for r in candidates
    }
    assert to_multiset(results[serving.candidate_scores]) == to_multiset(
        (*row, 1 / (1 + math.exp(-row[-1]))) for row in expected
    )


def test_text_file_scores_align_with_candidate_line_numbers(results, candidates):
    sorted_candidates = sorted(
        candidates, key=lambda row: (row["userid"], row["pos"], row["brand"])
    )
    assert to_multiset(results[serving.candidate_text_scores]) == to_multiset(
        (line_number, row["userid"], row["brand"], row["score"])
        for line_number, row in enumerate(sorted_candidates, 1)
    )


def test_published_lists_contain_top_eight_entries(results, entries):
    lists_by_user = {row.userid: row for row in results[serving.rerank_lists_publish]}
    assert lists_by_user.keys() == entries.keys()
    assert lists_by_user["halves"].brand == ",".join(["9"] * 8)
    for userid, row in lists_by_user.items():
        top_entries = entries[userid][:8]
        assert row.brand == ",".join(entry["brand"] for entry in top_entries)
        assert row.brd_nm == "^".join(entry["brd_nm"] for entry in top_entries)
        assert row.cnt == ",".join(str(entry["cnt"]) for entry in top_entries)
        assert [*map(float, row.score.split(","))] == pytest.approx(
            [e["score"] for e in top_entries]
        )
        assert row.prdid == ""


def test_streaming_rerank_outputs_top_eight_entries(results, entries):
    assert to_multiset(results[streams.stream_candidate_rerank]) == to_multiset(
        (userid, rank, entry["brand"], entry["score"], entry["brd_nm"], entry["cnt"])
        for userid, user_entries in entries.items()
        for rank, entry in enumerate(user_entries[:8], 1)
    )


def test_top_brand_is_highest_ranked_entry(results, entries):
    assert to_multiset(results[serving.top_brand_publish]) == to_multiset(
        (
            userid,
            len({e["brand"] for e in user_entries}),
            user_entries[0]["brand"],
            user_entries[0]["brd_nm"],
            user_entries[0]["score"],
        )
        for userid, user_entries in entries.items()
    )


def test_all_catalog_brands_are_ranked_for_every_customer(results, parameters, odd_dir):
    scores = defaultdict(dict)
    for row in run_sql(pair_features_sql(ALL_PAIRS_SQL), odd_dir):
        scores[row["userid"]][row["brand"]] = brute_force_score(parameters, row["line"])
    assert to_multiset(results[serving.all_brand_ranking]) == to_multiset(
        (userid, rank, *brand_score)
        for userid, user_scores in scores.items()
        for rank, brand_score in enumerate(top_k_brands(user_scores, 8), 1)
    )


def test_backtest_compares_baseline_and_model_top_brands_with_later_visits(
    results, entries, odd_dir
):
    visits = group_rows(run_sql(WEEKLY_DWELL_SQL, odd_dir), "userid")
    expected = []
    for userid in entries.keys() & visits.keys():
        user_entries, visited_brands = entries[userid], {
            row["brand"] for row in visits[userid]
        }
        baseline_brand = min((e["pos"], e["brand"]) for e in user_entries)[1]
        model_brand = user_entries[0]["brand"]
        any_hit = any(entry["brand"] in visited_brands for entry in user_entries)
        expected.append(
            (
                userid,
                baseline_brand,
                baseline_brand in visited_brands,
                any_hit,
                model_brand,
                model_brand in visited_brands,
            )
        )
    assert expected
    assert to_multiset(results[serving.rerank_backtest]) == to_multiset(expected)
