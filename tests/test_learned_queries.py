"""Consistency and empty-input tests for model-based queries that have no exact reference result."""

import math
from collections import defaultdict
from statistics import fmean

import pytest

from brandloom.plans.end_to_end import recommend_from_behaviour
from brandloom.plans.serving import Ranker
from brandloom.queries import batch, dwell, serving, training
from brandloom.queries.features import pair_features_sql
from brandloom.queries.listing import QUERIES
from brandloom.queries.recall import BRAND_CATALOG_SQL, RECALL_LISTS_SQL
from brandloom.sources import outputs
from tests.helpers import to_multiset, top_k_brands, group_rows, run_queries, run_sql
from tests.test_exact_queries import REFERENCE_SQL

# Expected row counts for reports that return rows even without training data.
EMPTY_INPUT_ROW_COUNTS = {
    batch.daily_run_restart: 7,
    training.preference_model_epochs: 10,
    training.preference_model_tuning: 6,
    training.preference_model_weights: 3,
    training.preference_model_warm_start: 3,
    dwell.dwell_model_train: 1,
    dwell.dwell_recall_backtest: 30,
}


@pytest.fixture(scope="module")
def results(spark, odd_dir) -> dict:
    return run_queries(
        spark,
        odd_dir,
        batch.daily_brand_run,
        batch.top_brand_from_behaviour,
        dwell.dwell_recall_publish,
        serving.rerank_lists_publish,
        serving.profile_rerank_lists,
        training.training_sets_export,
        training.preference_model_calibration,
        training.preference_model_train,
        training.preference_model_with_profiles,
    )


def test_daily_run_outer_joins_recall_and_rerank_lists(results, odd_dir):
    recall_lists = {
        r["userid"]: (r["brand"], r["score"])
        for r in run_sql(RECALL_LISTS_SQL, odd_dir)
    }
    rerank_lists = {
        row.userid: (row.brand, row.score, row.score.count(",") + 1)
        for row in results[serving.rerank_lists_publish]
    }
    assert (
        recall_lists.keys() - rerank_lists.keys()
        and rerank_lists.keys() - recall_lists.keys()
    )
    assert to_multiset(results[batch.daily_brand_run]) == to_multiset(
        (
            userid,
            *recall_lists.get(userid, (None, None)),
            *rerank_lists.get(userid, (None, None, 0)),
        )
        for userid in recall_lists.keys() | rerank_lists.keys()
    )


@pytest.mark.parametrize(
    "query", [training.preference_model_train, training.preference_model_with_profiles]
)
def test_all_examples_are_scored_with_one_probability_per_pair(results, query):
    examples = [
        row[:4]
        for row in results[training.training_sets_export]
        if row.line is not None
    ]
    predictions = results[query]
    assert to_multiset(
        (row.pcid, row.brand, row.label, row.split) for row in predictions
    ) == to_multiset(examples)
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert len({(*row[:2], row.probability) for row in predictions}) == len(
        {row[:2] for row in examples}
    )


def test_calibration_groups_probabilities_into_ten_equal_width_bins(results):
    bins = defaultdict(list)
    for row in results[training.preference_model_train]:
        bins[row.split, int(row.probability * 10) + 1].append(row)
    assert to_multiset(results[training.preference_model_calibration]) == to_multiset(
        (
            *bin_key,
            len(rows),
            fmean(r.probability for r in rows),
            fmean(r.label for r in rows),
        )
        for bin_key, rows in bins.items()
    )


def test_profile_rerank_scores_match_profile_model_predictions(results):
    expected = {
        row[:2]: row.probability
        for row in results[training.preference_model_with_profiles]
    }
    baseline_lists = {row.userid: row for row in results[serving.rerank_lists_publish]}
    profile_lists = results[serving.profile_rerank_lists]
    actual = {}
    assert sorted(row.userid for row in profile_lists) == sorted(baseline_lists)
    for row in profile_lists:
        scores = [float(score) for score in row.score.split(",")]
        assert scores == sorted(scores, reverse=True)
        assert len(scores) == len(baseline_lists[row.userid].score.split(","))
        for brand, score in zip(row.brand.split(","), scores):
            actual[row.userid, brand] = 1 / (1 + math.exp(-score))
    common_pairs = sorted(actual.keys() & expected.keys())
    assert len(common_pairs) > 20
    assert [actual[pair] for pair in common_pairs] == pytest.approx(
        [expected[pair] for pair in common_pairs]
    )


def test_top_brand_from_behaviour_is_rankable_dwell_recall_candidate(results, odd_dir):
    recall_values = (
        f"('{row.userid}', '{row.brand}')"
        for row in results[dwell.dwell_recall_publish]
    )
    pairs_sql = f"""FROM (VALUES {", ".join(recall_values)}) recalled(userid, brand)
                WHERE brand IN (SELECT brand FROM ({BRAND_CATALOG_SQL}))"""
    candidates_by_user = group_rows(
        run_sql(pair_features_sql(pairs_sql), odd_dir), "userid"
    )
    recommendations = results[batch.top_brand_from_behaviour]
    assert recommendations and sorted(row.userid for row in recommendations) == sorted(
        candidates_by_user
    )
    for row in recommendations:
        assert row.candidates == len(candidates_by_user[row.userid])
        assert row.brand in {pair["brand"] for pair in candidates_by_user[row.userid]}


def test_top_brand_from_behaviour_has_highest_model_score(
    odd_inputs, odd_dir, warehouse
):
    recommendations = recommend_from_behaviour(
        odd_inputs, warehouse, batch.TARGET_DATE
    ).collect()
    run_warehouse = warehouse.for_date(batch.TARGET_DATE).subfolder("from_behaviour")
    candidate_lists = warehouse[outputs.DWELL_CANDIDATE_LISTS].read()
    catalog_brands = {row["brand"] for row in run_sql(BRAND_CATALOG_SQL, odd_dir)}
    scored_by_user = group_rows(
        Ranker.load(run_warehouse, with_profiles=True).score(candidate_lists).collect(),
        "userid",
    )
    assert any(row.candidates > 1 for row in recommendations)
    for row in recommendations:
        scores = {
            pair.brand: pair.score
            for pair in scored_by_user[row.userid]
            if pair.brand in catalog_brands
        }
        assert to_multiset([(row.brand, row.score)]) == to_multiset(
            top_k_brands(scores, 1)
        )


def test_empty_inputs_return_no_rows_except_for_reports(spark, empty_dir):
    model_queries = [query for query in QUERIES.values() if query not in REFERENCE_SQL]
    row_counts = {
        query: len(rows)
        for query, rows in run_queries(spark, empty_dir, *model_queries).items()
    }
    assert {
        query: count for query, count in row_counts.items() if count
    } == EMPTY_INPUT_ROW_COUNTS
