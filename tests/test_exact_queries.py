"""Every query with an exact result agrees with its SQL, on ordinary, odd and empty tables."""

from functools import partial

import pytest

from brandloom.queries import (
    batch,
    dwell,
    features,
    loads,
    recall,
    serving,
    streams,
    training,
)
from brandloom.session import run_in_parallel
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    batch.input_quality_report: batch.INPUT_QUALITY_SQL,
    loads.event_log_ingest: loads.EVENT_STATUS_SQL,
    loads.event_delay_report: loads.EVENT_DELAYS_SQL,
    loads.page_dwell_measure: loads.PAGE_DWELL_SQL,
    loads.daily_cust_brand_load: loads.DAILY_CUST_BRAND_SQL,
    loads.daily_brand_load: loads.DAILY_BRAND_SQL,
    loads.daily_cust_category_load: loads.DAILY_CUST_CATEGORY_SQL,
    loads.daily_cust_product_load: loads.DAILY_CUST_PRODUCT_SQL,
    loads.cust_brand_day_reload: loads.RELOADED_CUST_BRAND_SQL,
    loads.cust_brand_history_merge: loads.MERGED_HISTORY_SQL,
    loads.customer_profile_publish: loads.CUSTOMER_PROFILES_SQL,
    loads.brand_profile_publish: loads.BRAND_PROFILES_SQL,
    loads.preference_labels_publish: loads.PREFERENCE_LABELS_SQL,
    loads.label_agreement_report: loads.LABEL_AGREEMENT_SQL,
    recall.brand_catalog: recall.BRAND_CATALOG_SQL,
    recall.recall_scores: recall.RECALL_SCORES_SQL,
    recall.recall_top_brands: recall.TOP_BRANDS_SQL,
    recall.recall_last_7_days: recall.WEEKLY_TOP_BRANDS_SQL,
    recall.recall_lists_publish: recall.RECALL_LISTS_SQL,
    recall.recall_lists_audit: recall.UNPACKED_LISTS_SQL,
    recall.recall_lists_upsert: recall.LIST_CHANGES_SQL,
    recall.recall_backtest: recall.RECALL_BACKTEST_SQL,
    recall.brand_exposure: recall.BRAND_EXPOSURE_SQL,
    features.feature_layout_publish: features.FEATURE_LAYOUT_SQL,
    features.customer_category_shares: features.CUSTOMER_SHARES_SQL,
    features.brand_category_shares: features.BRAND_SHARES_SQL,
    features.customer_category_matrix: features.SHARE_MATRIX_SQL,
    features.customer_features_publish: features.CUSTOMER_FEATURES_SQL,
    features.brand_features_publish: features.BRAND_FEATURES_SQL,
    features.customer_features_refresh: features.REFRESHED_CUSTOMER_FEATURES_SQL,
    features.brand_features_refresh: features.REFRESHED_BRAND_FEATURES_SQL,
    features.log_to_features_update: features.FEATURES_AFTER_LOG_SQL,
    features.feature_history_backfill: features.FEATURE_VERSIONS_SQL,
    training.point_in_time_examples: training.DATED_EXAMPLES_SQL,
    training.affinity_auc: training.BASELINE_AUC_SQL,
    serving.candidate_pairs: serving.CANDIDATE_PAIRS_SQL,
    serving.candidate_vectors_export: serving.CANDIDATE_VECTORS_SQL,
    serving.candidate_funnel: serving.CANDIDATE_FUNNEL_SQL,
    serving.candidate_sources_merge: serving.POOLED_CANDIDATES_SQL,
    serving.affinity_rerank_lists: serving.AFFINITY_LISTS_SQL,
    dwell.dwell_last_7_days: dwell.WEEKLY_DWELL_SQL,
    dwell.dwell_eligible_brands: dwell.BRAND_ELIGIBILITY_SQL,
    dwell.dwell_eligible_pairs: dwell.ELIGIBLE_PAIRS_SQL,
    dwell.dwell_window_backfill: dwell.BACKFILLED_WINDOWS_SQL,
    dwell.dwell_hybrid_baseline: dwell.MEAN_DWELL_RECALL_SQL,
    streams.stream_daily_cust_brand: streams.ALL_DAILY_COUNTS_SQL,
    streams.stream_dwell_windows: streams.BRAND_WINDOWS_SQL,
    streams.stream_customer_shares: streams.LOG_SHARES_SQL,
    streams.stream_recall_top_brands: recall.TOP_BRANDS_SQL,
}


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """A session that treats every table as too large to broadcast, as in a large shop."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(
    query, spark, without_broadcasts, sample_dir, odd_dir, empty_dir
):
    def compare(session, data_dir: str) -> None:
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    run_in_parallel(
        spark,
        partial(compare, without_broadcasts, sample_dir),
        partial(compare, spark, odd_dir),
        partial(compare, spark, empty_dir),
    )
