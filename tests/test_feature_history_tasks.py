"""Test that feature history partitions grow in number, not size, as customers are added."""

import pytest

from brandloom.operators import feature_history, partitions, totals
from brandloom.operators.feature_history import feature_versions, point_in_time_features
from brandloom.operators.layout import FeatureLayout
from tests.helpers import create_df
from tests.test_task_sizes import ROWS_PER_TASK, count_rows_per_task


@pytest.mark.parametrize("customers", [1000, 3000])
def test_feature_versions_have_bounded_partition_size(spark, monkeypatch, customers):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    views = spark.range(2 * customers).selectExpr(
        "string(id DIV 2) pcid",
        "id % 2 sect_b_cd",
        "1L view_cnt",
        "string(20240101 + id % 2) dt",
    )
    visits = create_df(spark, "brd_id string, cate1 long, pcid string, dt string", [])
    scope = views.selectExpr("pcid AS userid")
    layout = FeatureLayout.of(views)
    partition_sizes = count_rows_per_task(
        feature_versions(views, scope, visits, layout)
    )
    assert sum(partition_sizes) == 2 * customers
    assert max(partition_sizes) < 1.5 * ROWS_PER_TASK


def test_daily_view_aggregation_has_bounded_partition_size(
    spark, session_settings, monkeypatch
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 2000)
    captured_dfs = []
    monkeypatch.setattr(
        feature_history, "_versions", lambda df, *_: captured_dfs.append(df) or df
    )
    views = spark.range(40_000).selectExpr(
        "string(id DIV 2) pcid", "id % 2 sect_b_cd", "1L view_cnt", "'20240101' dt"
    )
    visits = create_df(spark, "brd_id string, cate1 long, pcid string, dt string", [])
    feature_versions(
        views, views.selectExpr("pcid AS userid"), visits, FeatureLayout.of(views)
    )
    partition_sizes = count_rows_per_task(captured_dfs[0])
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 1.5 * 2000


@pytest.mark.parametrize("customers", [1000, 3000])
def test_point_in_time_join_has_bounded_partition_size(spark, monkeypatch, customers):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)
    lookups = spark.range(customers).selectExpr("string(id) id", "'20240102' dt")
    versions = lookups.selectExpr(
        "id",
        "'20240101' valid_from",
        "string(NULL) valid_to",
        "'0:1' feat1",
        "array(0L) feat2",
    )
    partition_sizes = count_rows_per_task(point_in_time_features(lookups, versions))
    assert sum(partition_sizes) == customers
    assert max(partition_sizes) < ROWS_PER_TASK
