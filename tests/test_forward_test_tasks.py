"""Partition sizes stay bounded as input grows for joins, first-visit aggregation and AUC."""

import pytest
from pyspark.sql import functions as F

from brandloom.operators import feature_history, joins, metrics, partitions, totals
from brandloom.operators.layout import FeatureLayout
from tests.helpers import to_multiset, create_df
from tests.test_task_sizes import count_rows_per_task

NUM_ROWS = 40_000
ROWS_PER_TASK = 2000


@pytest.fixture(autouse=True)
def small_tasks(session_settings, monkeypatch):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    for module in (joins, partitions, totals):
        monkeypatch.setattr(module, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key", ["id DIV 2", "if(id % 4 = 0, 7, id DIV 2)"])
def test_lookup_join_has_bounded_partition_size(spark, how, key):
    df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", f"{key} AS pcid", "id % 2 AS dt"
    )
    lookup_df = spark.range(NUM_ROWS - 100).selectExpr(
        "id DIV 2 AS pcid", "id % 2 AS dt", "id AS feature"
    )
    joined_df = joins.look_up(df, lookup_df, "pcid", how, ["dt"])
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, ["pcid", "dt"], how)
    )
    assert max(count_rows_per_task(joined_df)) < 2.5 * ROWS_PER_TASK


def test_first_visit_aggregation_has_bounded_partition_size(spark, monkeypatch):
    visits = spark.range(NUM_ROWS).selectExpr(
        "'b' AS brd_id",
        "1L AS cate1",
        "if(id < 4000, 'crawler', string(id DIV 2)) AS pcid",
        "string(20240102 - id % 2) AS dt",
    )
    views = create_df(
        spark, "pcid string, sect_b_cd long, view_cnt long, dt string", []
    )
    scope_df = views.selectExpr("pcid AS userid")
    layout = FeatureLayout.of(views)
    original_group_by = type(visits).groupBy
    group_by_inputs = {}

    def spy_group_by(df, *keys):
        if "pcid" in df.columns:
            group_by_inputs[tuple(map(str, keys))] = df
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(visits), "groupBy", spy_group_by)
    monkeypatch.setattr(feature_history, "_versions", lambda deltas, *_: deltas)
    deltas = feature_history.feature_versions(views, scope_df, visits, layout)
    assert to_multiset(deltas) == {("brand", "b", 1, "20240101", 18_001): 1}
    assert (
        max(count_rows_per_task(group_by_inputs["id", "cate1", "dt"])) < ROWS_PER_TASK
    )


def test_lookup_date_aggregation_has_bounded_partition_size(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        feature_history, "in_bounded_tasks", lambda df, _: captured_dfs.append(df) or df
    )
    lookup_keys = spark.range(NUM_ROWS).selectExpr(
        "string(id DIV 2) id", "'20240102' dt"
    )
    schema = (
        "id string, valid_from string, valid_to string, feat1 string, feat2 array<int>"
    )
    feature_history.point_in_time_features(lookup_keys, create_df(spark, schema, []))
    partition_sizes = count_rows_per_task(captured_dfs[0])
    assert sum(partition_sizes) == NUM_ROWS // 2
    assert max(partition_sizes) < ROWS_PER_TASK


def test_auc_ranking_has_bounded_partition_size(spark, monkeypatch):
    original_combine = metrics._combine
    captured_dfs = []
    monkeypatch.setattr(
        metrics,
        "_combine",
        lambda df, *keys: captured_dfs.append(df) or original_combine(df, *keys),
    )
    counts = spark.range(NUM_ROWS).selectExpr(
        "'test' AS split",
        "id / 7 AS score",
        "id % 2 AS positives",
        "1 - id % 2 AS negatives",
    )
    class_size = NUM_ROWS // 2
    assert to_multiset(metrics.auc(counts, ["split"])) == to_multiset(
        [("test", class_size, class_size, (class_size + 1) / NUM_ROWS)]
    )
    assert max(count_rows_per_task(captured_dfs[0])) < 1.5 * ROWS_PER_TASK


def test_auc_handles_special_values_and_ties_across_partitions(spark):
    special_values = [None, float("nan"), float("inf"), 0.0, -0.0]
    index = (F.col("id") % 7).cast("int")
    score = F.when(
        index < len(special_values), F.get(F.lit(special_values), index)
    ).otherwise(F.col("id") % 999 - 500)
    df = spark.range(NUM_ROWS).select(
        F.expr("nullif(id % 2, 0) AS model"),
        F.expr("int(pmod(hash(id), 7) < id % 7) AS label"),
        score.alias("score"),
    )
    counts = df.selectExpr(
        "model", "score", "label AS positives", "1 - label AS negatives"
    )
    single_partition_auc = metrics.auc(counts, ["model"], small_groups=True)
    assert to_multiset(metrics.auc(counts, ["model"])) == to_multiset(
        single_partition_auc
    )
