"""Tests that physical plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators import features, rerank
from brandloom.operators.catalog import filter_in_catalog
from brandloom.operators.dwell import eligible_pairs
from brandloom.operators.events import branded_events, validate_events, with_brand
from brandloom.operators.joins import look_up
from brandloom.operators.layout import FeatureLayout
from brandloom.operators.ordering import sort_evenly
from brandloom.operators.pairs import FeatureSet, with_lines
from brandloom.queries import dwell, recall
from brandloom.queries.features import brand_category_shares, customer_category_shares
from tests.helpers import to_multiset, create_df

NUM_ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(session_settings):
    """Disable auto-broadcast joins, AQE partition coalescing and AQE skew join handling."""
    session_settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )


@pytest.fixture(scope="module")
def hot_log(spark) -> tuple[DataFrame, DataFrame]:
    """Return (events, products); a third of events share one prd_id and a third have a null one."""
    events = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id AS event_id",
        "md5(string(id)) AS pcid",
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id % 2100) END AS prd_id",
    )
    products = spark.range(2000).selectExpr(
        "string(id) prd_id", "string(id) brd_id", "id cate1"
    )
    return events, products


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition, hashing all columns to prevent pruning."""
    partition_ids = df.select(
        F.spark_partition_id(), F.xxhash64(*df.columns)
    ).toArrow()[0]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    hot_log, nothing_is_small, how
):
    events, products = hot_log
    products = products.union(products.filter("prd_id IN ('0', '7')"))
    unsalted_df = events.join(products, "prd_id", how)
    salted_df = look_up(events, products, "prd_id", how)
    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert max_rows_per_task(salted_df) < max_rows_per_task(unsalted_df) / 3


@pytest.mark.parametrize("join", [features.brand_visits, with_brand])
def test_hot_product_is_spread_across_partitions(hot_log, nothing_is_small, join):
    assert max_rows_per_task(join(*hot_log)) < NUM_ROWS / 6


def test_hot_customer_and_brand_are_spread_across_partitions(spark, nothing_is_small):
    key_expr = "string(if(id % 3 = 0, 0, id % 500))"
    pairs = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        f"{key_expr} AS userid", f"{key_expr} AS brand"
    )
    feature_dfs = (
        spark.range(500).selectExpr(
            f"string(id) AS {id_col}", "'0:1.0' AS feat1", "array(0L) feat2"
        )
        for id_col in ("pcid", "brd_id")
    )
    layout = FeatureLayout(create_df(spark, "cate1 long, cat_id long", [(5, 0)]), 1)
    assert (
        max_rows_per_task(with_lines(pairs, FeatureSet(layout, *feature_dfs)))
        < NUM_ROWS / 6
    )


def test_duplicate_events_are_preaggregated_before_shuffle(odd_inputs, plan_of):
    events, products = odd_inputs.require("shop_events", "products")
    for cleaned_df in (
        validate_events(events, products),
        branded_events(events, products, ["view"]),
    ):
        pre_shuffle_plan = plan_of(cleaned_df, "simple").split(
            "Exchange hashpartitioning"
        )[1]
        assert re.search(r"HashAggregate\(keys=.*event_id", pre_shuffle_plan)


def test_full_events_are_shuffled_once_when_products_are_too_large_to_broadcast(
    odd_inputs, plan_of, session_settings
):
    events, products = odd_inputs.require("shop_events", "products")
    expected = to_multiset(validate_events(events, products))
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    validated_df = validate_events(events, products)
    shuffles = re.findall(r"\) Exchange\nInput .*", plan_of(validated_df))
    assert (
        sum("referrer" in columns or "count#" in columns for columns in shuffles) == 1
    )
    assert to_multiset(validated_df) == expected


def test_hot_brand_pairs_are_spread_across_partitions(spark, nothing_is_small):
    pairs = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id % 2 AS target_date",
        "id AS userid",
        "if(id % 3 = 0, 0, id % 499) AS brand",
        "1 AS dwell",
        "3 AS customer_brands",
    )
    brands = spark.range(998).selectExpr(
        "id % 2 AS target_date",
        "id DIV 2 AS brand",
        "1 AS visitors",
        "id % 2 = 0 AS eligible",
    )
    eligible_df = eligible_pairs(pairs, brands)
    in_catalog_df = filter_in_catalog(pairs, brands)
    assert (eligible_df.count(), in_catalog_df.count()) == (NUM_ROWS / 2, NUM_ROWS)
    assert (
        max_rows_per_task(eligible_df) < NUM_ROWS / 12
        and max_rows_per_task(in_catalog_df) < NUM_ROWS / 6
    )


def test_sort_spreads_equal_keys_across_partitions(hot_log, nothing_is_small):
    assert max_rows_per_task(sort_evenly(hot_log[0], ["prd_id"])) < NUM_ROWS / 6


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_event_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, plan_of, session_settings, broadcast_limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plan = plan_of(dwell.dwell_last_7_days(spark, odd_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    for predicate in (
        "GreaterThanOrEqual(event_ts",
        "LessThan(event_ts",
        "EqualTo(event_type",
    ):
        assert predicate in pushed_filters
    assert "referrer" not in plan and "received_at" not in plan


def test_daily_rows_are_aggregated_before_join_even_with_small_scope(
    spark, odd_dir, plan_of
):
    for query in (recall.recall_top_brands, customer_category_shares):
        plan = plan_of(query(spark, odd_dir), "simple")
        assert plan.index("Join") < plan.index("partial_sum")


def test_recall_shuffles_totals_twice_and_windows_share_one_shuffle(
    spark, odd_dir, plan_of, nothing_is_small
):
    plan = plan_of(recall.recall_top_brands(spark, odd_dir), "simple")
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), 16\)", re.sub(r"#\d+", "", plan)
    )
    # The third shuffle is for the table of in-scope customers.
    assert sorted(shuffles) == ["userid", "userid", "userid, brand"]
    assert "partial_sum" in plan and "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "query",
    [
        recall.recall_scores,
        recall.recall_backtest,
        recall.brand_catalog,
        customer_category_shares,
        brand_category_shares,
        dwell.dwell_last_7_days,
    ],
)
def test_plans_avoid_single_partition_and_python_udfs_and_broadcast_only_hot_keys(
    spark, odd_dir, plan_of, nothing_is_small, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python|InArrow", plan)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", plan)
    assert all("salts" in columns for columns in broadcasts)


def test_top_k_limit_is_applied_before_shuffle(spark, plan_of):
    scored_df = create_df(
        spark, "userid string, brand string, score double", [("a", "1", 0.5)] * 9
    )
    catalog = create_df(
        spark, "brand string, brd_nm string, cnt long", [("1", "One", 1)]
    )
    plan = plan_of(rerank.top_entries(scored_df, catalog), "simple")
    assert re.search("WindowGroupLimit.*8, Partial", plan)
