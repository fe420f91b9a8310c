import pytest

from brandloom.functions.days import Days
from brandloom.operators.layout import FeatureLayout
from brandloom.operators.pairs import FeatureSet, with_affinity, with_lines
from brandloom.plans import features, refresh
from brandloom.plans.change_feeds import apply_differences
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse
from tests import shop
from tests.helpers import to_multiset, create_df

FEATURES_SCHEMA = "feat1 string, feat2 array<long>"


@pytest.fixture(scope="module")
def published(spark, odd_inputs) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    features.publish_features(odd_inputs, warehouse)
    return warehouse


def test_layout_indexes_categories_by_code_and_stores_offsets(published):
    codes = sorted([*shop.CATEGORIES, shop.NEW_CATEGORY])
    assert sorted(published[outputs.CATEGORY_NUMBERING].read().collect()) == [
        (code, index) for index, code in enumerate(codes)
    ]
    assert published[outputs.FEATURE_OFFSETS].read().collect() == [(0, 6, 13)]


def test_offsets_are_stored_for_empty_layout(spark, empty_dir, warehouse):
    layout = features.current_layout(Inputs.from_folder(spark, empty_dir))
    assert features.publish_layout(warehouse, layout).isEmpty()
    assert warehouse[outputs.FEATURE_OFFSETS].read().collect() == [(0, 0, 1)]


def test_thresholds_apply_to_rounded_shares_in_every_category(published):
    customers = {
        row.pcid: row[1:]
        for row in published[outputs.CUSTOMER_FEATURES].read().collect()
    }
    # This customer's 200 views are split 1/19/180, with the 180 in the last category.
    assert customers["halves"] == ("1:0.1 5:0.9", [1, 5])
    assert not {"idle", "cancelled", "absent", "c0", None} & set(customers)


def test_pairs_in_unknown_categories_are_reported(published):
    report = published[outputs.BRAND_FEATURES].read_report()
    assert report["pairs_in_unknown_categories"] == 2


def test_rejects_features_with_stale_layout(odd_inputs, warehouse):
    features.publish_features(odd_inputs.history_before("2024-02-29"), warehouse)
    features.publish_layout(warehouse, features.current_layout(odd_inputs))
    with pytest.raises(ValueError, match="doesn't fit the stored layout"):
        features.stored_features(warehouse)


def test_rejects_features_with_different_layout_of_same_size(odd_inputs, warehouse):
    layout = features.publish_features(odd_inputs, warehouse).layout
    features.publish_layout(
        warehouse, FeatureLayout(layout.numbering.replace(40, 41, "cate1"), 6)
    )
    with pytest.raises(ValueError, match="doesn't fit the stored layout"):
        features.stored_features(warehouse)


def test_match_flag_requires_shared_strong_category(spark):
    layout = FeatureLayout(
        create_df(spark, "cate1 long, cat_id long", [(5, 0), (7, 1)]), 2
    )
    customers = create_df(
        spark, f"pcid string, {FEATURES_SCHEMA}", [("a", "0:0.95 1:0.05", [0])]
    )
    brands = create_df(
        spark,
        f"brd_id string, {FEATURES_SCHEMA}",
        [("1", "2:1.0", [0]), ("2", "3:1.0", [1])],
    )
    pairs = create_df(
        spark, "userid string, brand string", [("a", "1"), ("a", "2"), ("b", "1")]
    )
    feature_set = FeatureSet(layout, customers, brands)
    assert sorted(with_lines(pairs, feature_set).collect()) == [
        ("a", "1", True, "0:0.95 1:0.05 2:1.0 5:1"),
        ("a", "2", False, "0:0.95 1:0.05 3:1.0"),
    ]
    affinities = with_affinity(pairs, feature_set).selectExpr("brand", "string(score)")
    assert dict(affinities.collect()) == {"1": "0.9500", "2": "0.0500"}


def test_share_matrix_has_one_column_per_category_code(spark, odd_inputs, warehouse):
    features.publish_share_matrix(odd_inputs, warehouse)
    matrix_df = spark.read.orc(f"{warehouse.root}/customer_category_matrix")
    assert matrix_df.columns == [
        "pcid",
        "total",
        "5",
        "40",
        "50",
        "101",
        "102",
        "10001",
    ]
    assert matrix_df.filter("pcid = 'halves'").collect() == [
        ("halves", 200, 0, 0.1, 0, 0, 0, 0.9)
    ]


def test_incremental_refresh_matches_full_rebuild_with_late_data_and_reprocessed_days(
    odd_inputs, warehouse, published
):
    on_time_filter = (
        "dt = '20240229' OR pmod(hash(pcid, dt), 3) > 0 OR pcid = 'cancelled'"
    )
    daily_tables = ("daily_sect_view_cnt", "daily_prd_view_cnt")
    on_time_inputs = odd_inputs.replacing(
        **{name: odd_inputs[name].filter(on_time_filter) for name in daily_tables}
    )
    refresh.refresh_features(
        on_time_inputs, warehouse, Days.between("2023-09-01", "2024-02-28")
    )
    for start_date, end_date in [
        ("2024-02-23", "2024-02-29"),
        ("2023-09-01", "2024-02-23"),
    ]:
        refresh.refresh_features(
            odd_inputs, warehouse, Days.between(start_date, end_date)
        )
    incremental, rebuilt = map(features.stored_features, (warehouse, published))
    assert incremental.layout.codes() == rebuilt.layout.codes()
    assert to_multiset(incremental.customers) == to_multiset(rebuilt.customers)
    assert to_multiset(incremental.brands) == to_multiset(rebuilt.brands)
    changes = warehouse[
        outputs.change_feed(outputs.INCREMENTAL_CUSTOMER_FEATURES)
    ].read()
    assert dict(changes.select("pcid", "change").collect())["cancelled"] == "delete"


def test_refresh_recomputes_only_affected_customers_unless_all_may_be_stale(
    spark, warehouse, monkeypatch
):
    def process_batch(batch_id: str, userids: str, *views: tuple) -> dict[str, str]:
        views = create_df(spark, "pcid string, sect_b_cd long, view_cnt long", views)
        scope_df = create_df(spark, "userid string", [(userid,) for userid in userids])
        refresh.refresh_customer_features(warehouse, batch_id, views, scope_df)
        stored_df = warehouse[outputs.INCREMENTAL_CUSTOMER_FEATURES].read()
        return dict(stored_df.select("pcid", "feat1").collect())

    recomputed_ids = []

    def spy_apply_differences(table, feed, new_df, delivery, only, **metadata):
        if delivery == "lost":
            raise InterruptedError
        recomputed_ids.append("".join(sorted(row.pcid for row in new_df.collect())))
        apply_differences(table, feed, new_df, delivery, only, **metadata)

    monkeypatch.setattr(refresh, "apply_differences", spy_apply_differences)
    process_batch("history", "abc", *((pcid, 5, 1) for pcid in "abcd"))
    # Customer a has new views, b is unchanged, c leaves the scope and d enters it.
    assert process_batch("usual", "abd", ("a", 5, -1)) == {"b": "0:1.0", "d": "0:1.0"}
    assert process_batch("category", "abd", ("a", 1, 1)) == {
        "a": "0:1.0",
        "b": "1:1.0",
        "d": "1:1.0",
    }
    with pytest.raises(InterruptedError):
        process_batch("lost", "abd", ("b", 1, 3))
    assert process_batch("after", "abd", ("a", 1, 1))["b"] == "0:0.75 1:0.25"
    assert process_batch("next", "abd", ("d", 1, 1))["d"] == "0:0.5 1:0.5"
    assert recomputed_ids == ["abc", "d", "abd", "ab", "d"]
