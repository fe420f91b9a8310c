"""Test that point-in-time training sets do not leak data from after the label date."""

import pytest

from brandloom.cli.main import main
from brandloom.operators.examples import assign_splits_by_day
from brandloom.operators.feature_history import point_in_time_features
from brandloom.plans import features, training
from brandloom.queries.training import DATED_EXAMPLES_SQL, preference_model_forward_test
from brandloom.session import run_in_parallel
from brandloom.sources.text_files import read_lines
from tests.helpers import assert_matches_sql, to_multiset, create_df


def test_point_in_time_join_uses_version_as_of_previous_day(spark):
    versions_df = create_df(
        spark,
        "id string, valid_from string, valid_to string, feat1 string, feat2 array<int>",
        [
            ("a", "20240102", "20240104", "first", [0]),
            ("a", "20240104", "20240105", "second", []),
            ("a", "20240107", None, "third", [1]),
        ],
    )
    lookups = [
        (key, f"2024010{day}") for key in ("a", "a", "A", None) for day in range(1, 10)
    ]
    df = point_in_time_features(
        create_df(spark, "id string, dt string", lookups), versions_df
    )
    expected = {3: "first", 4: "first", 5: "second", 8: "third", 9: "third"}
    assert to_multiset(df.drop("feat2")) == to_multiset(
        ("a", f"2024010{d}", value) for d, value in expected.items()
    )


def test_temporal_split_is_chronological_and_keeps_days_intact(spark):
    daily_counts = {"20240101": 5, "20240102": 1, "20240103": 3, "20240104": 1}
    rows = [
        ("c", "1", 1, day) for day, count in daily_counts.items() for _ in range(count)
    ]
    rows += [("c", "1", invalid_label, "20231231") for invalid_label in (None, -1)]
    labels_df = create_df(
        spark, "pcid string, brand string, is_prefer int, dt string", rows
    )
    assert to_multiset(assign_splits_by_day(labels_df).select("dt", "split")) == {
        ("20240101", "train"): 5,
        ("20240102", "train"): 1,
        ("20240103", "validate"): 3,
        ("20240104", "test"): 1,
    }


def test_exports_temporal_splits_and_rejects_stale_feature_history(
    spark, odd_inputs, odd_dir, warehouse
):
    features.publish_layout(warehouse, features.current_layout(odd_inputs))
    io_args = ["--input-folder", odd_dir, "--warehouse", warehouse.root.path]
    assert main(["backfill-features", *io_args]) == 0
    assert main(["export-training-sets", "--by-day", *io_args]) == 0
    test_sql = f"SELECT line FROM ({DATED_EXAMPLES_SQL}) WHERE split = 'test' AND line IS NOT NULL"
    exported_df = read_lines(spark, warehouse.root / training.TEXT_SETS / "test")
    assert not exported_df.isEmpty()
    assert_matches_sql(exported_df, test_sql, odd_dir)

    earlier_layout = features.current_layout(odd_inputs.history_before("2024-02-29"))
    features.publish_layout(warehouse, earlier_layout)
    with pytest.raises(ValueError, match="backfill it again"):
        features.features_as_of(warehouse, odd_inputs["daily_brand_target"])


def test_model_beats_chance_in_out_of_time_validation(spark, sample_dir, empty_dir):
    metrics, empty_metrics = run_in_parallel(
        spark,
        lambda: preference_model_forward_test(spark, sample_dir)
        .select("split", "auc")
        .collect(),
        lambda: preference_model_forward_test(spark, empty_dir).collect(),
    )
    assert len(metrics) == 3 and min(auc for _, auc in metrics) >= 0.6
    assert empty_metrics == []
