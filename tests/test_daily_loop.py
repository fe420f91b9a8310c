"""Test that the incremental daily loop matches a full rebuild despite reruns and interruptions."""

import pytest

from brandloom.cli.main import main
from brandloom.plans import daily_loop, refresh
from brandloom.plans.features import RunningTables, stored_features
from brandloom.queries.features import (
    BRAND_FEATURES_SQL,
    CUSTOMER_FEATURES_SQL,
    with_log_sql,
)
from brandloom.queries.recall import RECALL_LISTS_SQL
from brandloom.sources import outputs
from tests.helpers import assert_matches_sql, files_in


def test_daily_loop_matches_full_rebuild_on_two_dates(
    odd_inputs, odd_dir, warehouse, monkeypatch
):
    def run_loop(day: str, options: str = "") -> None:
        io_args = f"--input-folder {odd_dir} --warehouse {warehouse.root} --brand-table labels"
        assert (
            main(
                f"daily-loop {io_args} --target-date {day} --epochs 2 {options}".split()
            )
            == 0
        )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "refresh_brand_features", raise_interrupted)
        tables = RunningTables(brand_table="labels")
        daily_loop.update_from_log(odd_inputs, warehouse, "2024-03-10", tables)
    run_loop("2024-03-10")
    run_loop("2024-03-14", "--best-epoch --continue-from 2024-03-10")
    files_before = files_in(warehouse.root)
    run_loop("2024-03-14")
    assert (
        files_in(warehouse.root) == files_before
        and (warehouse.root / "labels").exists()
    )

    for day, next_day in [("2024-03-10", "2024-03-11"), ("2024-03-14", "2024-03-15")]:
        run = warehouse.for_date(day)
        features = stored_features(run)
        for df, statement in [
            (features.customers, CUSTOMER_FEATURES_SQL),
            (features.brands, BRAND_FEATURES_SQL),
            (run[outputs.RECALL_LISTS].read(), RECALL_LISTS_SQL),
        ]:
            assert_matches_sql(df, with_log_sql(statement, next_day), odd_dir)
    report = run[outputs.PREFERENCE_MODEL].read_report()
    assert report["settings"]["epochs"] == 2 and report["continued_from"].endswith(
        "2024-03-10"
    )
    assert not warehouse.spark.read.orc(f"{warehouse.root}/rerank_lists").isEmpty()
