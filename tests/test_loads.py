"""Loads are idempotent and overwrite only the affected date partitions."""

import pytest
from pyspark.sql import functions as F

from brandloom.functions.days import Days, utc_midnight
from brandloom.plans import loads
from brandloom.queries.loads import DAILY_CUST_BRAND_SQL, MERGED_HISTORY_SQL
from brandloom.sources import outputs
from brandloom.sources.inputs import INPUT_COLUMNS, Inputs
from tests.helpers import assert_matches_sql, to_multiset, files_in
from tests.shop import make_event, write_tables


def test_ingestion_is_idempotent_and_preserves_distinct_events(odd_inputs, warehouse):
    for _ in range(2):
        stored_df = loads.ingest_events(odd_inputs, warehouse)
    events = stored_df.select(*INPUT_COLUMNS["shop_events"])
    assert to_multiset(events) == to_multiset(odd_inputs["shop_events"].distinct())
    accepted_statuses, quarantined_statuses = (
        {row.status for row in warehouse[table].read().collect()}
        for table in (outputs.EVENTS.accepted, outputs.EVENTS.quarantined)
    )
    assert accepted_statuses == {"ok"}
    assert (
        len(quarantined_statuses - accepted_statuses) == len(quarantined_statuses) == 5
    )
    assert "dt=20240301" in warehouse[outputs.EVENTS.accepted].folder.names()


def test_reingesting_day_accepts_quarantined_events_once_product_is_known(
    spark, warehouse, tmp_path
):
    events = [
        make_event(day, "a", "view", f"2024-03-0{day}", prd_id="new") for day in (1, 2)
    ]
    events.append(make_event(3, "a", "view", None, "2024-03-01"))
    for products, date_range in [
        ([], None),
        ([("new", "7", 5)], Days.only("2024-03-02")),
    ]:
        tables = {"shop_events": events, "products": products}
        inputs = Inputs.from_folder(
            spark, write_tables(tmp_path / str(len(products)), tables)
        )
        stored_df = loads.ingest_events(inputs, warehouse, date_range)
    assert sorted(stored_df.select("event_id", "status", "dt").collect()) == [
        (1, "unknown_product", "20240301"),
        (2, "ok", "20240302"),
        (3, "no_time", None),
    ]


def test_daily_reload_is_idempotent_and_overwrites_only_target_partition(
    odd_inputs, odd_dir, warehouse
):
    load_kwargs = {
        "inputs": odd_inputs,
        "warehouse": warehouse,
        "kind": "cust_brand",
        "output_table": "t",
    }
    loads.load_daily(
        **load_kwargs, mode="all", start_date="2024-03-01", target_date="2024-03-14"
    )
    files_before = files_in(warehouse.root)
    stored_df = loads.load_daily(**load_kwargs, mode="day", target_date="2024-03-10")
    assert_matches_sql(stored_df, DAILY_CUST_BRAND_SQL, odd_dir)
    changed_files = files_in(warehouse.root).items() ^ files_before.items()
    assert {path.parent.name for path, _ in changed_files if path.suffix == ".orc"} == {
        "dt=20240310"
    }


@pytest.mark.parametrize("mode, start_date", [("all", None), ("week", "2024-03-01")])
def test_load_rejects_unknown_mode_or_missing_start_date(mode, start_date):
    with pytest.raises(ValueError, match="mode"):
        loads.days_to_load(mode, start_date, "2024-03-14")


def test_incremental_log_merge_is_idempotent(odd_inputs, odd_dir, warehouse):
    date_range = Days.between("2023-09-01", "2024-03-14")
    table = warehouse[outputs.CUST_BRAND_HISTORY]
    initial_events = odd_inputs["shop_events"].filter(
        F.col("received_at") < utc_midnight("2024-03-11")
    )
    loads.merge_log_into_history(
        odd_inputs.replacing(shop_events=initial_events), warehouse, date_range
    )
    unaffected_files = files_in(table.folder / "dt=20240131")
    for _ in range(2):
        merged_df = loads.merge_log_into_history(odd_inputs, warehouse, date_range)
    assert_matches_sql(merged_df, MERGED_HISTORY_SQL, odd_dir)
    assert files_in(table.folder / "dt=20240131") == unaffected_files
