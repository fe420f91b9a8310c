"""Event log batches are processed without unnecessary shuffles."""

import re
from datetime import date

from brandloom.operators import daily_counts
from brandloom.plans import loads
from brandloom.sources.inputs import Inputs
from brandloom.sources.quarantine import QuarantineTables
from tests.helpers import to_multiset
from tests.shop import make_event, write_tables
from tests.test_task_sizes import count_rows_per_task


def test_only_low_volume_days_are_consolidated_before_write(
    spark, warehouse, tmp_path, monkeypatch, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    days = [date(2024, 3, 1)] * 400 + [date(2024, 3, 2)] * 10
    events = [
        make_event(i, "a", "view", day.isoformat(), prd_id="p")
        for i, day in enumerate(days)
    ]
    tables = {"shop_events": events * 2, "products": [("p", "7", 5)]}
    inputs = Inputs.from_folder(spark, write_tables(tmp_path / "inputs", tables))
    monkeypatch.setattr(
        QuarantineTables, "store", lambda self, warehouse, df, partitions: df
    )
    output_df = loads.ingest_events(inputs, warehouse)
    high_volume_sizes, low_volume_sizes = (
        count_rows_per_task(output_df.filter(f"dt = '2024030{day}'")) for day in (1, 2)
    )
    assert sum(high_volume_sizes) == 400 and len(high_volume_sizes) > 1
    assert low_volume_sizes == [10]


def test_deduplicated_events_are_counted_with_one_shuffle(
    odd_inputs, warehouse, capsys
):
    stored_df = loads.ingest_events(odd_inputs, warehouse)
    for count_fn in (daily_counts.daily_cust_category, daily_counts.daily_cust_product):
        counts = count_fn(stored_df, has_copies=False)
        counts.explain()
        assert len(re.findall("Exchange", capsys.readouterr().out)) == 1
        assert to_multiset(counts) == to_multiset(count_fn(odd_inputs["shop_events"]))
