"""Ingestion limits event log scans and balances partitions despite date skew and duplicates."""

import re

import pytest

from brandloom.operators import partitions
from brandloom.operators.day_tasks import DayPartitioner
from brandloom.plans.loads import ingest_events
from brandloom.queries.loads import EVENT_STATUS_SQL, event_log_ingest
from brandloom.sources.inputs import Inputs
from brandloom.sources.quarantine import QuarantineTables
from tests.helpers import assert_matches_sql
from tests.shop import make_event, write_tables
from tests.test_task_sizes import count_rows_per_task


@pytest.fixture
def rows_to_store(warehouse, monkeypatch, session_settings):
    """Return a function that builds the DataFrame ingestion would write, with auto-broadcast off."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        QuarantineTables, "store", lambda self, warehouse, df, partitions: df
    )
    return lambda inputs: ingest_events(inputs, warehouse)


def test_full_events_event_ids_and_products_are_each_scanned_once(
    rows_to_store, odd_inputs, capsys
):
    rows_to_store(odd_inputs).explain("formatted")
    plan = capsys.readouterr().out
    scans = re.findall("ReadSchema: .*", plan)
    shuffles = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(scans) == 3 and sum("referrer" in columns for columns in scans) == 1
    assert (
        len(shuffles) == 4 and sum("referrer" in columns for columns in shuffles) == 1
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_event_status_matches_reference_sql_without_broadcast(
    spark, session_settings, request, tables
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(event_log_ingest(spark, input_dir), EVENT_STATUS_SQL, input_dir)


def test_hot_dates_null_timestamps_and_duplicates_do_not_skew_partitions(
    spark, rows_to_store, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1000)
    timestamps = ["2024-03-01"] * 6000 + [None] * 3000
    events = [
        make_event(i, "a", "view", ts, "2024-03-02", prd_id="p")
        for i, ts in enumerate(timestamps)
    ]
    tables = {"shop_events": events + events[:1] * 3000, "products": [("p", "7", 5)]}
    partition_sizes = []
    original_gather = DayPartitioner.gather

    def spy_gather(partitioner, df):
        partition_sizes.append(count_rows_per_task(original_gather(partitioner, df)))
        return original_gather(partitioner, df)

    monkeypatch.setattr(DayPartitioner, "gather", spy_gather)
    output_df = rows_to_store(
        Inputs.from_folder(spark, write_tables(tmp_path / "inputs", tables))
    )
    assert (
        list(map(sum, partition_sizes)) == [9000, 9000]
        and max(map(max, partition_sizes)) < 1200
    )
    counts = output_df.groupBy("copies", "brd_id").count().collect()
    assert sorted(counts) == [(1, "7", 8999), (3001, "7", 1)]
