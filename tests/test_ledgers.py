"""Tests for append-only tables: idempotency, compaction and cost proportional to change size."""

from collections import Counter

import pyarrow.orc
import pytest

from brandloom.operators.joins import filter_by_keys
from brandloom.plans import refresh
from brandloom.plans.change_feeds import apply_differences
from brandloom.sources import ledgers, outputs
from brandloom.sources.ledgers import LedgerSpec, MergeStrategy
from brandloom.sources.scratch import materialize
from tests.helpers import to_multiset, files_in, create_df

SCHEMA = "pcid string, views bigint"
SUM_SPEC = LedgerSpec("sums", SCHEMA, ("pcid",), MergeStrategy.SUM)
LATEST = LedgerSpec("latest", SCHEMA, ("pcid",), MergeStrategy.LATEST)


def count_stored_rows(folder) -> int:
    orc_files = (path for path in files_in(folder) if path.suffix == ".orc")
    return sum(pyarrow.orc.ORCFile(path).nrows for path in orc_files)


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total shuffle records written in its final plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_sum_appends_are_idempotent_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(ledgers, "MAX_PARTS", 2)
    table, expected = warehouse[SUM_SPEC], Counter()
    assert table.read().isEmpty()
    for i in range(5):
        change = {None: 1, "a": i, f"c{i}": 2}
        expected.update(change)
        for change_id in (f"change {i}", "change 0"):
            table.append(create_df(spark, SCHEMA, change.items()), change_id)
    assert to_multiset(table.read()) == to_multiset(expected.items())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2
    assert to_multiset(table.change("change 1")) == to_multiset(
        [(None, 1), ("a", 1), ("c1", 2)]
    )
    assert to_multiset(table.read(version=1)) == to_multiset(table.change("change 0"))


def test_tombstone_survives_partial_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(ledgers, "MAX_PARTS", 2)
    table = warehouse[LATEST]
    change_schema = f"{SCHEMA}, deleted boolean"
    table.append(
        spark.range(20_000).selectExpr("string(id) pcid", "xxhash64(id) views"), "all"
    )
    table.append(
        create_df(spark, change_schema, [("1", None, True), ("2", 5, False)]), "first"
    )
    with pytest.raises(Exception, match="cut short"):
        table.append(
            spark.sql("SELECT '3' pcid, raise_error('cut short') views"), "second"
        )
    table.append(
        create_df(spark, change_schema, [("2", 6, False), ("2", 7, False)]), "second"
    )
    lookup_keys = create_df(spark, "pcid string", [("1",), ("2",)])
    assert to_multiset(table.read(lookup_keys)) == to_multiset([("2", 6), ("2", 7)])
    assert count_stored_rows(table.folder) == 20_000 + 2 + 2 + 3


def test_change_feed_contains_only_diffs_and_records_corrections_separately(
    spark, warehouse
):
    old_rows = [("same", 1), ("moved", None), ("gone", 3)]
    new_rows = [("same", 1), ("moved", 2), ("came", 4)]
    table = warehouse[LATEST]
    feed = warehouse[outputs.change_feed(LATEST)]
    for batch_id, rows in [
        ("mon", old_rows),
        ("tue", new_rows),
        ("tue", new_rows),
        ("tue", [*new_rows, ("late", 1)]),
    ]:
        apply_differences(table, feed, create_df(spark, SCHEMA, rows), batch_id)
    assert to_multiset(table.read()) == to_multiset(rows) and table.version == 3
    assert sorted(feed.read().select("delivery", "pcid", "change").collect()) == [
        ("tue", "came", "insert"),
        ("tue", "gone", "delete"),
        ("tue", "moved", "update"),
        ("tue.2", "late", "insert"),
    ]


def test_incremental_batch_writes_only_changed_customers(spark, warehouse):
    scope_df = spark.range(20_000).selectExpr("string(id) AS userid")
    columns = "string(id DIV 5) AS pcid", "id % 5 AS sect_b_cd", "1L AS view_cnt"
    views = spark.range(100_000).selectExpr(*columns)
    refresh.refresh_customer_features(warehouse, "history", views, scope_df)
    count_before = count_stored_rows(warehouse.root)
    daily_views = views.filter("sect_b_cd = 0 AND bigint(pcid) < 100")
    refresh.refresh_customer_features(warehouse, "day", daily_views, scope_df)
    # Three rows per customer (total, features, change feed entry), plus one for the day's category.
    assert count_stored_rows(warehouse.root) - count_before == 3 * 100 + 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lookup_shuffle_size_does_not_grow_with_state_size(
    spark, session_settings, broadcast_limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lookup_keys = materialize(
        spark.range(0, 5000, 5).selectExpr("id", "string(id) AS pcid")
    )
    for num_rows in (10_000, 500_000):
        matched_df = filter_by_keys(
            spark.range(num_rows).selectExpr("id", "string(id) AS pcid"), lookup_keys
        )
        assert count_shuffled_rows(matched_df) < 3500
        assert to_multiset(matched_df) == to_multiset(lookup_keys)
