"""Stored tables remain consistent across write failures and retries."""

from pathlib import Path

import pytest

from brandloom.sources.files import Location
from brandloom.sources.scratch import materialize, staged
from brandloom.sources.tables import MissingTableError, Table, TableSpec, Warehouse
from tests.helpers import to_multiset, files_in, create_df

SCHEMA = "dt string, pcid string, views bigint"
UNPARTITIONED_SPEC = TableSpec("plain", SCHEMA)
PARTITIONED_SPEC = TableSpec("by_day", SCHEMA, "dt")
KEYS = ["dt", "pcid"]
INITIAL_ROWS = [("01", "a", 1), ("01", None, 2), ("02", "b", 3)]


def add(table: Table, rows: list[tuple], change_id: str) -> None:
    def sum_views(stored_df, updates_df):
        return stored_df.union(updates_df).groupBy(*KEYS).sum().toDF(*stored_df.columns)

    table.merge(create_df(table.spark, SCHEMA, rows), sum_views, change_id)


def test_uncommitted_table_cannot_be_read(spark, warehouse):
    create_df(spark, SCHEMA, INITIAL_ROWS).write.orc(
        warehouse[UNPARTITIONED_SPEC].folder.path
    )
    with pytest.raises(MissingTableError):
        warehouse[UNPARTITIONED_SPEC].read()


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    stored_df = warehouse[UNPARTITIONED_SPEC].overwrite(
        create_df(spark, SCHEMA, INITIAL_ROWS)
    )
    warehouse[UNPARTITIONED_SPEC].overwrite(stored_df.filter("views > 1"))
    assert to_multiset(
        spark.read.orc(warehouse[UNPARTITIONED_SPEC].folder.path)
    ) == to_multiset(INITIAL_ROWS[1:])


def test_failed_overwrite_preserves_previous_table(spark, warehouse):
    stored_df = warehouse[UNPARTITIONED_SPEC].overwrite(
        create_df(spark, SCHEMA, INITIAL_ROWS)
    )
    with pytest.raises(Exception, match="no scores today"):
        failing_expr = "if(views < 3, views, raise_error('no scores today')) AS views"
        warehouse[UNPARTITIONED_SPEC].overwrite(
            stored_df.selectExpr("dt", "pcid", failing_expr)
        )
    assert to_multiset(warehouse[UNPARTITIONED_SPEC].read()) == to_multiset(
        INITIAL_ROWS
    )


def test_failed_directory_swap_restores_previous_table(spark, warehouse, monkeypatch):
    stored_df = warehouse[UNPARTITIONED_SPEC].overwrite(
        create_df(spark, SCHEMA, INITIAL_ROWS)
    )
    original_rename = Location.rename
    rename_targets = []

    def fail_second_rename(source: Location, target: Location) -> None:
        if not target.path.endswith(".json"):
            rename_targets.append(target)
            if len(rename_targets) == 2:
                raise InterruptedError
        original_rename(source, target)

    monkeypatch.setattr(Location, "rename", fail_second_rename)
    with pytest.raises(InterruptedError):
        warehouse[UNPARTITIONED_SPEC].overwrite(stored_df.limit(1))
    assert to_multiset(
        spark.read.orc(warehouse[UNPARTITIONED_SPEC].folder.path)
    ) == to_multiset(INITIAL_ROWS)


def test_publish_avoids_copying_data_and_keeps_previous_runs_readable(spark, warehouse):
    runs = [warehouse.for_date(f"2024-03-0{day}") for day in (1, 2)]
    for run, rows in zip(runs, (INITIAL_ROWS, INITIAL_ROWS[:1])):
        run[UNPARTITIONED_SPEC].write(create_df(spark, SCHEMA, rows).coalesce(1))
        run.publish(UNPARTITIONED_SPEC)
        assert to_multiset(
            spark.read.orc(warehouse[UNPARTITIONED_SPEC].folder.path)
        ) == to_multiset(rows)
    assert [run[UNPARTITIONED_SPEC].read().count() for run in runs] == [3, 1]
    assert sum(path.suffix == ".orc" for path in files_in(warehouse.root)) == 2


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    spark, warehouse
):
    table = warehouse[PARTITIONED_SPEC]
    table.replace_partitions(create_df(spark, SCHEMA, INITIAL_ROWS), ["01", "02"])
    files_before = files_in(table.folder / "dt=02")
    table.replace_partitions(create_df(spark, SCHEMA, [("03", "c", 4)]), ["01", "03"])
    assert to_multiset(table.read()) == to_multiset([("02", "b", 3), ("03", "c", 4)])
    assert files_in(table.folder / "dt=02") == files_before


def test_merge_is_idempotent_and_matches_null_keys(warehouse):
    update_rows = [("01", None, 10), ("03", "c", 1)]
    for change_id, rows in [
        ("one", INITIAL_ROWS),
        ("two", update_rows),
        ("one", INITIAL_ROWS),
        ("two", update_rows),
    ]:
        add(warehouse[PARTITIONED_SPEC], rows, change_id)
    expected = [("01", "a", 1), ("01", None, 12), ("02", "b", 3), ("03", "c", 1)]
    assert to_multiset(warehouse[PARTITIONED_SPEC].read()) == to_multiset(expected)


@pytest.mark.parametrize(
    "is_written", [False, True], ids=["before_writing", "after_writing"]
)
def test_interrupted_merge_is_recovered_by_next_merge(
    warehouse, monkeypatch, is_written
):
    add(warehouse[PARTITIONED_SPEC], INITIAL_ROWS, "one")
    original_replace_partitions = Table.replace_partitions

    def interrupt_replace_partitions(*args):
        if is_written:
            original_replace_partitions(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", interrupt_replace_partitions)
        add(warehouse[PARTITIONED_SPEC], [("01", "a", 10)], "two")
    with pytest.raises(MissingTableError):
        warehouse[PARTITIONED_SPEC].read()
    add(warehouse[PARTITIONED_SPEC], [("01", "a", 10)], "two")
    assert to_multiset(warehouse[PARTITIONED_SPEC].read()) == to_multiset(
        [("01", "a", 11), *INITIAL_ROWS[1:]]
    )


def test_registered_tables_reflect_later_writes(spark, warehouse):
    spark.sql("CREATE DATABASE published")
    for rows in (INITIAL_ROWS, [("03", "c", 4)]):
        for spec in (UNPARTITIONED_SPEC, PARTITIONED_SPEC):
            warehouse[spec].overwrite(create_df(spark, SCHEMA, rows))
        warehouse.register_tables("published")
        for spec in (UNPARTITIONED_SPEC, PARTITIONED_SPEC):
            assert to_multiset(
                spark.sql(f"SELECT dt, pcid, views FROM published.{spec.name}")
            ) == to_multiset(rows)


def test_register_tables_rejects_name_conflict_with_another_warehouse(spark, tmp_path):
    spark.sql("CREATE DATABASE contested")
    first, second = (
        Warehouse(spark, f"{tmp_path}/ware house {number}") for number in (1, 2)
    )
    for warehouse in (first, second):
        warehouse[UNPARTITIONED_SPEC].overwrite(create_df(spark, SCHEMA, INITIAL_ROWS))
    first.register_tables("contested")
    with pytest.raises(ValueError, match="already has a table contested.plain"):
        second.register_tables("contested")


def test_intermediate_data_is_stored_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    assert all(str(checkpoint_dir) in path for path in materialized_df.inputFiles())
    paths_before = set(checkpoint_dir.iterdir())
    with staged(spark.range(4)) as staged_df:
        assert staged_df.count() == 4
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert materialized_df.count() == 3
