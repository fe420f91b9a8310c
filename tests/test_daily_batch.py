"""End-to-end tests for the daily batch: interruptions, restarts, failures and date isolation."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brandloom.plans.daily_batch import (
    STAGE_NAMES,
    StageFailed,
    get_completed_stages,
    run_daily_batch,
)
from brandloom.queries.features import BRAND_FEATURES_SQL, CUSTOMER_FEATURES_SQL
from brandloom.queries.recall import RECALL_LISTS_SQL
from brandloom.queries.serving import rerank_lists_publish
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs, SchemaError
from brandloom.sources.tables import Warehouse
from tests.helpers import assert_matches_sql, to_multiset, files_in
from tests.shop import write_tables

DAY, NEXT_DAY = "2024-03-14", "2024-03-15"


@pytest.fixture(scope="module")
def restarted(spark, odd_inputs, tmp_path_factory) -> tuple[Warehouse, dict]:
    """Restart a batch interrupted while writing its fifth stage. Return the warehouse and the
    files written by the first four stages.
    """
    root = tmp_path_factory.mktemp("batch")
    run_daily_batch(
        odd_inputs, Warehouse(spark, str(root)), DAY, "brand_features_publish"
    )
    initial_files = files_in(root)
    partial_file = root / "runs" / DAY / outputs.TRAINING_EXAMPLES.name / "part-0.orc"
    partial_file.parent.mkdir()
    # Simulate a corrupt file left behind by a killed job.
    partial_file.write_text("half a file")
    run_daily_batch(odd_inputs, Warehouse(spark, str(root)), DAY)
    return Warehouse(spark, str(root)), initial_files


def get_stage_attempts(warehouse: Warehouse, day: str) -> list[tuple[str, int]]:
    return (
        get_completed_stages(warehouse, day)
        .orderBy("stage_no")
        .select("stage", "attempt")
        .collect()
    )


def test_restart_skips_completed_stages(restarted):
    warehouse, initial_files = restarted
    assert get_stage_attempts(warehouse, DAY) == list(
        zip(STAGE_NAMES, [1, 1, 1, 1, 2, 2, 2])
    )
    assert initial_files.items() <= files_in(warehouse.root).items()


def test_restart_outputs_match_uninterrupted_run(spark, restarted, odd_dir):
    warehouse, _ = restarted
    for table, statement in [
        (outputs.RECALL_LISTS, RECALL_LISTS_SQL),
        (outputs.CUSTOMER_FEATURES, CUSTOMER_FEATURES_SQL),
        (outputs.BRAND_FEATURES, BRAND_FEATURES_SQL),
    ]:
        assert_matches_sql(
            spark.read.orc(warehouse[table].folder.path), statement, odd_dir
        )
    assert warehouse[outputs.FEATURE_OFFSETS].read().collect() == [(0, 6, 13)]
    assert to_multiset(warehouse[outputs.RERANK_LISTS].read()) == to_multiset(
        rerank_lists_publish(spark, odd_dir)
    )


def test_each_stage_records_output_row_count(restarted):
    warehouse, _ = restarted
    run = warehouse.for_date(DAY)
    examples_df = run[outputs.TRAINING_EXAMPLES].read()
    stage_outputs = [
        run[outputs.RECALL_LISTS].read(),
        run[outputs.CATEGORY_NUMBERING].read(),
        run[outputs.CUSTOMER_FEATURES].read(),
        run[outputs.BRAND_FEATURES].read(),
        examples_df,
        examples_df.filter("line IS NOT NULL"),
        run[outputs.RERANK_LISTS].read(),
    ]
    completed_stages = (
        get_completed_stages(warehouse, DAY).orderBy("stage_no").collect()
    )
    assert [row.row_count for row in completed_stages] == [
        df.count() for df in stage_outputs
    ]


def test_rerunning_completed_batch_is_noop(restarted, odd_inputs):
    warehouse, _ = restarted
    files_before = files_in(warehouse.root)
    run_daily_batch(odd_inputs, warehouse, DAY)
    assert files_in(warehouse.root) == files_before


def test_new_date_runs_all_stages_and_scoring_failure_preserves_published_lists(
    restarted, odd_inputs, warehouse
):
    shutil.copytree(restarted[0].root.path, warehouse.root.path)
    preserved_dirs = [
        warehouse[outputs.RERANK_LISTS].folder,
        warehouse.for_date(DAY).root,
    ]
    files_before = list(map(files_in, preserved_dirs))
    failing_expr = (
        "if(userid = 'halves', raise_error('unreadable list'), brand) AS brand"
    )
    candidates_df = odd_inputs["candidate_lists"].selectExpr("userid", failing_expr)
    with pytest.raises(StageFailed, match="rerank_lists_publish"):
        run_daily_batch(
            odd_inputs.replacing(candidate_lists=candidates_df), warehouse, NEXT_DAY
        )
    published_files, prior_run_files = map(files_in, preserved_dirs)
    assert (
        published_files == files_before[0]
        and files_before[1].items() <= prior_run_files.items()
    )
    assert not warehouse.spark.read.orc(preserved_dirs[0].path).isEmpty()

    run_daily_batch(odd_inputs, warehouse, NEXT_DAY)
    assert get_stage_attempts(warehouse, NEXT_DAY) == list(
        zip(STAGE_NAMES, [1, 1, 1, 1, 1, 1, 2])
    )


def test_forced_rerun_resets_all_completed_stages(restarted, odd_inputs, warehouse):
    shutil.copytree(restarted[0].root.path, warehouse.root.path)
    corrected_inputs = odd_inputs.replacing(
        scope_customers=odd_inputs["scope_customers"].limit(1)
    )
    run_daily_batch(corrected_inputs, warehouse, DAY, STAGE_NAMES[0], afresh=True)
    run_daily_batch(corrected_inputs, warehouse, DAY, STAGE_NAMES[1])
    assert get_stage_attempts(warehouse, DAY) == list(zip(STAGE_NAMES, [3, 4]))
    assert warehouse[outputs.RECALL_LISTS].read().count() == 1


def test_malformed_date_fails_before_any_write(odd_inputs, warehouse):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        run_daily_batch(odd_inputs, warehouse, "14.03.2024")
    assert not warehouse.root.exists()


def test_missing_column_for_last_stage_fails_fast(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path / "inputs", {})
    pq.write_table(pa.table({"userid": ["a"]}), f"{input_dir}/candidate_lists.parquet")
    with pytest.raises(SchemaError, match="candidate_lists: column brand is missing"):
        run_daily_batch(Inputs.from_folder(spark, input_dir), warehouse, DAY)
    assert not warehouse.root.exists()
