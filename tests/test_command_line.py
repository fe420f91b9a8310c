"""Test the CLI commands in the order they would run in production."""

import shlex
import shutil

import pytest

from brandloom.cli.commands import COMMANDS
from brandloom.cli.main import main
from brandloom.queries import dwell, features, loads, recall, serving
from brandloom.sources import outputs
from tests.helpers import assert_matches_sql, to_multiset, group_rows


@pytest.fixture
def run(odd_dir, warehouse):
    """Run a command on the test warehouse, expanding INPUTS to the edge-case input folder."""

    def run_command(command: str, status: int = 0) -> None:
        command = command.replace("INPUTS", f"--input-folder {odd_dir}")
        assert main(shlex.split(f"{command} --warehouse {warehouse.root}")) == status

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--warehouse" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "daily-batch INPUTS",
        "daily-batch INPUTS --target-date 2024-02-30",
        "daily-batch --target-date 2024-03-14",
        "publish-recall INPUTS --input-table unknown=shop.table",
        "train --epochs 0",
    ],
)
def test_invalid_arguments_exit_with_status_two(run, warehouse, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert not warehouse.root.exists()


def test_failed_job_exits_with_status_one(run, caplog):
    run("rerank INPUTS", status=1)
    assert "holds no complete table" in caplog.text


def test_event_log_load_commands(spark, run, warehouse, odd_dir):
    spark.sql("CREATE DATABASE loaded")
    dates = "--start-date 2024-03-01 --target-date 2024-03-14"
    run(
        f"load-daily INPUTS --kind brand --mode all {dates} --output-table t --register-in loaded"
    )
    assert_matches_sql(spark.table("loaded.t"), loads.DAILY_BRAND_SQL, odd_dir)
    run("ingest-events INPUTS")
    run(f"merge-history INPUTS {dates}")
    run("publish-profiles INPUTS")
    run("sketch-visitors INPUTS --target-date 2024-02-29")
    assert_matches_sql(
        warehouse[outputs.BRAND_PROFILES].read(), loads.BRAND_PROFILES_SQL, odd_dir
    )
    for table in (
        outputs.EVENTS.accepted,
        outputs.CUST_BRAND_HISTORY,
        outputs.VISITOR_SKETCHES,
    ):
        assert not warehouse[table].read().isEmpty()

    spark.sql("CREATE TABLE loaded.pilot USING parquet AS SELECT 'newcomer' AS userid")
    source_args = (
        "--own-input daily_cust_brand --input-table scope_customers=loaded.pilot"
    )
    run(f"publish-recall INPUTS {source_args}")
    run(f"update-window-recall INPUTS {source_args} --target-date 2024-03-14")
    for table in (outputs.RECALL_LISTS, outputs.WINDOW_RECALL_LISTS):
        recall_df = warehouse[table].read().select("userid", "brand")
        assert recall_df.collect() == [("newcomer", "1,2,9")]


def test_daily_batch_uses_generated_candidates_and_labels(run, warehouse):
    date_arg = "--target-date 2024-03-13"
    run("measure-dwell INPUTS")
    run(f"dwell-recall INPUTS {date_arg} --own-input shop_events")
    run("publish-labels INPUTS")
    run(
        f"daily-batch INPUTS {date_arg} --own-input candidate_lists --own-input brand_target"
    )
    run("top-brand INPUTS --model-date 2024-03-13 --own-input candidate_lists")
    run("dwell-new-customers INPUTS --model-date 2024-03-13 --target-date 2024-03-14")

    candidates = dict(warehouse[outputs.DWELL_CANDIDATE_LISTS].read().collect())
    reranked = dict(
        warehouse[outputs.RERANK_LISTS].read().select("userid", "brand").collect()
    )
    top1 = dict(warehouse[outputs.TOP_BRAND].read().select("userid", "brand").collect())
    assert top1 and top1 == {
        userid: brands.split(",")[0] for userid, brands in reranked.items()
    }
    assert all(
        set(reranked[c].split(",")) <= set(candidates[c].split(",")) for c in reranked
    )
    new_customer_lists = dict(warehouse[outputs.NEW_CUSTOMER_LISTS].read().collect())
    assert "newcomer" in new_customer_lists.keys() - candidates.keys()


def test_training_serving_and_file_exchange_end_to_end(
    run, warehouse, odd_dir, tmp_path
):
    root = warehouse.root
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    shutil.copy(f"{odd_dir}/candidate_lists.parquet", landing_dir)
    for command in [
        "publish-features INPUTS",
        "export-training-sets INPUTS",
        f"import-examples --files {root}/text_sets/test",
        "train --epochs 2 --factors 3",
        "continue-training --epochs 1",
        "export-weights",
        "export-candidates INPUTS",
        f"score-text --files {root}/candidate_text",
        f"attach-scores --files {root}/score_text",
        "rerank INPUTS",
        "rank-all-brands INPUTS",
        f"rerank-with-weights INPUTS --files {root}/model_weights",
        f"stream-rerank INPUTS --files {landing_dir}",
    ]:
        run(command)

    def read_rows(table, *columns: str) -> list:
        return warehouse[table].read().select(*columns).collect()

    assert {
        len(row.factors) for row in read_rows(outputs.MODEL_WEIGHTS, "factors")
    } == {0, 3}
    assert to_multiset(
        read_rows(outputs.IMPORTED_LINES.accepted, "label")
    ) == to_multiset(read_rows(outputs.TEST_PROBABILITIES, "label"))
    scores = {
        (r.userid, r.brand): r.score for r in read_rows(outputs.ATTACHED_SCORES, "*")
    }
    reranked = dict(read_rows(outputs.RERANK_LISTS, "userid", "brand"))
    for table in (outputs.LIVE_RERANK, outputs.IMPORTED_MODEL_ENTRIES):
        entries = sorted(read_rows(table, "userid", "rnk", "brand", "score"))
        by_user = group_rows(entries, "userid")
        assert {
            c: ",".join(entry.brand for entry in by_user[c]) for c in by_user
        } == reranked
        assert all(
            abs(entry.score - scores[entry.userid, entry.brand]) < 1e-6
            for entry in entries
        )
    assert reranked.keys() < {
        row.userid for row in read_rows(outputs.ALL_BRAND_RANKING, "userid")
    }
    run("rerank-with-scores INPUTS")
    assert dict(read_rows(outputs.RERANK_LISTS, "userid", "brand")) == reranked
    run("tune")
    assert "test_auc" in warehouse[outputs.PREFERENCE_MODEL].read_report()


@pytest.mark.parametrize(
    "line, table, statement",
    [
        (
            "rerank-by-affinity INPUTS",
            outputs.AFFINITY_LISTS,
            serving.AFFINITY_LISTS_SQL,
        ),
        (
            "refresh-features INPUTS --start-date 2023-09-01 --target-date 2024-02-29",
            outputs.INCREMENTAL_BRAND_FEATURES,
            features.BRAND_FEATURES_SQL,
        ),
        (
            "dwell-backfill INPUTS --start-date 2024-03-07 --target-date 2024-03-15",
            outputs.DWELL_WINDOWS,
            dwell.BACKFILLED_WINDOWS_SQL,
        ),
    ],
    ids=["affinity", "refresh", "backfill"],
)
def test_command_output_matches_reference_sql(
    run, warehouse, odd_dir, line, table, statement
):
    run(line)
    assert_matches_sql(warehouse[table].read(), statement, odd_dir)


@pytest.mark.parametrize(
    "line, table",
    [
        ("recommend INPUTS --target-date 2024-03-14", "top_brand"),
        (
            "dwell-holdout INPUTS --target-date 2024-03-14 --min-brands 2",
            "dwell_holdout",
        ),
        ("publish-share-matrix INPUTS", "customer_category_matrix"),
    ],
    ids=["recommend", "holdout", "matrix"],
)
def test_command_writes_plain_orc_table(spark, run, warehouse, line, table):
    run(line)
    assert not spark.read.orc(f"{warehouse.root}/{table}").isEmpty()


def test_stream_processes_available_files_and_stops(
    run, warehouse, odd_inputs, odd_dir, tmp_path
):
    odd_inputs["daily_cust_brand"].repartition(2).write.parquet(f"{tmp_path}/arrivals")
    run(
        f"stream-counts INPUTS --stream recall --files {tmp_path}/arrivals --batch-bytes 1"
    )
    assert warehouse[outputs.LIVE_RECALL].version == 2
    run("snapshot --table live_recall")
    snapshot_df = warehouse.spark.read.orc(f"{warehouse.root}/live_recall_snapshot")
    assert_matches_sql(snapshot_df, recall.TOP_BRANDS_SQL, odd_dir)


def test_reports_are_printed_or_stored(spark, run, warehouse, odd_dir, capsys):
    run("check-inputs INPUTS")
    assert "daily_sect_view_cnt" in capsys.readouterr().out
    run(f"query --name brand_catalog --data-dir {odd_dir}")
    stored_df = spark.read.parquet(f"{warehouse.root}/results/brand_catalog")
    assert_matches_sql(stored_df, recall.BRAND_CATALOG_SQL, odd_dir)
