"""Streaming jobs count each record exactly once across micro-batches, restarts and failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from brandloom.queries.streams import ALL_DAILY_COUNTS_SQL
from brandloom.sources import outputs
from brandloom.sources.inputs import SchemaError
from brandloom.sources.ledgers import Ledger, LedgerSpec
from brandloom.streaming import jobs
from brandloom.streaming.arrivals import read_input_stream, replay
from tests.helpers import assert_matches_sql, files_in, create_df
from tests.shop import make_event, write_table


class StreamHarness:
    """Writes input files for a streaming job and restarts it from its checkpoint after each."""

    def __init__(self, folder: Path, name: str, job, static_df, warehouse):
        self.folder, self.name = folder / "arrivals", name
        self.job = job
        self.static = static_df
        self.warehouse = warehouse
        self.files = 0

    def deliver(self, *rows: tuple) -> None:
        self.files += 1
        write_table(self.folder / f"{self.files}.parquet", self.name, rows)
        self.restart()

    def restart(self) -> None:
        stream_df = read_input_stream(self.warehouse.spark, self.folder, self.name)
        self.job(stream_df, self.static, self.warehouse).awaitTermination()

    def deliver_and_fail_after(self, spec: LedgerSpec, *rows: tuple) -> None:
        """Run a batch that fails after appending to the given table, before Spark commits it."""
        original_append = Ledger.append

        def append_and_fail(ledger: Ledger, *args, **kwargs) -> None:
            original_append(ledger, *args, **kwargs)
            if ledger.spec == spec:
                raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Ledger, "append", append_and_fail)
            self.deliver(*rows)


@pytest.fixture
def counts_feed(spark, tmp_path, warehouse) -> StreamHarness:
    products_df = create_df(spark, "prd_id string, brd_id string", [("p", "7")])
    return StreamHarness(
        tmp_path, "shop_events", jobs.keep_daily_counts, products_df, warehouse
    )


def test_daily_counts_deduplicate_and_include_late_events(counts_feed, warehouse):
    view = make_event(1, "a", "view", "2024-03-01 23:00", prd_id="p")
    order = make_event(2, "a", "order", "2024-06-01", prd_id="p")
    late_cart = make_event(3, "a", "cart", "2024-03-01", "2024-06-02", prd_id="p")
    clock_reset_view = make_event(
        4, "a", "view", "2000-01-01", "2024-06-02", prd_id="p"
    )
    table = warehouse[outputs.LIVE_CUST_BRAND]
    counts_feed.deliver(view, view, order)
    initial_files = files_in(table.folder)
    counts_feed.deliver(view, late_cart, clock_reset_view)
    counts_feed.deliver(order, late_cart)
    assert sorted(table.read().collect()) == [
        ("20000101", "a", "7", 1, 0, 0),
        ("20240301", "a", "7", 1, 1, 0),
        ("20240601", "a", "7", 0, 0, 1),
    ]
    assert initial_files.items() < files_in(table.folder).items()


def test_batch_retry_after_failure_is_idempotent(counts_feed, warehouse):
    for event_id in (1, 2):
        view = make_event(event_id, "a", "view", "2024-03-01", prd_id="p")
        counts_feed.deliver_and_fail_after(outputs.LIVE_CUST_BRAND, view)
        counts_feed.restart()
    assert warehouse[outputs.LIVE_CUST_BRAND].read().collect() == [
        ("20240301", "a", "7", 2, 0, 0)
    ]


def test_stream_with_trigger_interval_keeps_running(spark, counts_feed, warehouse):
    counts_feed.folder.mkdir()
    stream_df = read_input_stream(spark, counts_feed.folder, "shop_events")
    query = jobs.keep_daily_counts(stream_df, counts_feed.static, warehouse, "1 second")
    try:
        for event_number in (1, 2):
            view = make_event(event_number, "a", "view", "2024-03-01", prd_id="p")
            # Spark ignores hidden files, so writing one and renaming it prevents partial reads.
            staging_path = counts_feed.folder / ".draft"
            write_table(staging_path, "shop_events", [view])
            staging_path.rename(counts_feed.folder / f"{event_number}.parquet")
            # Wait twice: the first call may return on a listing started before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                warehouse[outputs.LIVE_CUST_BRAND].read().first().view_cnt
                == event_number
            )
    finally:
        query.stop()


def test_stream_rejects_existing_table_without_checkpoint(counts_feed, warehouse):
    table = warehouse[outputs.LIVE_CUST_BRAND]
    table.append(table.read(), "batch-0")
    with pytest.raises(RuntimeError, match="checkpoint .* is gone"):
        counts_feed.deliver(make_event(1, "a", "view", "2024-03-01", prd_id="p"))


def test_stream_accepts_empty_folder_but_rejects_schema_mismatch(spark, tmp_path):
    assert read_input_stream(spark, tmp_path, "candidate_lists").isStreaming
    write_table(tmp_path / "today" / "part.parquet", "scope_customers", [("a",)])
    with pytest.raises(SchemaError, match="column brand is missing"):
        read_input_stream(spark, tmp_path, "candidate_lists")


def test_evicted_brand_reenters_recall_with_cumulative_totals(
    spark, tmp_path, warehouse
):
    scope_df = create_df(spark, "userid string", [("a",), ("quiet",)])
    harness = StreamHarness(
        tmp_path, "daily_cust_brand", jobs.keep_recall, scope_df, warehouse
    )

    def get_recalled_brands(userid: str) -> list[str]:
        rows = warehouse[outputs.LIVE_RECALL].read().orderBy("rnk").collect()
        return [row.brand for row in rows if row.userid == userid]

    competing_rows = [
        ("a", f"rival {n}", 10 + n, 10 + n, 0, "20240302") for n in range(10)
    ]
    harness.deliver(
        ("a", "early", 9, 9, 0, "20240301"), ("quiet", "7", 1, 0, 0, "20240301")
    )
    assert get_recalled_brands("a") == ["early"]
    harness.deliver(*competing_rows)
    assert get_recalled_brands("a") == [row[1] for row in reversed(competing_rows)]
    harness.deliver_and_fail_after(
        outputs.LIVE_BRAND_TOTALS, ("a", "early", 11, 11, 0, "20230901")
    )
    harness.restart()
    assert (
        get_recalled_brands("a")[:2] == ["early", "rival 9"]
        and len(get_recalled_brands("a")) == 10
    )
    assert get_recalled_brands("quiet") == ["7"]
    totals_df = warehouse[outputs.LIVE_BRAND_TOTALS].read().filter("brand = 'early'")
    assert totals_df.collect() == [("a", "early", 20, 20, 0)]


def test_replay_resumes_from_checkpoint_and_limits_batch_size(
    spark, odd_inputs, odd_dir, warehouse, tmp_path
):
    odd_inputs["shop_events"].repartition(2).write.parquet(f"{tmp_path}/log")
    queries = []

    def start_query(events_df):
        queries.append(
            jobs.keep_daily_counts(events_df, odd_inputs["products"], warehouse)
        )
        return queries[-1]

    replay(spark, f"{tmp_path}/log", "shop_events", start_query, batch_bytes=1)
    assert_matches_sql(
        warehouse[outputs.LIVE_CUST_BRAND].read(), ALL_DAILY_COUNTS_SQL, odd_dir
    )
    batch_ids = [
        [progress.batchId for progress in query.recentProgress] for query in queries
    ]
    assert batch_ids == [[0, 1], [2, 3], [4, 5]]
