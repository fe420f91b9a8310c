"""Queries that replay a full input table through each streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brandloom.queries.dwell import WINDOW_DWELL_SQL
from brandloom.queries.features import share_sql
from brandloom.queries.loads import DATED_EVENTS_SQL, action_counts_sql
from brandloom.queries.serving import prepare_serving
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs, input_path
from brandloom.sources.tables import Warehouse
from brandloom.streaming.arrivals import replay
from brandloom.streaming.jobs import (
    COUNTING_STREAMS,
    CountingStream,
    start_rerank_stream,
)


def _replay_stream(
    spark: SparkSession, data_dir: str, stream: CountingStream
) -> DataFrame:
    _, static_df = Inputs.from_folder(spark, data_dir).require(
        stream.arriving, stream.static
    )
    warehouse = Warehouse.temporary(spark)
    path = input_path(data_dir, stream.arriving)
    replay(
        spark, path, stream.arriving, lambda df: stream.start(df, static_df, warehouse)
    )
    return warehouse[stream.output].read()


def stream_daily_cust_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily customer-brand counts, handling duplicate and late events."""
    return _replay_stream(spark, data_dir, COUNTING_STREAMS["daily-counts"])


ALL_DAILY_COUNTS_SQL = action_counts_sql("true")


def stream_dwell_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update views and dwell time per brand over sliding seven-day windows."""
    return _replay_stream(spark, data_dir, COUNTING_STREAMS["dwell-windows"])


BRAND_WINDOWS_SQL = f"""
SELECT target_date, brand, sum(views)::BIGINT AS views, sum(dwell)::BIGINT AS dwell
FROM ({WINDOW_DWELL_SQL}) GROUP BY target_date, brand
"""


def stream_customer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update in-scope customers' category shares from category page views."""
    return _replay_stream(spark, data_dir, COUNTING_STREAMS["customer-shares"])


LOG_SHARES_SQL = f"""
SELECT pcid, total,
       coalesce(list(sect_b_cd ORDER BY sect_b_cd) FILTER (share > 0), []) AS categories,
       coalesce(list(share ORDER BY sect_b_cd) FILTER (share > 0), []) AS shares,
       coalesce(list(sect_b_cd ORDER BY sect_b_cd) FILTER (share >= 0.1), []) AS strong
FROM (SELECT *, {share_sql("views", "total")} AS share
      FROM (SELECT pcid, sect_b_cd, count(*) AS views,
                   (sum(count(*)) OVER (PARTITION BY pcid))::BIGINT AS total
            FROM ({DATED_EVENTS_SQL})
            WHERE event_type = 'section' AND sect_b_cd IS NOT NULL
              AND pcid IN (SELECT userid FROM scope_customers)
            GROUP BY pcid, sect_b_cd))
GROUP BY pcid, total
"""


def stream_recall_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each in-scope customer's top ten brands as daily count rows arrive."""
    return _replay_stream(spark, data_dir, COUNTING_STREAMS["recall"])


def stream_candidate_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate lists as they arrive and upsert each customer's top eight."""
    inputs = Inputs.from_folder(spark, data_dir)
    inputs.require("candidate_lists")
    warehouse, ranker, catalog = prepare_serving(inputs)

    def start_query(candidate_lists: DataFrame) -> StreamingQuery:
        return start_rerank_stream(candidate_lists, ranker, catalog, warehouse)

    replay(
        spark, input_path(data_dir, "candidate_lists"), "candidate_lists", start_query
    )
    return warehouse[outputs.LIVE_RERANK].read()
