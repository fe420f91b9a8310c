"""Deduplicate redelivered events across micro-batches, however late the duplicates arrive.

Late events must not be dropped, so there is no watermark, and a state store would have to retain
every ID on the executors indefinitely. Events are stored in a table instead, sorted by
`received_at`, which is identical across duplicates. Each batch reads only its own time range
from that table and shuffles only the IDs present in the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.joins import filter_by_keys
from brandloom.sources.files import Location
from brandloom.sources.ledgers import Ledger, LedgerSpec, MergeStrategy
from brandloom.sources.scratch import staged


def deduplicate_events(
    batch_df: DataFrame, change_id: str, state_folder: Location
) -> DataFrame:
    """Return the distinct events in this batch that did not appear in an earlier batch.

    The result is stored under the batch ID, so a retried batch returns the same events.
    """
    events_df = batch_df.withColumn(
        "received_at", F.unix_seconds("received_at")
    ).distinct()
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in events_df.dtypes)
    ledger = Ledger(
        LedgerSpec("seen_events", schema_ddl, ("received_at",), MergeStrategy.ALL),
        state_folder,
    )
    if not ledger.exists():
        ledger.append(events_df, change_id)
    elif not ledger.has(change_id):
        with staged(events_df) as incoming_df:
            min_ts, max_ts = incoming_df.selectExpr(
                "min(received_at)", "max(received_at)"
            ).first()
            in_range_df = ledger.read().filter(
                F.col("received_at").between(min_ts, max_ts)
            )
            duplicates_df = filter_by_keys(
                in_range_df.select("event_id"), incoming_df.select("event_id")
            )
            ledger.append(
                incoming_df.join(duplicates_df, "event_id", "left_anti"), change_id
            )
    return ledger.change(change_id).drop("received_at")
