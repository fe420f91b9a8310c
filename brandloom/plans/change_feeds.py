"""Updates to keyed tables through a change feed that downstream consumers can also read."""

from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.changes import compute_changes
from brandloom.sources.ledgers import Ledger
from brandloom.sources.tables import Table


def apply_differences(
    table: Ledger,
    feed: Table,
    snapshot: DataFrame,
    delivery_id: str,
    affected_keys: DataFrame | None = None,
    **notes,
) -> None:
    """Sync `table` to `snapshot`, and write the changes to the feed partition `delivery_id`.

    If `snapshot` covers only `affected_keys`, rows with other keys are left unchanged.
    Replaying a delivery with the same rows is idempotent. If its rows have changed, the
    corrections go to a new partition: `<delivery_id>.2`, `<delivery_id>.3` and so on.
    A table that doesn't exist yet is loaded directly, and its feed starts empty.
    """
    feed.create_if_missing()
    if not table.exists():
        table.append(snapshot, delivery_id, **notes)
        return
    candidate_names = chain(
        [delivery_id], (f"{delivery_id}.{revision}" for revision in count(2))
    )
    partition = next(name for name in candidate_names if not table.has(name))
    changes = compute_changes(table.read(affected_keys), snapshot, *table.spec.keys)
    if partition == delivery_id or notes != table.notes() or not changes.isEmpty():
        stored = feed.replace_partition(changes, partition)
        table.append(
            stored.withColumn("deleted", F.col("change") == "delete"),
            partition,
            **notes,
        )
