"""Detect changes between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_changes(
    old_snapshot: DataFrame, new_snapshot: DataFrame, key: str
) -> DataFrame:
    """Return changed rows with their new values and `change` type: insert, update or delete."""
    value_cols = [name for name in new_snapshot.columns if name != key]
    before = old_snapshot.select(key, F.struct(*value_cols).alias("before"))
    after = new_snapshot.select(key, F.struct(*value_cols).alias("after"))
    change_type = F.when(F.isnull("before"), "insert").when(F.isnull("after"), "delete")
    return (
        before.join(after, key, "full")
        .filter("NOT before <=> after")
        .select(key, "after.*", change_type.otherwise("update").alias("change"))
    )
