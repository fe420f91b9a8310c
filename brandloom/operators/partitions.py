"""Partition sizing by row count, for stages whose memory use far exceeds their input size."""

import math

from pyspark.sql import DataFrame

from brandloom.sources.scratch import materialize

ROWS_PER_TASK = 150_000


def get_partition_count(materialized: DataFrame, rows_per_task: int) -> int:
    """Return a partition count averaging at most `rows_per_task` rows, at least one per core."""
    num_cores = materialized.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(materialized.count() / rows_per_task), num_cores)


def in_bounded_tasks(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, targeting at most `ROWS_PER_TASK` rows per partition.

    Spark sizes tasks by input bytes and can't anticipate downstream expansion. The rows are
    materialized and counted first, so more rows produce more tasks rather than larger ones.
    """
    materialized = materialize(df)
    return materialized.repartition(
        get_partition_count(materialized, ROWS_PER_TASK), key
    )
