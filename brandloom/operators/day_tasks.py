"""Partition rows by day, so one shuffle serves both an aggregation and a date-partitioned write."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.operators import partitions

# Days larger than this fraction of the average partition can be split across partitions.
_SKEW_THRESHOLD = 1 / 4


@dataclass(frozen=True)
class DayPartitioner:
    """Range-partitions large days (`busy`: day number to row count) across `count` partitions.

    Any other day goes to a single partition. A date-partitioned table therefore gets about one
    file per task plus one per day, rather than one for every combination of task and day.
    """

    count: int
    busy: Mapping[int, int]

    @classmethod
    def of(cls, spark: SparkSession, day_sizes: Mapping[int, int]) -> DayPartitioner:
        """Size partitions to roughly `ROWS_PER_TASK` rows at most, with at least one per core."""
        total_rows = sum(day_sizes.values())
        parallelism = spark.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(total_rows / partitions.ROWS_PER_TASK), parallelism
        )
        threshold = _SKEW_THRESHOLD * total_rows / num_partitions
        return cls(
            num_partitions,
            {day: size for day, size in sorted(day_sizes.items()) if size > threshold},
        )

    def assign(self, df: DataFrame, day: Column, *keys: str) -> DataFrame:
        """Add the partition ID as `task`. Rows with the same `day` and `keys` get the same ID."""
        partition_id = F.pmod(day, self.count)
        if self.busy:
            days = F.lit(list(self.busy))
            sizes = list(self.busy.values())
            day_size = F.map_from_arrays(days, F.lit(sizes))[day]
            end_offset = F.map_from_arrays(days, F.lit(list(accumulate(sizes))))[day]
            offset = end_offset - 1 - F.pmod(F.xxhash64(*keys), day_size)
            partition_id = F.coalesce(
                F.floor(offset * self.count / sum(sizes)), partition_id
            )
        return df.withColumn("task", partition_id.cast("int"))

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by `task`. Later groupings and windows that include it need no shuffle."""
        return df.repartitionById(self.count, "task")
