"""Skew-aware aggregation per customer and brand or category, partitioned by customer."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandloom.operators.joins import fits_broadcast

ROWS_PER_TASK = 500_000

# Sample fraction for estimating row counts and hot keys. Aggregations always use every row.
_COUNTED_SHARE = 0.01
_MAX_HOT_KEYS = 10_000


def _size_and_hot_keys(df: DataFrame, key: str) -> tuple[float, list]:
    """Estimate the row count and find the keys that exceed a tenth of `ROWS_PER_TASK`."""
    sampled = df.select(key).sample(_COUNTED_SHARE, seed=0)
    key_counts = sampled.groupBy(key).agg((F.count("*") / _COUNTED_SHARE).alias("size"))
    hot_keys = F.collect_list(
        F.when(F.col("size") > ROWS_PER_TASK / 10, F.struct("size", key))
    )
    top_hot_keys = F.slice(F.sort_array(hot_keys, asc=False), 1, _MAX_HOT_KEYS)[key]
    return tuple(key_counts.agg(F.zeroifnull(F.sum("size")), top_hot_keys).first())


def reduce_within(
    agg_func: Callable[[str], Column],
    df: DataFrame,
    key: str,
    *also: str,
    like: DataFrame | None = None,
    presort: bool = True,
) -> DataFrame:
    """Group by `key` and `also`, and apply `agg_func` (e.g. `F.sum`, `F.min`) to all other columns.

    A large table is shuffled once, by `key` alone, so later joins, windows and aggregations on that
    key need no shuffle. Hot and null keys are pre-aggregated across all tasks to avoid skew. If
    `df` is expensive to compute, pass `like` to sample for hot keys instead. `presort` reduces the
    shuffle size, but each task that reads `df` then has to buffer its whole partition.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name)
            for name in df.columns
            if name not in (key, *also)
        )
        return input_df.groupBy(key, *also).agg(*agg_exprs)

    if fits_broadcast(df):
        return aggregate(df)
    estimated_rows, hot_keys = _size_and_hot_keys(df if like is None else like, key)
    is_hot = F.isnull(key) | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    non_skewed = df.filter(~is_hot)
    if presort:
        # Adjacent rows with the same key compress much better in the shuffle.
        non_skewed = non_skewed.sortWithinPartitions(key, *also)
    # With fewer partitions than the session default, a join on the key would shuffle again.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(math.ceil(estimated_rows / ROWS_PER_TASK), shuffle_partitions)
    return aggregate(
        non_skewed.unionByName(aggregate(df.filter(is_hot))).repartition(
            num_partitions, key
        )
    )


def sum_within(
    df: DataFrame,
    key: str,
    *also: str,
    like: DataFrame | None = None,
    presort: bool = True,
) -> DataFrame:
    """Group by `key` and `also`, and sum all other columns using `reduce_within`."""
    return reduce_within(F.sum, df, key, *also, like=like, presort=presort)
