"""Top-k rows per group, and global row numbering without a single-partition bottleneck."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandloom.sources.scratch import materialize

MAX_LOCAL_ROWS = 100_000


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `rnk`.

    Spark also limits each group to `k` rows before the shuffle, so large groups are cheap.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rnk", rank).filter(f"rnk <= {int(k)}")


def sort_evenly(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, letting rows with equal sort keys span several partitions to avoid skew."""
    return (
        df.withColumn("origin_partition", F.spark_partition_id())
        .repartitionByRange(*order_by, "origin_partition")
        .sortWithinPartitions(*order_by)
        .drop("origin_partition")
    )


def number_presorted_rows(
    df: DataFrame, keys: Sequence[str], index_col: str
) -> DataFrame:
    """Add a 0-based index to presorted rows, numbering groups in ascending order of `keys`.

    Rows with the same `keys` must be contiguous within one partition. Only one summary row per
    group is collected to the driver, and the input rows are not shuffled.
    """
    materialized = materialize(
        df.withColumn(index_col, F.monotonically_increasing_id())
    )
    groups = materialized.groupBy(*keys).agg(
        F.count("*").alias("length"), F.min(index_col).alias("first")
    )
    groups = groups.toArrow().sort_by([(column, "ascending") for column in keys])
    lengths = groups["length"].to_numpy()
    offsets = np.cumsum(lengths) - lengths - groups["first"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        groups.select(keys).append_column("shift", [offsets])
    )
    indexed = materialized.join(offsets_df, list(keys)).withColumn(
        index_col, F.expr(f"{index_col} + shift")
    )
    return indexed.select(*df.columns, index_col)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive 0-based index to all rows in the given order."""
    sorted_df = sort_evenly(df, order_by).withColumn(
        "sorted_partition", F.spark_partition_id()
    )
    return number_presorted_rows(sorted_df, ["sorted_partition"], index_col).drop(
        "sorted_partition"
    )


def number_dimension(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    max_local_rows: int = MAX_LOCAL_ROWS,
) -> tuple[DataFrame, int]:
    """Return `number_rows` and the row count, in one job for small tables (brands, categories)."""
    head = df.orderBy(*order_by).limit(max_local_rows + 1).toArrow()
    if head.num_rows > max_local_rows:
        indexed = number_rows(df, order_by, index_col)
        return indexed, indexed.count()
    indices = pa.array(np.arange(head.num_rows), pa.int64())
    return (
        df.sparkSession.createDataFrame(head.append_column(index_col, indices)),
        head.num_rows,
    )
