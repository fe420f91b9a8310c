"""Skew-aware joins to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

# Fraction of rows sampled to estimate sizes and detect hot keys. The join always uses all rows.
_SAMPLE_FRACTION = 0.01
# A key is salted once its rows would fill more than a quarter of an average task.
_CHUNKS_PER_TASK = 4
# The Bloom filter has one 64-bit word per key, up to this cap. Still useful at 100 million keys.
_MAX_BLOOM_FILTER_WORDS = 1 << 23


def estimated_bytes(table: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for the table."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within `broadcast_limit`."""
    return estimated_bytes(table) <= broadcast_limit(table.sparkSession)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _tasks_and_hot_keys(counts: DataFrame, key: str) -> tuple[int, DataFrame]:
    """Return the task count and the hot keys, whose `count` exceeds one chunk of a task.
    `salts` is the number of chunks a key needs. The total chunk count bounds the hot key count.
    """
    with_total = counts.select(
        key, "count", counts.select(F.sum("count")).scalar().alias("total")
    )
    num_tasks = F.greatest(
        F.ceil(F.col("total") / ROWS_PER_TASK), F.lit(_get_shuffle_partitions(counts))
    )
    num_salts = F.ceil(_CHUNKS_PER_TASK * num_tasks * F.col("count") / F.col("total"))
    # All other keys collapse into one row, which carries the task count even if no key is hot.
    key_stats = with_total.select(
        F.when(num_salts > 1, F.col(key)), num_salts, num_tasks
    ).toDF(key, "salts", "tasks")
    # Collect once so that both sides of the join see the same hot keys.
    collected = key_stats.distinct().toArrow()
    hot_keys = counts.sparkSession.createDataFrame(
        collected.select([key, "salts"]).drop_null()
    )
    return (
        max(collected["tasks"].to_pylist(), default=_get_shuffle_partitions(counts)),
        hot_keys,
    )


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    counts: DataFrame,
    salt_source: Column,
) -> DataFrame:
    """Join with hot and null keys salted, replicating the table's hot-key rows for each salt.

    Only the first join key in `on` is salted. `counts` has each key's row `count`.
    """
    num_tasks, hot_keys = _tasks_and_hot_keys(counts, on[0])
    key, broadcast_keys = on[0], F.broadcast(hot_keys)
    num_salts = F.expr(
        f"coalesce(salts, if({key} IS NULL, {_CHUNKS_PER_TASK * num_tasks}, 1))"
    )
    salted = df.join(broadcast_keys, key, "left").withColumn(
        "salt", F.pmod(salt_source, num_salts)
    )
    all_salts = F.expr("explode(sequence(0L, coalesce(salts, 1) - 1))")
    replicated = table.join(broadcast_keys, key, "left").withColumn("salt", all_salts)
    if num_tasks > _get_shuffle_partitions(df):
        # Spark repartitions the other side to match, unless it can broadcast the table.
        replicated = replicated.repartition(num_tasks, *on, "salt")
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*on, "salt"], how)
        .drop("salt")
    )


def look_up(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    also: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left or left semi join on `key` and the extra join keys in `also`,
    distributing hot keys across tasks.

    If a side is small enough, Spark is left to broadcast it. Otherwise key counts are estimated
    eagerly from `df` and hot keys are salted, limiting each task to roughly `ROWS_PER_TASK` rows.
    """
    join_keys = [key, *also]
    if fits_broadcast(table) or (how == "inner" and fits_broadcast(df)):
        return df.join(table, join_keys, how)
    sampled_keys = df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
    counts = sampled_keys.groupBy(key).agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("count")
    )
    # Unlike a random salt, the partition ID is stable across task retries.
    return _salted_join(df, table, join_keys, how, counts, F.spark_partition_id())


def look_up_with_counts(
    df: DataFrame, table: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Like `look_up`, but take each key's row count in `df` from the table's `count` column.

    `df` is scanned only once. Hot keys are salted with a hash of its `salt_col` column.
    """
    if fits_broadcast(table):
        return df.join(table, key, how)
    return _salted_join(df, table, [key], how, table, F.xxhash64(salt_col))


def _apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` with a size-bounded Bloom filter of `keys`. False positives may remain."""
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, 18), {min(keys.count() + 1, _MAX_BLOOM_FILTER_WORDS)})"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom = keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    matches = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return df.join(F.broadcast(bloom), matches, "left_semi")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join a large table to the materialized `keys`, on all columns of `keys`.

    The table is filtered map-side: by the keys if they can be broadcast, otherwise by a Bloom
    filter. Shuffle volume therefore scales with the number of keys, not the table's size.
    """
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return _apply_bloom_filter(df, keys).join(keys, keys.columns, "left_semi")
