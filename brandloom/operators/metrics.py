"""Exact evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.operators import partitions
from brandloom.operators.totals import sum_within
from brandloom.sources.scratch import materialize


def label_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count `positives` (`label` 1) and `negatives` (`label` 0) per key."""
    return df.groupBy(*keys).agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def _counts_by_score(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    return counts.groupBy(*groups, "score").agg(*sums)


def _counts_by_score_range(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Like `_counts_by_score`, but range-partitioned with an ascending `score_range` ID.

    The number of partitions scales with the number of scores.
    """
    materialized = materialize(
        counts.select(*groups, "score", "positives", "negatives")
    )
    num_partitions = partitions.get_partition_count(
        materialized, partitions.ROWS_PER_TASK
    )
    # Partitioning by a floating-point key would cause a second shuffle for the aggregation.
    keyed = materialized.withColumn("tie", F.hash(*groups, "score"))
    return (
        sum_within(keyed, "tie", *groups, "score", presort=False)
        .drop("tie")
        .repartitionByRange(num_partitions, *groups, "score")
        .withColumn("score_range", F.spark_partition_id())
        .repartitionById(num_partitions, "score_range")
    )


def _combine(parts: DataFrame, groups: Sequence[str], order: str) -> DataFrame:
    """Merge partial AUC counts. A score range's positives also outrank lower ranges' negatives."""
    window = (
        Window.partitionBy(*groups)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        parts.withColumn("negatives_so_far", F.sum("negatives").over(window))
        .groupBy(*groups)
        .agg(
            F.expr(
                "sum(wins + double(positives) * (negatives_so_far - negatives)) AS wins"
            ),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )


def auc(
    counts: DataFrame, groups: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Compute `positives`, `negatives` and the area under the ROC curve, `auc`, per group.

    `counts` has positives and negatives per `score`. Ties count as 0.5; the AUC is null if a
    class is missing. Each group's scores are range-partitioned across tasks. Set `small_groups`
    to skip this when groups are known to have few distinct scores.
    """
    by_score = (
        _counts_by_score(counts, groups)
        if small_groups
        else _counts_by_score_range(counts, groups)
    )
    parts = by_score.withColumn("wins", F.expr("0.5D * positives * negatives"))
    order = "score"
    if not small_groups:
        parts = _combine(parts, [*groups, "score_range"], "score")
        order = "score_range"
    return _combine(parts, groups, order).selectExpr(
        *groups,
        "positives",
        "negatives",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def calibration(
    predictions: DataFrame, groups: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute a calibration curve from rows with `probability` and `label`.

    For each group and equal-width probability bin (`band`, 1-based), return the row count
    (`lines`), `mean_probability` and the observed positive rate (`preferred_share`). The last
    two are close for a well-calibrated model.
    """
    bin_index = F.expr(
        f"int(least(floor(probability * {num_bins}) + 1, {num_bins})) AS band"
    )
    return predictions.groupBy(*groups, bin_index).agg(
        F.count("*").alias("lines"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("preferred_share"),
    )
