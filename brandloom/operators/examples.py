"""Labelled examples: 60/20/20 splitting, sparse text encoding and parsing."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brandloom.functions import sparse_text
from brandloom.operators.pairs import FeatureSet, with_lines
from brandloom.operators.totals import sum_within
from brandloom.sources.scratch import materialize

SPLITS = ("train", "validate", "test")
# Upper bounds of the train and validate splits, as percentages of the shuffled rows.
SPLIT_BOUNDARIES = (60, 80)
DEFAULT_SEED = 20

_BUCKET_BITS = 12
_COPIES_PER_TASK = 10_000


def _explode_copies(counts: DataFrame, chunk_size: int) -> DataFrame:
    """Repeat each row `copies` times, indexed by `copy`. Large counts are split across tasks."""
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = counts.filter(f"copies <= {chunk_size}").selectExpr(
        "*", "0L AS first_copy"
    )
    oversized = counts.filter(f"copies > {chunk_size}")
    # The counts are materialized, so this check can use statistics instead of scanning rows.
    if not oversized.isEmpty():
        exploded = oversized.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {chunk_size})) AS first_copy"
        )
        chunks = chunks.unionByName(
            exploded.repartition(num_partitions, *counts.columns, "first_copy")
        )
    copy_indices = f"sequence(first_copy, least(first_copy + {chunk_size}, copies) - 1)"
    return chunks.selectExpr(*counts.columns, f"explode({copy_indices}) AS copy")


def _add_shuffle_key(
    labels: DataFrame, seed: int, chunk_size: int, *extra_keys: str
) -> DataFrame:
    """Add a pseudo-random sort key, `lot`, to each labelled row, independent of label and order."""
    keys = ("pcid", "brand", *extra_keys)
    valid = labels.filter("is_prefer IN (0, 1)")
    # Materialize the counts, not the shuffle keys, which are cheap to compute and don't compress.
    counts = materialize(
        sum_within(
            valid.selectExpr(*keys, "1L AS copies", "is_prefer AS positives"), *keys
        )
    )
    return _explode_copies(counts, chunk_size).selectExpr(
        *keys,
        "int(copy < positives) AS label",
        f"xxhash64({int(seed)}, {', '.join(keys)}, copy) AS lot",
    )


def assign_splits(
    labels: DataFrame, seed: int = DEFAULT_SEED, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Split rows labelled 0 or 1 exactly 60/20/20, returning pcid, brand, label, split and lot.

    Rows are ordered by the shuffle key `lot` without a global sort. Keys fall into 4096 buckets
    (`stripe`), bucket sizes locate the two split boundaries, and only those buckets are ranked.
    """
    keyed = _add_shuffle_key(labels, seed, copies_per_task)
    keyed = keyed.withColumn("stripe", F.shiftrightunsigned("lot", 64 - _BUCKET_BITS))
    bucket_sizes = dict(keyed.groupBy("stripe").count().collect())
    offsets = [
        0,
        *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(2**_BUCKET_BITS)),
    ]
    boundaries = [offsets[-1] * percent // 100 for percent in SPLIT_BOUNDARIES]
    boundary_buckets = [bisect_right(offsets, boundary) - 1 for boundary in boundaries]

    is_boundary = F.col("stripe").isin(boundary_buckets)
    window = Window.partitionBy("stripe").orderBy("lot", "pcid", "brand", "label")
    # Finding these few rows takes a full scan, so materialize them to avoid repeating it.
    ranked = materialize(
        keyed.filter(is_boundary).withColumn("place", F.row_number().over(window))
    )
    split_index = " + ".join(
        f"int(if(stripe = {bucket}, place > {boundary - offsets[bucket]}, stripe > {bucket}))"
        for boundary, bucket in zip(boundaries, boundary_buckets)
    )
    combined = ranked.unionByName(keyed.filter(~is_boundary), allowMissingColumns=True)
    split = F.get(F.lit(list(SPLITS)), F.expr(split_index))
    return combined.select("pcid", "brand", "label", split.alias("split"), "lot")


def assign_splits_by_day(labels: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Like `assign_splits`, but chronological by `dt`: train on early days, test on the latest.

    Each day goes entirely to the split its first row falls in, so a split can be empty.
    """
    keyed = _add_shuffle_key(labels, seed, _COPIES_PER_TASK, "dt")
    sizes = dict(sorted(keyed.groupBy("dt").count().collect()))
    *offsets, total = accumulate(sizes.values(), initial=0)
    split_index = F.lit(0)
    for percent in SPLIT_BOUNDARIES:
        later_days = [
            day
            for day, offset in zip(sizes, offsets)
            if 100 * offset >= percent * total
        ]
        split_index += F.col("dt").isin(later_days).cast("int")
    return keyed.withColumn("split", F.get(F.lit(list(SPLITS)), split_index))


def training_examples(splits: DataFrame, features: FeatureSet) -> DataFrame:
    """Add a labelled `line` to `assign_splits` output; null if customer or brand lacks features."""
    lines = with_lines(splits.withColumnRenamed("pcid", "userid"), features, how="left")
    labelled_line = "concat(string(label), ' ', line) AS line"
    keys = ("userid AS pcid", "brand", *features.versioned_by)
    return lines.selectExpr(*keys, "label", "split", labelled_line, "lot")


def with_vectors(df: DataFrame, entries: Column, width: int) -> DataFrame:
    """Parse sparse `index:value` text into feature_indices and feature_values.

    Both are null unless the indices strictly increase within [0, `width`) and values are finite.
    """
    parsed = df.withColumn("entries", entries).withColumns(
        {
            "indices": sparse_text.parse_indices("entries"),
            "numbers": sparse_text.parse_values("entries"),
        }
    )
    has_valid_indices = F.expr(f"""indices = sort_array(array_distinct(indices))
            AND get(indices, 0) >= 0 AND array_max(indices) < {int(width)}""")
    is_finite = sparse_text.is_finite(
        F.expr("greatest(array_max(numbers), -array_min(numbers))")
    )
    is_valid = (
        sparse_text.matches(F.col("entries"), sparse_text.ENTRIES_PATTERN)
        & has_valid_indices
        & is_finite
    )
    return parsed.withColumn(
        "is_valid", is_valid | (F.col("entries") == "")
    ).selectExpr(
        *df.columns,
        "if(is_valid, indices, NULL) AS feature_indices",
        "if(is_valid, numbers, NULL) AS feature_values",
    )


def parse_examples(lines: DataFrame, width: int) -> DataFrame:
    """Parse a `line` column into status, label, feature_indices and feature_values.

    The status is 'bad_label' if the label isn't 0 or 1, otherwise 'bad_entry' if the rest isn't
    a valid vector. The label and features are null unless the status is 'ok'.
    """
    labelled = lines.select("line", F.substring_index("line", " ", 1).alias("label"))
    status = (
        F.when(~F.col("label").isin("0", "1"), "bad_label")
        .when(F.isnull("feature_indices") | F.col("line").endswith(" "), "bad_entry")
        .otherwise("ok")
    )
    parsed = with_vectors(labelled, sparse_text.strip_label("line"), width)
    return parsed.withColumn("status", status).selectExpr(
        "line",
        "status",
        "if(status = 'ok', try_cast(label AS INT), NULL) AS label",
        "if(status = 'ok', feature_indices, NULL) AS feature_indices",
        "if(status = 'ok', feature_values, NULL) AS feature_values",
    )
