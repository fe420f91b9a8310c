"""Historical features, stored as versions with validity intervals (SCD Type 2).

Features change only on days with new views, so only those days are computed. Pre-aggregation
limits each customer or brand to one row per day and category, regardless of activity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandloom.operators.catalog import filter_in_scope
from brandloom.operators.features import encode_shares, with_shares
from brandloom.operators.layout import FeatureLayout
from brandloom.operators.partitions import in_bounded_tasks
from brandloom.operators.totals import reduce_within, sum_within


def _cumulative_counts(deltas: DataFrame) -> DataFrame:
    """Compute the `running` count per category for each of an id's active days, indexed by `step`.

    `dt` is set only for categories that changed on that day.
    """
    by_id = Window.partitionBy("id")
    by_category = Window.partitionBy("id", "cat_id").orderBy("dt")
    ranked = deltas.withColumn("since", F.dense_rank().over(by_id.orderBy("dt")))
    last_step = F.coalesce(
        F.lead("since").over(by_category) - 1, F.max("since").over(by_id)
    )
    ranges = ranked.withColumns(
        {"running": F.sum("added").over(by_category), "until": last_step}
    )
    filled = ranges.withColumn("step", F.explode(F.sequence("since", "until")))
    return filled.selectExpr(
        "id", "cat_id", "step", "running", "if(step = since, dt, NULL) AS dt"
    )


def _versions(deltas: DataFrame, layout: FeatureLayout, offset: int) -> DataFrame:
    """Build id, valid_from, valid_to, feat1 and feat2 from `added` counts per id, cate1 and dt."""
    indexed = deltas.join(layout.numbering, "cate1").drop("cate1")
    cumulative = _cumulative_counts(in_bounded_tasks(indexed, "id"))
    dated = cumulative.withColumn(
        "valid_from", F.max("dt").over(Window.partitionBy("id", "step"))
    )
    shares = with_shares(dated, ["id", "step"], "running")
    window = Window.partitionBy("id").orderBy("valid_from")
    return (
        encode_shares(shares, ["id", "valid_from"], offset)
        .withColumn("before", F.lag("feat1", default="").over(window))
        .filter("feat1 != before")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .filter("feat1 != ''")
        .select("id", "valid_from", "valid_to", "feat1", "feat2")
    )


def feature_versions(
    category_views: DataFrame,
    scope: DataFrame,
    visits: DataFrame,
    layout: FeatureLayout,
    visits_like: DataFrame | None = None,
) -> DataFrame:
    """Return one version per interval of unchanged features for each customer or brand (`kind`).

    A day's features use all rows up to and including that day; all days share the given layout.
    `valid_to` is the first day the features change or disappear, and null for current versions.
    `visits` has brd_id, cate1, pcid and dt. If it is expensive to compute, pass `visits_like` as
    a proxy for estimating its row count and most active customers.
    """
    valid_views = category_views.filter(
        "sect_b_cd IS NOT NULL AND view_cnt IS NOT NULL"
    )
    deltas = valid_views.selectExpr(
        "pcid AS id", "sect_b_cd AS cate1", "dt", "view_cnt AS added"
    )
    views = filter_in_scope(
        sum_within(deltas, "id", "cate1", "dt", presort=False), scope, "id"
    )
    identified = visits.filter("pcid IS NOT NULL").selectExpr(
        "pcid", "brd_id AS id", "cate1", "dt"
    )
    visitors = (
        reduce_within(
            F.min, identified, "pcid", "id", "cate1", like=visits_like, presort=False
        )
        .groupBy("id", "cate1", "dt")
        .agg(F.count("*").alias("added"))
    )
    customers = _versions(views, layout, 0).selectExpr("'customer' AS kind", "*")
    brands = _versions(visitors, layout, layout.brand_offset).selectExpr(
        "'brand' AS kind", "*"
    )
    return customers.union(brands)


def point_in_time_features(spine: DataFrame, versions: DataFrame) -> DataFrame:
    """Return feat1 and feat2 as of the start of the day for each distinct id and dt in `spine`.

    `versions` must be of a single kind. Null ids and ids with no features at the time are dropped.
    The as-of join uses one window over both inputs, with at most two rows per id and day.
    """
    version = F.struct("valid_to", "feat1", "feat2").alias("version")
    changes = versions.select("id", F.col("valid_from").alias("dt"), version)
    lookups = spine.selectExpr("id", "dt", "1L AS times").dropna()
    lookup_keys = sum_within(lookups, "id", "dt", presort=False).drop("times")
    # A version includes its first day's views, so sort same-day lookups before it to avoid leakage.
    window = Window.partitionBy("id").orderBy("dt", F.isnotnull("version"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        in_bounded_tasks(
            lookup_keys.unionByName(changes, allowMissingColumns=True), "id"
        )
        .withColumn("latest", F.last("version", ignorenulls=True).over(running_window))
        .filter(
            "version IS NULL AND latest IS NOT NULL AND coalesce(dt <= latest.valid_to, true)"
        )
        .select("id", "dt", "latest.feat1", "latest.feat2")
    )
