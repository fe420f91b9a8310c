"""Category share and feature queries, with full and incremental refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.functions.days import Days, to_dt
from brandloom.operators.features import brand_shares
from brandloom.operators.layout import known_categories
from brandloom.plans import features, refresh
from brandloom.plans.daily_loop import update_from_log
from brandloom.plans.features import BRAND_FEATURE_INPUTS, CUSTOMER_FEATURE_INPUTS
from brandloom.queries.dates import HISTORY_END, TARGET_DATE
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.ledgers import LedgerSpec
from brandloom.sources.tables import Warehouse


def feature_layout_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the top-level categories and publish the feature vector's block offsets."""
    warehouse = Warehouse.temporary(spark)
    layout = features.current_layout(Inputs.from_folder(spark, data_dir))
    cat_index = features.publish_layout(warehouse, layout)
    offsets = warehouse[outputs.FEATURE_OFFSETS].read().first().asDict()
    return cat_index.selectExpr(
        "*", *(f"{value}L AS {name}" for name, value in offsets.items())
    )


FEATURE_LAYOUT_SQL = """
SELECT cate1, row_number() OVER (ORDER BY cate1) - 1 AS cat_id, 0::BIGINT AS pcid_emb,
       count(*) OVER () AS brand_emb, 2 * count(*) OVER () + 1 AS ismatch
FROM (SELECT sect_b_cd AS cate1 FROM daily_sect_view_cnt GROUP BY ALL HAVING cate1 IS NOT NULL)
"""


def share_sql(part: str, total: str) -> str:
    """Build SQL for part / total, rounded half to even at two decimals; null if total is 0."""
    return f"round_even({part}::DOUBLE / nullif({total}, 0)::DOUBLE * 100, 0) / 100"


def customer_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and view share per in-scope customer and category, flagging shares >= 0.1."""
    return features.served_customer_shares(Inputs.from_folder(spark, data_dir))


CUSTOMER_SHARES_SQL = f"""
SELECT *, {share_sql("view_cnt", "total")} AS share, coalesce(share >= 0.1, false) AS strong
FROM (SELECT *, (sum(view_cnt) OVER (PARTITION BY pcid))::BIGINT AS total
      FROM (SELECT pcid, sect_b_cd AS cate1, sum(view_cnt)::BIGINT AS view_cnt
            FROM daily_sect_view_cnt
            WHERE sect_b_cd IS NOT NULL AND view_cnt IS NOT NULL
              AND pcid IN (SELECT userid FROM scope_customers)
            GROUP BY pcid, sect_b_cd))
"""


def brand_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact visitor counts and shares per brand and category, with an `indexed` flag."""
    inputs = Inputs.from_folder(spark, data_dir)
    views, *_ = inputs.require("daily_sect_view_cnt", *BRAND_FEATURE_INPUTS)
    return brand_shares(features.brand_visitors(inputs), known_categories(views))


BRAND_SHARES_SQL = f"""
SELECT brd_id, cate1, visitors, indexed,
       if(indexed, {share_sql("visitors", "total")}, NULL) AS share
FROM (SELECT *, sum(visitors) FILTER (indexed) OVER (PARTITION BY brd_id) AS total
      FROM (SELECT brd_id, cate1, count(DISTINCT pcid) AS visitors,
                   cate1 IN (SELECT cate1 FROM ({FEATURE_LAYOUT_SQL})) AS indexed
            FROM daily_prd_view_cnt JOIN products USING (prd_id)
            WHERE brd_id IS NOT NULL AND cate1 IS NOT NULL GROUP BY brd_id, cate1))
"""


def customer_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dense customer-by-category matrix of view shares for downstream models."""
    inputs = Inputs.from_folder(spark, data_dir)
    return features.publish_share_matrix(inputs, Warehouse.temporary(spark))


SHARE_MATRIX_SQL = f"""
SELECT pcid, total, list_transform(range(n), lambda i: coalesce(by_category[i], 0)) AS shares
FROM (SELECT pcid, total, brand_emb AS n,
             map(list(cat_id ORDER BY cat_id), list(share ORDER BY cat_id)) AS by_category
      FROM ({CUSTOMER_SHARES_SQL}) JOIN ({FEATURE_LAYOUT_SQL}) USING (cate1) GROUP BY ALL)
"""


def _features_sql(shares: str, key: str, offset: str) -> str:
    return f"""
    SELECT {key}, string_agg(({offset} + cat_id) || ':' || share, ' ' ORDER BY cat_id) AS feat1,
           coalesce(list(cat_id ORDER BY cat_id) FILTER (share >= 0.1), []) AS feat2
    FROM ({shares}) JOIN ({FEATURE_LAYOUT_SQL}) USING (cate1) WHERE share > 0 GROUP BY {key}
    """


def customer_features_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish category shares (as sparse text) and strong categories per in-scope customer."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inputs.require(*CUSTOMER_FEATURE_INPUTS)
    return features.publish_customer_features(
        inputs, warehouse, features.current_layout(inputs)
    )


CUSTOMER_FEATURES_SQL = _features_sql(CUSTOMER_SHARES_SQL, "pcid", "pcid_emb")


def brand_features_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish visitor shares by category (as sparse text) and strong categories per brand."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inputs.require("daily_sect_view_cnt", *BRAND_FEATURE_INPUTS)
    return features.publish_brand_features(
        inputs, warehouse, features.current_layout(inputs)
    )


BRAND_FEATURES_SQL = _features_sql(BRAND_SHARES_SQL, "brd_id", "brand_emb")


def _split_deliveries(daily_rows: DataFrame, new_day: str) -> dict[str, DataFrame]:
    is_history = F.col("dt") < to_dt(new_day)
    return {
        "history": daily_rows.filter(is_history),
        new_day: daily_rows.filter(~is_history),
    }


def _with_change_type(
    warehouse: Warehouse, spec: LedgerSpec, batch_id: str
) -> DataFrame:
    table, feed, [key] = (
        warehouse[spec],
        warehouse[outputs.change_feed(spec)],
        spec.keys,
    )
    change = "CASE change WHEN 'insert' THEN 'new' WHEN 'update' THEN 'changed' ELSE 'same' END"
    changes = feed.read([batch_id]).select(key, "change")
    return table.read().join(changes, key, "left").withColumn("change", F.expr(change))


def _with_change_type_sql(query: str, key: str, table: str) -> str:
    previous_sql = query.replace(
        table, f"(SELECT * FROM {table} WHERE dt < '{to_dt(HISTORY_END)}')"
    )
    return f"""
    SELECT b.*, CASE WHEN a.feat1 IS NULL THEN 'new'
                     WHEN a.feat1 = b.feat1 THEN 'same' ELSE 'changed' END AS change
    FROM ({query}) b LEFT JOIN ({previous_sql}) a USING ({key})
    """


def customer_features_refresh(
    spark: SparkSession, data_dir: str, new_day: str = HISTORY_END
) -> DataFrame:
    """Add a new day of category views to stored totals and update the customer features.

    Returns the updated features with a change type of `new`, `changed` or `same`.
    """
    views, scope = Inputs.from_folder(spark, data_dir).require(*CUSTOMER_FEATURE_INPUTS)
    warehouse = Warehouse.temporary(spark)
    for batch_id, batch_df in _split_deliveries(views, new_day).items():
        refresh.refresh_customer_features(warehouse, batch_id, batch_df, scope)
    return _with_change_type(warehouse, outputs.INCREMENTAL_CUSTOMER_FEATURES, new_day)


REFRESHED_CUSTOMER_FEATURES_SQL = _with_change_type_sql(
    CUSTOMER_FEATURES_SQL, "pcid", "daily_sect_view_cnt"
)


def brand_features_refresh(
    spark: SparkSession, data_dir: str, new_day: str = HISTORY_END
) -> DataFrame:
    """Add a new day of product views to stored visitors and update the brand features.

    Returns the updated features with the day's first-time visitor count and the change type.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    views, products, _ = inputs.require(*BRAND_FEATURE_INPUTS, "daily_sect_view_cnt")
    layout = features.current_layout(inputs)
    for batch_id, batch_df in _split_deliveries(views, new_day).items():
        refresh.add_new_visitors(warehouse, batch_id, batch_df, products)
        refresh.refresh_brand_features(warehouse, batch_id, layout)
    deltas = (
        warehouse[outputs.VISITOR_COUNTS]
        .change(new_day)
        .join(layout.numbering, "cate1")
    )
    return (
        _with_change_type(warehouse, outputs.INCREMENTAL_BRAND_FEATURES, new_day)
        .join(
            deltas.groupBy("brd_id").agg(F.sum("visitors").alias("added")),
            "brd_id",
            "left",
        )
        .selectExpr(
            "brd_id", "feat1", "feat2", "zeroifnull(added) AS new_visitors", "change"
        )
    )


REFRESHED_BRAND_FEATURES_SQL = f"""
WITH first_visits AS (
    SELECT brd_id FROM daily_prd_view_cnt JOIN products USING (prd_id)
    WHERE pcid IS NOT NULL AND cate1 IN (SELECT cate1 FROM ({FEATURE_LAYOUT_SQL}))
    GROUP BY brd_id, cate1, pcid HAVING min(dt) >= '{to_dt(HISTORY_END)}'
)
SELECT brd_id, feat1, feat2, coalesce(added, 0) AS new_visitors, change
FROM ({_with_change_type_sql(BRAND_FEATURES_SQL, "brd_id", "daily_prd_view_cnt")})
LEFT JOIN (SELECT brd_id, count(*) AS added FROM first_visits GROUP BY ALL) USING (brd_id)
"""


def log_to_features_update(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Incrementally update the history tables and features from the event log.

    Loads the log through the previous day, then the target date's batch. Returns customer and
    brand features with their share denominator (`total`) and the target date's change type.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for day in Days.ending(target_date, 2).dates():
        update_from_log(inputs, warehouse, day)

    def with_total(
        kind: str, spec: LedgerSpec, counts: DataFrame, count_col: str
    ) -> DataFrame:
        [key] = spec.keys
        totals = counts.groupBy(key).agg(F.sum(count_col).alias("total"))
        df = _with_change_type(warehouse, spec, target_date).join(totals, key)
        return df.selectExpr(
            f"'{kind}' kind", f"{key} id", "feat1", "feat2", "total", "change"
        )

    cat_index = features.load_layout(warehouse).numbering
    views = warehouse[outputs.CATEGORY_TOTALS].read()
    visitors = warehouse[outputs.VISITOR_COUNTS].read().join(cat_index, "cate1")
    customers = with_total(
        "customer", outputs.INCREMENTAL_CUSTOMER_FEATURES, views, "view_cnt"
    )
    brands = with_total(
        "brand", outputs.INCREMENTAL_BRAND_FEATURES, visitors, "visitors"
    )
    return customers.union(brands)


def with_log_sql(query: str, received_before: str) -> str:
    """Rewrite a query to union the three history tables with valid events received so far."""
    events = f"""(SELECT DISTINCT * FROM shop_events
                  WHERE pcid IS NOT NULL AND event_ts IS NOT NULL
                    AND make_timestamp(epoch_us(received_at)) < '{received_before}')"""
    log_sql_by_table = {
        "daily_sect_view_cnt": f"""pcid, sect_b_cd, 1 AS view_cnt FROM {events}
                                   WHERE event_type = 'section'""",
        "daily_prd_view_cnt": f"pcid, prd_id FROM {events} WHERE event_type = 'view'",
        "daily_cust_brand": f"""
            pcid, brd_id, (event_type = 'view')::INT AS view_cnt,
            (event_type = 'cart')::INT AS cart_cnt, (event_type = 'order')::INT AS ord_cnt
            FROM {events} JOIN products USING (prd_id)
            WHERE event_type IN ('view', 'cart', 'order') AND brd_id IS NOT NULL""",
    }
    for table, log_sql in log_sql_by_table.items():
        query = query.replace(
            table, f"(FROM {table} UNION ALL BY NAME SELECT {log_sql})"
        )
    return query


_COMBINED_FEATURES_SQL = f"""
SELECT 'customer' AS kind, pcid AS id, feat1, feat2, total
FROM ({CUSTOMER_FEATURES_SQL})
JOIN (SELECT DISTINCT pcid, total FROM ({CUSTOMER_SHARES_SQL})) USING (pcid)
UNION ALL
SELECT 'brand', brd_id, feat1, feat2, total
FROM ({BRAND_FEATURES_SQL})
JOIN (SELECT brd_id, sum(visitors)::BIGINT AS total FROM ({BRAND_SHARES_SQL})
      WHERE indexed GROUP BY ALL) USING (brd_id)
"""

FEATURES_AFTER_LOG_SQL = f"""
SELECT b.*, CASE WHEN a.feat1 IS NULL THEN 'new'
                 WHEN a.feat1 = b.feat1 THEN 'same' ELSE 'changed' END AS change
FROM ({with_log_sql(_COMBINED_FEATURES_SQL, Days.only(TARGET_DATE).end.isoformat())}) b
LEFT JOIN ({with_log_sql(_COMBINED_FEATURES_SQL, TARGET_DATE)}) a USING (kind, id)
"""


def feature_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily customer and brand feature history as SCD Type 2 versions."""
    inputs = Inputs.from_folder(spark, data_dir)
    return features.backfill_feature_history(inputs, Warehouse.temporary(spark))


FEATURE_VERSIONS_SQL = f"""
WITH days AS (
    SELECT dt AS day, row_number() OVER (ORDER BY dt) AS n, lead(dt) OVER (ORDER BY dt) AS next_day
    FROM (SELECT dt FROM daily_sect_view_cnt UNION SELECT dt FROM daily_prd_view_cnt)
),
counts AS (
    SELECT 'customer' AS kind, pcid AS id, day, sect_b_cd AS cate1, sum(view_cnt) AS part
    FROM daily_sect_view_cnt JOIN days ON dt <= day
    WHERE pcid IN (SELECT userid FROM scope_customers) GROUP BY ALL
    UNION ALL
    SELECT 'brand', brd_id, day, cate1, count(DISTINCT pcid)
    FROM daily_prd_view_cnt JOIN products USING (prd_id) JOIN days ON dt <= day
    WHERE brd_id IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, {share_sql("part", "sum(part) OVER (PARTITION BY kind, id, day)")} AS share,
           cat_id + if(kind = 'brand', brand_emb, 0) AS place
    FROM counts JOIN ({FEATURE_LAYOUT_SQL}) USING (cate1)
),
daily AS (
    SELECT kind, id, day, string_agg(place || ':' || share, ' ' ORDER BY cat_id) AS feat1,
           coalesce(list(cat_id ORDER BY cat_id) FILTER (share >= 0.1), []) AS feat2
    FROM shares WHERE share > 0 GROUP BY kind, id, day
)
SELECT kind, id, min(day) AS valid_from, arg_max_null(next_day, n) AS valid_to, feat1, feat2
FROM (SELECT *, n - row_number() OVER (PARTITION BY kind, id, feat1 ORDER BY n) AS run
      FROM daily JOIN days USING (day))
GROUP BY kind, id, feat1, feat2, run
"""


def pair_features_sql(pairs_sql: str) -> str:
    """Those rows of `pairs` (userid, brand) that have features, with is_match, line, affinity."""
    return f"""
    WITH pairs AS ({pairs_sql}),
    affinities AS (
        SELECT userid, brand, sum(c.share::DECIMAL(9, 2) * b.share::DECIMAL(9, 2)) AS overlap
        FROM (SELECT DISTINCT userid, brand FROM pairs)
        JOIN ({CUSTOMER_SHARES_SQL}) c ON pcid = userid
        JOIN ({BRAND_SHARES_SQL}) b ON brd_id = brand AND b.cate1 = c.cate1
        WHERE c.share > 0 AND b.share > 0 GROUP BY ALL
    )
    SELECT p.*, list_has_any(c.feat2, b.feat2) AS is_match,
           c.feat1 || ' ' || b.feat1 || if(is_match,
               ' ' || (SELECT max(ismatch) FROM ({FEATURE_LAYOUT_SQL})) || ':1', '') AS line,
           coalesce(overlap, 0)::DECIMAL(18, 4) AS affinity
    FROM pairs p
    JOIN ({CUSTOMER_FEATURES_SQL}) c ON c.pcid = p.userid
    JOIN ({BRAND_FEATURES_SQL}) b ON b.brd_id = p.brand
    LEFT JOIN affinities a ON a.userid = p.userid AND a.brand = p.brand
    """
