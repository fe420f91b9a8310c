"""Long-term recall queries: scores, top brands, published lists and evaluation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.functions.days import Days, utc_midnight, parse_date, to_dt
from brandloom.operators import catalog, evaluation, recall
from brandloom.operators.lists import from_lists
from brandloom.plans.recall import (
    CATALOG_INPUTS,
    RECALL_INPUTS,
    current_catalog,
    publish_recall_lists,
    recalled_brands,
    update_window_lists,
)
from brandloom.queries.dates import HISTORY_END, LOG_START
from brandloom.queries.loads import BRANDED_EVENTS_SQL
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import materialize
from brandloom.sources.tables import Warehouse


def brand_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return servable brands (those with a name and deal items) and their item counts."""
    return catalog.build_brand_catalog(
        *Inputs.from_folder(spark, data_dir).require(*CATALOG_INPUTS)
    )


BRAND_CATALOG_SQL = """
SELECT DISTINCT brand_cd AS brand, brand_nm AS brd_nm, cnt
FROM brand_info JOIN (SELECT brd_id, count(*) AS cnt FROM deal_items GROUP BY ALL)
     ON brd_id = brand_cd
WHERE brand_nm IS NOT NULL
"""


def _round_half_up_sql(expr: str) -> str:
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE"


def _scores_sql(days: str = "true") -> str:
    rank = "percent_rank() OVER (PARTITION BY userid ORDER BY {} NULLS FIRST)"
    score = "n_view * n_positive / nullif(n_view * n_positive + (1 - n_view) * (1 - n_positive), 0)"
    return f"""
    SELECT *, {_round_half_up_sql(score)} AS score
    FROM (SELECT *, {_round_half_up_sql(rank.format("view_cnt"))} AS n_view,
                 {_round_half_up_sql(rank.format("positive_cnt"))} AS n_positive
          FROM (SELECT pcid AS userid, brd_id AS brand, sum(view_cnt)::BIGINT AS view_cnt,
                       (sum(cart_cnt) + sum(ord_cnt))::BIGINT AS positive_cnt
                FROM daily_cust_brand
                WHERE pcid IN (SELECT userid FROM scope_customers) AND {days}
                GROUP BY pcid, brd_id))
    """


def _top_brands_sql(days: str = "true", score: str = "score") -> str:
    return f"""
    SELECT userid, brand, score,
           row_number() OVER (PARTITION BY userid
               ORDER BY score DESC NULLS LAST, n_view DESC, brand NULLS LAST)::INT AS rnk
    FROM (SELECT userid, brand, n_view, {score} AS score FROM ({_scores_sql(days)}))
    QUALIFY rnk <= 10
    """


def serving_lists_sql(entries_sql: str) -> str:
    """Build SQL aggregating (userid, rnk, brand, score, brd_nm, cnt) rows into serving lists."""
    return f"""
    SELECT userid, string_agg(brand, ',' ORDER BY rnk, brd_nm) AS brand,
           string_agg(score::VARCHAR, ',' ORDER BY rnk, brd_nm) AS score,
           string_agg(brd_nm, '^' ORDER BY rnk, brd_nm) AS brd_nm,
           string_agg(cnt::VARCHAR, ',' ORDER BY rnk, brd_nm) AS cnt, '' AS prdid
    FROM ({entries_sql}) GROUP BY userid
    """


def _lists_sql(days: str = "true") -> str:
    return serving_lists_sql(
        f"""SELECT * FROM ({_top_brands_sql(days)}) JOIN ({BRAND_CATALOG_SQL}) USING (brand)
        WHERE score IS NOT NULL"""
    )


def recall_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interaction totals, percent ranks and a score per in-scope customer and brand."""
    inputs = Inputs.from_folder(spark, data_dir)
    return recall.preference_scores(
        recall.brand_totals(*inputs.require(*RECALL_INPUTS))
    )


RECALL_SCORES_SQL = _scores_sql()


def recall_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-scope customer's top ten brands by score over the full history."""
    return recalled_brands(Inputs.from_folder(spark, data_dir))


TOP_BRANDS_SQL = _top_brands_sql()


def recall_last_7_days(
    spark: SparkSession, data_dir: str, target_date: str = "2024-02-28"
) -> DataFrame:
    """Return each customer's top ten brands over the last seven days, treating null scores as 0."""
    window = Days.ending(target_date)
    in_window = (F.col("dt") >= to_dt(window.first)) & (F.col("dt") < to_dt(window.end))
    return recalled_brands(
        Inputs.from_folder(spark, data_dir), in_window, undefined_as_zero=True
    )


WEEKLY_TOP_BRANDS_SQL = _top_brands_sql(
    "dt >= '20240222' AND dt < '20240229'", "coalesce(score, 0)"
)


def recall_lists_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's top servable brands as lists, with names and item counts."""
    return publish_recall_lists(
        Inputs.from_folder(spark, data_dir), Warehouse.temporary(spark)
    )


RECALL_LISTS_SQL = _lists_sql()


def recall_lists_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published lists as a consumer would, flagging misalignment from delimiters in names."""
    return from_lists(recall_lists_publish(spark, data_dir))


UNPACKED_LISTS_SQL = f"""
WITH pieces AS (
    SELECT userid, string_split(brand, ',') AS brands, string_split(score, ',') AS scores,
           string_split(brd_nm, '^') AS titles, string_split(cnt, ',') AS counts
    FROM ({RECALL_LISTS_SQL})
)
SELECT userid, pos::INT AS pos, if(len(brands) = n, brands[pos], NULL) AS brand,
       scores[pos]::DOUBLE AS score, if(len(titles) = n, titles[pos], NULL) AS brd_nm,
       if(len(counts) = n, counts[pos]::BIGINT, NULL) AS cnt,
       len(brands) = n AND len(titles) = n AND len(counts) = n AS aligned
FROM (SELECT *, len(scores) AS n, generate_subscripts(scores, 1) AS pos FROM pieces)
"""


def recall_lists_upsert(
    spark: SparkSession, data_dir: str, target_date: str = HISTORY_END
) -> DataFrame:
    """Write the previous day's seven-day lists, merge in the target date's lists, and return
    each customer's change type: `insert`, `update`, `delete` or `same`.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    table = warehouse[outputs.WINDOW_RECALL_LISTS]
    feed = warehouse[outputs.WINDOW_RECALL_CHANGES]
    inputs.require(*RECALL_INPUTS, *CATALOG_INPUTS)
    catalog_df = current_catalog(inputs)
    day = parse_date(target_date)
    update_window_lists(inputs, warehouse, catalog_df, day - timedelta(days=1))
    previous_lists = materialize(
        table.read().selectExpr("userid", "brand AS old_brand")
    )
    update_window_lists(inputs, warehouse, catalog_df, day)
    return (
        previous_lists.join(table.read(), "userid", "full")
        .join(feed.read([target_date]).select("userid", "change"), "userid", "left")
        .selectExpr(
            "userid",
            "coalesce(change, 'same') AS change",
            "old_brand",
            "brand",
            "score",
        )
    )


LIST_CHANGES_SQL = f"""
SELECT coalesce(a.userid, b.userid) AS userid,
       CASE WHEN a.userid IS NULL THEN 'insert'
            WHEN b.userid IS NULL THEN 'delete'
            WHEN (a.brand, a.score, a.brd_nm, a.cnt) = (b.brand, b.score, b.brd_nm, b.cnt)
                THEN 'same'
            ELSE 'update' END AS change,
       a.brand AS old_brand, b.brand, b.score
FROM ({_lists_sql("dt BETWEEN '20240222' AND '20240228'")}) a
FULL JOIN ({_lists_sql("dt BETWEEN '20240223' AND '20240229'")}) b ON a.userid = b.userid
"""


def recall_backtest(
    spark: SparkSession, data_dir: str, since: str = LOG_START
) -> DataFrame:
    """Backtest recalled brands against subsequent cart additions and orders at each cutoff k."""
    inputs = Inputs.from_folder(spark, data_dir)
    events, products, *_ = inputs.require("shop_events", "products", *RECALL_INPUTS)
    holdout_events = events.filter(F.col("event_ts") >= utc_midnight(since))
    ground_truth = evaluation.get_brand_interactions(
        holdout_events, products, ["cart", "order"]
    )
    return evaluation.recall_backtest(recalled_brands(inputs), ground_truth)


RECALL_BACKTEST_SQL = f"""
WITH listed AS (SELECT * FROM ({TOP_BRANDS_SQL}) WHERE brand IS NOT NULL AND score IS NOT NULL),
later AS (
    SELECT DISTINCT pcid AS userid, brd_id AS brand FROM ({BRANDED_EVENTS_SQL})
    WHERE event_type != 'view' AND day >= '{LOG_START}' AND pcid IN (SELECT userid FROM listed)
),
per_customer AS (
    SELECT k, userid, count(*) AS wanted, count(*) FILTER (rnk <= k) AS hits,
           min(rnk) FILTER (rnk <= k) AS first_hit
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM later LEFT JOIN listed USING (userid, brand))
    GROUP BY k, userid
)
SELECT k::INT AS k, count(userid) AS customers, count(first_hit) AS hit_customers,
       avg(hits / wanted) AS mean_recall,
       avg(coalesce(1 / first_hit, 0)) FILTER (userid IS NOT NULL) AS mean_reciprocal_rank
FROM range(1, 11) lengths(k) LEFT JOIN per_customer USING (k) GROUP BY k
"""


def brand_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's exposure in the published lists, including brands with no exposure."""
    inputs = Inputs.from_folder(spark, data_dir)
    inputs.require(*RECALL_INPUTS, *CATALOG_INPUTS)
    return evaluation.brand_exposure(recalled_brands(inputs), current_catalog(inputs))


BRAND_EXPOSURE_SQL = f"""
WITH showable AS (SELECT DISTINCT brand, cnt FROM ({BRAND_CATALOG_SQL})),
listed AS (
    SELECT *, rnk = min(rnk) OVER (PARTITION BY userid) AS is_first FROM ({TOP_BRANDS_SQL})
    WHERE score IS NOT NULL AND brand IN (SELECT brand FROM showable)
)
SELECT brand, cnt, count(userid) AS customers, count(*) FILTER (is_first) AS first_places,
       count(userid) / nullif((SELECT count(DISTINCT userid) FROM listed), 0) AS reach,
       avg(score) AS mean_score
FROM showable LEFT JOIN listed USING (brand) GROUP BY brand, cnt
"""
