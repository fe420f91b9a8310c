"""Queries that build daily tables, long-term profiles and labels from the raw event log."""

from pyspark.sql import DataFrame, SparkSession

from brandloom.functions.days import Days
from brandloom.operators.profiles import preference_labels
from brandloom.operators.quality import arrival_delays, label_agreement
from brandloom.plans import loads, profiles
from brandloom.plans.dwell import measure_page_dwell
from brandloom.queries.dates import HISTORY_START, LOG_START, TARGET_DATE
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse

# Deduplicated events with a non-null customer and timestamp, enriched with UTC date and brand.
DATED_EVENTS_SQL = """
SELECT e.*, p.brd_id, strftime(e.day, '%Y%m%d') AS dt
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(event_ts))::DATE AS day
      FROM shop_events WHERE pcid IS NOT NULL AND event_ts IS NOT NULL) e
LEFT JOIN products p USING (prd_id)
"""

BRANDED_EVENTS_SQL = f"""
SELECT * FROM ({DATED_EVENTS_SQL})
WHERE event_type IN ('view', 'cart', 'order') AND brd_id IS NOT NULL
"""


def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, enrich them with brand and category, and quarantine invalid ones.

    Returns one row per event, with its delivery count and validation status.
    """
    events = loads.ingest_events(
        Inputs.from_folder(spark, data_dir), Warehouse.temporary(spark)
    )
    return events.select(
        "event_id", "copies", "status", "dt", "late", "brd_id", "cate1"
    )


EVENT_STATUS_SQL = """
WITH events AS (
    SELECT *, make_timestamp(epoch_us(event_ts))::DATE AS day,
           make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM (SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL)
)
SELECT event_id, copies,
       CASE WHEN pcid IS NULL THEN 'no_customer'
            WHEN event_ts IS NULL THEN 'no_time'
            WHEN event_type = 'section' THEN if(sect_b_cd IS NULL, 'no_category', 'ok')
            WHEN event_type IN ('view', 'cart', 'order')
                THEN if(p.prd_id IS NULL, 'unknown_product', 'ok')
            ELSE 'unknown_type' END AS status,
       strftime(day, '%Y%m%d') AS dt, received_day > day AS late, brd_id, cate1
FROM events e LEFT JOIN products p ON e.prd_id = p.prd_id
"""


def event_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and redeliveries by arrival delay in days."""
    return arrival_delays(Inputs.from_folder(spark, data_dir)["shop_events"])


EVENT_DELAYS_SQL = """
SELECT date_diff('day', make_timestamp(epoch_us(event_ts))::DATE,
                 make_timestamp(epoch_us(received_at))::DATE)::INT AS delay_days,
       count(DISTINCT event_id) AS events, count(*) - count(DISTINCT event_id) AS redeliveries,
       count(DISTINCT event_id) / (SELECT count(DISTINCT event_id) FROM shop_events) AS share
FROM shop_events GROUP BY delay_days
"""


def page_dwell_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product view's reported dwell, falling back to the time until the next event."""
    views = measure_page_dwell(
        Inputs.from_folder(spark, data_dir), Warehouse.temporary(spark)
    )
    return views.selectExpr(
        "event_id", "pcid", "brand", "measured_sec", "dwell_sec AS dwell", "source"
    )


PAGE_DWELL_SQL = f"""
SELECT event_id, pcid, brd_id AS brand, if(gap <= 1800, gap, NULL) AS measured_sec,
       if(dwell_sec >= 0, dwell_sec, coalesce(measured_sec, 0)) AS dwell,
       if(dwell_sec >= 0, 'reported', if(measured_sec IS NULL, 'none', 'measured')) AS source
FROM (SELECT *, (lead(epoch_us(event_ts)) OVER (PARTITION BY pcid ORDER BY event_ts, event_id)
                 - epoch_us(event_ts)) // 1000000 AS gap
      FROM ({DATED_EVENTS_SQL}) WHERE event_type IN ('section', 'view', 'cart', 'order'))
WHERE event_type = 'view'
"""


def _full_load(
    spark: SparkSession, data_dir: str, kind: str, start_date: str, target_date: str
) -> DataFrame:
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return loads.load_daily(inputs, warehouse, kind, "all", target_date, start_date)


def action_counts_sql(condition: str) -> str:
    """Build SQL that counts events matching `condition` per day, customer and brand."""
    return f"""
    SELECT dt, pcid, brd_id,
           count(*) FILTER (event_type = 'view') AS view_cnt,
           count(*) FILTER (event_type = 'cart') AS cart_cnt,
           count(*) FILTER (event_type = 'order') AS ord_cnt
    FROM ({BRANDED_EVENTS_SQL}) WHERE {condition} GROUP BY ALL
    """


_LOADED_DAYS = f"day BETWEEN '{LOG_START}' AND '{TARGET_DATE}'"


def daily_cust_brand_load(
    spark: SparkSession,
    data_dir: str,
    start_date: str = LOG_START,
    target_date: str = TARGET_DATE,
) -> DataFrame:
    """Load views, cart additions and orders per day, customer and brand."""
    return _full_load(spark, data_dir, "cust_brand", start_date, target_date)


DAILY_CUST_BRAND_SQL = action_counts_sql(_LOADED_DAYS)


def daily_brand_load(
    spark: SparkSession,
    data_dir: str,
    start_date: str = LOG_START,
    target_date: str = TARGET_DATE,
) -> DataFrame:
    """Load viewers, cart additions, buyers and order amount per day and brand."""
    return _full_load(spark, data_dir, "brand", start_date, target_date)


DAILY_BRAND_SQL = f"""
SELECT dt, brd_id,
       count(DISTINCT pcid) FILTER (event_type = 'view') AS viewers,
       count(*) FILTER (event_type = 'cart') AS cart_cnt,
       count(DISTINCT pcid) FILTER (event_type = 'order') AS buyers,
       coalesce(sum(amount) FILTER (event_type = 'order'), 0)::BIGINT AS ord_amt
FROM ({BRANDED_EVENTS_SQL}) WHERE {_LOADED_DAYS} GROUP BY ALL
"""


def daily_cust_category_load(
    spark: SparkSession,
    data_dir: str,
    start_date: str = LOG_START,
    target_date: str = TARGET_DATE,
) -> DataFrame:
    """Load category page views per day, customer and top-level category."""
    return _full_load(spark, data_dir, "cust_category", start_date, target_date)


DAILY_CUST_CATEGORY_SQL = f"""
SELECT dt, pcid, sect_b_cd, count(*) AS view_cnt FROM ({DATED_EVENTS_SQL})
WHERE event_type = 'section' AND sect_b_cd IS NOT NULL AND {_LOADED_DAYS} GROUP BY ALL
"""


def daily_cust_product_load(
    spark: SparkSession,
    data_dir: str,
    start_date: str = LOG_START,
    target_date: str = TARGET_DATE,
) -> DataFrame:
    """Load product page views per day, customer and product."""
    return _full_load(spark, data_dir, "cust_product", start_date, target_date)


DAILY_CUST_PRODUCT_SQL = f"""
SELECT dt, pcid, prd_id, count(*) AS view_cnt FROM ({DATED_EVENTS_SQL})
WHERE event_type = 'view' AND prd_id IS NOT NULL AND {_LOADED_DAYS} GROUP BY ALL
"""


def cust_brand_day_reload(
    spark: SparkSession, data_dir: str, day: str = "2024-03-10"
) -> DataFrame:
    """Load partitions through `day` as of the end of that day, then reload its partition to
    include late-arriving events. Other partitions are unchanged.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    cutoff = Days.only(day).end
    loads.load_daily(
        inputs, warehouse, "cust_brand", "all", day, LOG_START, received_before=cutoff
    )
    return loads.load_daily(inputs, warehouse, "cust_brand", "day", day)


RELOADED_CUST_BRAND_SQL = action_counts_sql(
    f"""day BETWEEN '{LOG_START}' AND '2024-03-10'
    AND (day = '2024-03-10' OR make_timestamp(epoch_us(received_at)) < '2024-03-11')"""
)


def cust_brand_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counts of new and late-arriving events into the customer-brand history."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return loads.merge_log_into_history(
        inputs, warehouse, Days.between(HISTORY_START, TARGET_DATE)
    )


MERGED_HISTORY_SQL = f"""
SELECT dt, pcid, brd_id, sum(view_cnt)::BIGINT AS view_cnt, sum(cart_cnt)::BIGINT AS cart_cnt,
       sum(ord_cnt)::BIGINT AS ord_cnt,
       if(min(source) = max(source), min(source), 'both') AS origin
FROM (SELECT *, 'history' AS source FROM daily_cust_brand
      UNION ALL BY NAME
      SELECT *, 'log' AS source
      FROM ({action_counts_sql(f"day BETWEEN '{HISTORY_START}' AND '{TARGET_DATE}'")}))
GROUP BY dt, pcid, brd_id
"""


def customer_profile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's purchase amount and click ratio per top-level category."""
    inputs = Inputs.from_folder(spark, data_dir)
    return profiles.publish_customer_profiles(inputs, Warehouse.temporary(spark))


CUSTOMER_PROFILES_SQL = f"""
WITH events AS ({DATED_EVENTS_SQL}),
activity AS (
    SELECT pcid, sect_b_cd, view_cnt, 0 AS amount FROM daily_sect_view_cnt WHERE pcid IS NOT NULL
    UNION ALL SELECT pcid, sect_b_cd, 1, 0 FROM events WHERE event_type = 'section'
    UNION ALL SELECT pcid, NULL, 0, coalesce(amount, 0) FROM events WHERE event_type = 'order'
),
clicked AS (
    SELECT *, sum(clicks) OVER (PARTITION BY pcid) AS total
    FROM (SELECT pcid, sect_b_cd, sum(view_cnt) AS clicks FROM activity
          WHERE sect_b_cd IS NOT NULL GROUP BY ALL HAVING clicks > 0)
),
mix AS (
    SELECT pcid, total, list(sect_b_cd ORDER BY sect_b_cd) AS codes,
           list(clicks::DOUBLE / total::DOUBLE ORDER BY sect_b_cd) AS ratios
    FROM clicked GROUP BY ALL
)
SELECT pcid, coalesce(codes, []) AS categories, coalesce(ratios, []) AS click_ratios,
       coalesce(total, 0)::BIGINT AS click_total, purchase_amt
FROM (SELECT pcid, sum(amount)::BIGINT AS purchase_amt FROM activity GROUP BY ALL)
LEFT JOIN mix USING (pcid)
"""


def brand_profile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each brand's viewers, cart additions, buyers and order amount."""
    inputs = Inputs.from_folder(spark, data_dir)
    return profiles.publish_brand_profiles(inputs, Warehouse.temporary(spark))


BRAND_PROFILES_SQL = f"""
SELECT brd_id, count(DISTINCT pcid) FILTER (view_cnt > 0) AS viewers,
       coalesce(sum(cart_cnt), 0)::BIGINT AS cart_cnt,
       count(DISTINCT pcid) FILTER (ord_cnt > 0) AS buyers,
       coalesce(sum(amount), 0)::BIGINT AS ord_amt
FROM (SELECT brd_id, pcid, view_cnt, cart_cnt, ord_cnt, 0 AS amount
      FROM daily_cust_brand WHERE pcid IS NOT NULL AND brd_id IS NOT NULL
      UNION ALL
      SELECT brd_id, pcid, (event_type = 'view')::INT, (event_type = 'cart')::INT,
             (event_type = 'order')::INT, if(event_type = 'order', amount, 0)
      FROM ({BRANDED_EVENTS_SQL}))
GROUP BY brd_id
"""


def preference_labels_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish training labels: the top half of each customer's brands by clicks are preferred."""
    return profiles.publish_labels(
        Inputs.from_folder(spark, data_dir), Warehouse.temporary(spark)
    )


PREFERENCE_LABELS_SQL = """
SELECT *, (click_rank >= 0.5)::INT AS is_prefer
FROM (SELECT *, percent_rank() OVER (PARTITION BY pcid ORDER BY click_cnt) AS click_rank
      FROM (SELECT pcid, brd_id AS brand, coalesce(sum(view_cnt), 0)::BIGINT AS click_cnt
            FROM daily_cust_brand WHERE pcid IS NOT NULL AND brd_id IS NOT NULL GROUP BY ALL))
"""


def label_agreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and click-derived labels, counting matches, mismatches and missing labels."""
    inputs = Inputs.from_folder(spark, data_dir)
    source_labels, history = inputs.require("brand_target", "daily_cust_brand")
    return label_agreement(source_labels, preference_labels(history))


LABEL_AGREEMENT_SQL = f"""
WITH verdicts(is_prefer, verdict) AS (VALUES (0, 'not_preferred'), (1, 'preferred')),
given AS (
    SELECT pcid, brand, if(count(DISTINCT verdict) = 1, min(verdict), 'contradictory') AS verdict
    FROM brand_target JOIN verdicts USING (is_prefer)
    WHERE pcid IS NOT NULL AND brand IS NOT NULL GROUP BY pcid, brand
),
clicked AS (SELECT * FROM ({PREFERENCE_LABELS_SQL}) JOIN verdicts USING (is_prefer))
SELECT coalesce(given.verdict, 'unlabelled') AS delivered,
       coalesce(clicked.verdict, 'unlabelled') AS from_clicks, count(*) AS pairs
FROM given FULL JOIN clicked USING (pcid, brand) GROUP BY ALL
"""
