"""Short-term recall queries: seven-day dwell times, the dwell model and baselines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brandloom.functions.days import Days, parse_date
from brandloom.models.dwell_training import fit_biases
from brandloom.operators.covisits import find_covisit_neighbours
from brandloom.operators.dwell import top_unvisited_by_mean_dwell, hybrid_recall
from brandloom.plans import dwell
from brandloom.plans.dwell import DwellWindows
from brandloom.queries.dates import TARGET_DATE
from brandloom.queries.loads import BRANDED_EVENTS_SQL
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import materialize
from brandloom.sources.tables import Warehouse

# Views and dwell time per customer and brand, for each target date with a non-empty window.
WINDOW_DWELL_SQL = f"""
SELECT day + ahead::INT AS target_date, pcid AS userid, brd_id AS brand, count(*) AS views,
       sum(if(dwell_sec > 0, dwell_sec, 0))::BIGINT AS dwell
FROM (SELECT *, unnest(range(7)) AS ahead FROM ({BRANDED_EVENTS_SQL}) WHERE event_type = 'view')
GROUP BY ALL
"""

_COUNTED_WINDOWS_SQL = f"""
SELECT *, brand_visitors >= 1000 OR 100 * brand_visitors >= window_customers AS brand_passes
FROM (SELECT *, count(*) OVER (PARTITION BY target_date, brand) AS brand_visitors,
             count(*) OVER (PARTITION BY target_date, userid) AS customer_brands,
             count(DISTINCT userid) OVER (PARTITION BY target_date) AS window_customers
      FROM ({WINDOW_DWELL_SQL}))
"""


def _window(spark: SparkSession, data_dir: str, target_date: str) -> DwellWindows:
    return DwellWindows.of(Inputs.from_folder(spark, data_dir), Days.only(target_date))


def dwell_last_7_days(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Sum views and dwell seconds per customer and brand over 7 UTC days ending on target_date."""
    pairs = dwell.dwell_pairs(
        Inputs.from_folder(spark, data_dir), Days.only(target_date)
    )
    return pairs.drop("target_date")


WEEKLY_DWELL_SQL = f"""
SELECT userid, brand, views, dwell FROM ({WINDOW_DWELL_SQL}) WHERE target_date = '{TARGET_DATE}'
"""


def dwell_eligible_brands(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Return seven-day visitors and dwell per brand, flagging those meeting the visitor minimum."""
    return _window(spark, data_dir, target_date).brands.drop("target_date")


BRAND_ELIGIBILITY_SQL = f"""
SELECT brand, brand_visitors AS visitors, sum(dwell)::BIGINT AS dwell, window_customers,
       brand_passes AS eligible
FROM ({_COUNTED_WINDOWS_SQL}) WHERE target_date = '{TARGET_DATE}' GROUP BY ALL
"""


def dwell_eligible_pairs(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Return model input pairs that meet the minimum visitors per brand and brands per customer."""
    return _window(spark, data_dir, target_date).eligible().drop("target_date")


ELIGIBLE_PAIRS_SQL = f"""
SELECT userid, brand, dwell, brand_visitors, customer_brands FROM ({_COUNTED_WINDOWS_SQL})
WHERE target_date = '{TARGET_DATE}' AND brand_passes AND customer_brands >= 3
"""


def dwell_window_backfill(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-03-07",
    last: str = "2024-03-15",
) -> DataFrame:
    """Backfill model input for a date range, computing the window and eligibility per date."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return dwell.backfill_windows(inputs, warehouse, Days.between(first, last))


BACKFILLED_WINDOWS_SQL = f"""
SELECT target_date, userid, brand, dwell, strftime(target_date - 6, '%Y%m%d') AS begin_dt,
       strftime(target_date + 1, '%Y%m%d') AS end_dt
FROM ({_COUNTED_WINDOWS_SQL})
WHERE target_date BETWEEN '2024-03-07' AND '2024-03-15' AND brand_passes AND customer_brands >= 3
"""


def dwell_hybrid_baseline(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Return each customer's top ten brands by observed dwell, falling back to the brand mean."""
    pairs = _window(spark, data_dir, target_date).model_input()
    return hybrid_recall(pairs, top_unvisited_by_mean_dwell(pairs))


MEAN_DWELL_RECALL_SQL = f"""
WITH pairs AS ({ELIGIBLE_PAIRS_SQL}),
means AS (SELECT brand, sum(dwell)::DOUBLE / count(*) AS mean FROM pairs GROUP BY brand),
choices AS (
    SELECT userid, unnest((SELECT list(brand) FROM means)) AS brand
    FROM (SELECT DISTINCT userid FROM pairs)
)
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY score DESC, brand)::INT AS rnk,
       brand, score, visited
FROM (SELECT userid, brand, coalesce(dwell, mean) AS score, dwell IS NOT NULL AS visited
      FROM choices JOIN means USING (brand) LEFT JOIN pairs USING (userid, brand))
QUALIFY rnk <= 10
"""


def dwell_bias_fit(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Jointly fit customer and brand biases on ln(1 + dwell); return each plus the global mean."""
    pairs = _window(spark, data_dir, target_date).model_input()
    model = fit_biases(pairs)
    biases = model.to_rows(pairs).filter("kind != 'global'")
    return biases.selectExpr("kind", "id", "n_pairs", f"{model.mean}D + bias AS level")


def dwell_model_train(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Train and save the SVD++ dwell time model, and return its parameters."""
    pairs = _window(spark, data_dir, target_date).model_input()
    return dwell.train_model(pairs, Warehouse.temporary(spark), target_date)


def dwell_model_holdout(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Train with a random 20% of pairs held out, then predict dwell time for every pair."""
    pairs = _window(spark, data_dir, target_date).model_input()
    return dwell.evaluate_on_holdout(pairs, Warehouse.temporary(spark))


def dwell_recall_publish(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Publish ten candidate brands per customer by observed dwell, falling back to predictions."""
    inputs = Inputs.from_folder(spark, data_dir)
    return dwell.publish_dwell_recall(inputs, Warehouse.temporary(spark), target_date)


def dwell_recall_new_customers(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Return ten brands per customer who became eligible since the previous day's training run."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    model_date = parse_date(target_date) - timedelta(days=1)
    windows = DwellWindows.of(inputs, Days.between(model_date, target_date))
    dwell.train_model(windows.on(model_date).model_input(), warehouse, model_date)
    return dwell.recall_new_customers(windows.on(target_date), warehouse, model_date)


def dwell_recall_backtest(
    spark: SparkSession, data_dir: str, target_date: str = "2024-03-08"
) -> DataFrame:
    """Backtest model and baseline recall lists against brands viewed after the target date."""
    return dwell.backtest_dwell_recall(Inputs.from_folder(spark, data_dir), target_date)


def brand_covisit_neighbours(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Return each brand's ten nearest neighbours by seven-day visitor overlap."""
    visits = dwell_last_7_days(spark, data_dir, target_date).select("userid", "brand")
    return find_covisit_neighbours(materialize(visits))
