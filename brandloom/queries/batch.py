"""End-to-end queries that validate the daily batch's inputs, run it and resume it."""

from pyspark.sql import DataFrame, SparkSession

from brandloom.functions.days import Days
from brandloom.operators.quality import FOREIGN_KEYS, quality_report
from brandloom.plans.daily_batch import (
    BATCH_INPUTS,
    get_completed_stages,
    run_daily_batch,
)
from brandloom.plans.daily_loop import run_daily_loop, update_from_log
from brandloom.plans.end_to_end import recommend_from_behaviour
from brandloom.plans.features import stored_features
from brandloom.queries.dates import TARGET_DATE
from brandloom.sources import outputs
from brandloom.sources.inputs import INPUT_COLUMNS, Inputs
from brandloom.sources.tables import Warehouse


def daily_brand_run(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Run all seven stages, and return each customer's recall list and re-ranked list."""
    warehouse = Warehouse.temporary(spark)
    run_daily_batch(Inputs.from_folder(spark, data_dir), warehouse, target_date)
    return _join_recall_and_rerank_lists(warehouse)


def daily_loop_run(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Process the target date's events, and return each customer's features and updated lists."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    update_from_log(inputs, warehouse, Days.ending(target_date, 2).first)
    run_daily_loop(inputs, warehouse, target_date)
    customers = stored_features(warehouse).customers.selectExpr(
        "pcid AS userid", "feat1"
    )
    return customers.join(
        _join_recall_and_rerank_lists(warehouse), "userid", "full"
    ).fillna(0, "rerank_size")


def _join_recall_and_rerank_lists(warehouse: Warehouse) -> DataFrame:
    recall_df = warehouse[outputs.RECALL_LISTS].read().alias("recall")
    rerank_df = warehouse[outputs.RERANK_LISTS].read().alias("rerank")
    return recall_df.join(rerank_df, "userid", "full").selectExpr(
        "userid",
        "recall.brand AS recall_brand",
        "recall.score AS recall_score",
        "rerank.brand AS rerank_brand",
        "rerank.score AS rerank_score",
        "zeroifnull(array_size(split(rerank.score, ','))) AS rerank_size",
    )


def daily_run_restart(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Stop the batch after the feature stages, resume it, and return each attempt's stages."""
    root = Warehouse.temporary(spark).root.path
    for stop_after in ("brand_features_publish", None):
        inputs = Inputs.from_folder(spark, data_dir)
        warehouse = Warehouse(spark, root)
        run_daily_batch(inputs, warehouse, target_date, stop_after)
    return get_completed_stages(Warehouse(spark, root), target_date)


def top_brand_from_behaviour(
    spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE
) -> DataFrame:
    """Return each customer's top brand without external candidates or labels. Candidates come from
    dwell-time recall and are re-ranked by a long-term attribute model trained on customer clicks.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return recommend_from_behaviour(inputs, warehouse, target_date)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the batch's nine inputs: schemas, row counts, duplicates, nulls and orphaned keys."""
    tables = Inputs.from_folder(spark, data_dir).require(*BATCH_INPUTS)
    return quality_report(dict(zip(BATCH_INPUTS, tables)))


def _table_quality_metrics_sql(name: str) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in INPUT_COLUMNS[name])
    is_orphan = "false"
    if name in FOREIGN_KEYS:
        column, parent_table, parent_key = FOREIGN_KEYS[name]
        has_parent = f"EXISTS (FROM {parent_table} p WHERE p.{parent_key} = t.{column})"
        is_orphan = f"{column} IS NOT NULL AND NOT {has_parent}"
    return f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
           count(*) FILTER ({has_null}) AS null_rows,
           (SELECT count(*) FROM {name} t WHERE {is_orphan}) AS orphan_rows
    FROM {name}
    """


INPUT_QUALITY_SQL = "UNION ALL".join(map(_table_quality_metrics_sql, BATCH_INPUTS))
