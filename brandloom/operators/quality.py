"""Data quality metrics for input tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import to_utc_date
from brandloom.sources.scratch import materialize

# Child table: (foreign key column, parent table, parent key column).
FOREIGN_KEYS = {
    "daily_cust_brand": ("brd_id", "brand_info", "brand_cd"),
    "products": ("brd_id", "brand_info", "brand_cd"),
    "deal_items": ("brd_id", "brand_info", "brand_cd"),
    "brand_target": ("brand", "brand_info", "brand_cd"),
    "daily_prd_view_cnt": ("prd_id", "products", "prd_id"),
    "daily_sect_view_cnt": ("pcid", "scope_customers", "userid"),
    "candidate_lists": ("userid", "scope_customers", "userid"),
}


def _table_quality_metrics(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[name]
    foreign_key, parent, parent_key = FOREIGN_KEYS.get(
        name, ("string(NULL)", None, None)
    )
    has_null = " OR ".join(f"{column} IS NULL" for column in df.columns)
    # Aggregate before the join, so each foreign key value is looked up only once.
    per_key = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.expr(f"{foreign_key} AS pointer"))
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.expr(f"sum(if({has_null}, copies, 0)) AS null_rows"),
        )
    )
    orphan_count = F.lit(0)
    if parent is not None:
        keys = (
            tables[parent]
            .selectExpr(f"{parent_key} AS pointer", "true AS is_found")
            .distinct()
        )
        per_key = per_key.join(keys, "pointer", "left")
        orphan_count = F.expr(
            "if(pointer IS NOT NULL AND is_found IS NULL, row_count, 0)"
        )
    metrics = ("row_count", "repeated_rows", "null_rows", "orphan_rows")
    return per_key.withColumn("orphan_rows", orphan_count).selectExpr(
        f"'{name}' AS table_name",
        *(f"coalesce(sum({metric}), 0) {metric}" for metric in metrics),
    )


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row_count, repeated_rows, null_rows (null in any column) and orphan_rows (unmatched
    foreign key) per table_name. `tables` must include every referenced parent table.
    """
    return reduce(
        DataFrame.unionByName, (_table_quality_metrics(name, tables) for name in tables)
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Compute the distribution of arrival delays, used to size a daily load's lookback window.

    Returns the distinct `events`, their `redeliveries` and their `share` of all events per
    `delay_days` (UTC received date minus UTC event date). The delay is negative when the source
    clock runs ahead, and null for an event without a timestamp.
    """
    delay = F.datediff(to_utc_date("received_at"), to_utc_date("event_ts")).alias(
        "delay_days"
    )
    per_delay = (
        events.groupBy("event_id", delay)
        .agg(F.count("*").alias("copies"))
        .groupBy("delay_days")
        .agg(F.count("*").alias("events"), F.expr("sum(copies - 1) AS redeliveries"))
    )
    per_delay = materialize(per_delay)
    total = per_delay.select(F.sum("events")).scalar()
    return per_delay.withColumn("share", F.col("events") / total)


def _label_status(label_col: str) -> Column:
    return F.expr(f"""CASE min({label_col}) + max({label_col})
            WHEN 2 THEN 'preferred' WHEN 0 THEN 'not_preferred' WHEN 1 THEN 'contradictory'
            ELSE 'unlabelled' END AS {label_col}""")


def label_agreement(delivered: DataFrame, from_clicks: DataFrame) -> DataFrame:
    """Compare two label tables (pcid, brand, is_prefer) before replacing one with the other.

    Counts the distinct `pairs` for each combination of `delivered` and `from_clicks` label
    status: preferred, not_preferred, contradictory or unlabelled.
    """
    delivered_labels = delivered.selectExpr("pcid", "brand", "is_prefer AS delivered")
    click_labels = from_clicks.selectExpr("pcid", "brand", "is_prefer AS from_clicks")
    return (
        delivered_labels.unionByName(click_labels, allowMissingColumns=True)
        .dropna(subset=["pcid", "brand"])
        .filter("delivered IN (0, 1) OR from_clicks IN (0, 1)")
        .groupBy("pcid", "brand")
        .agg(_label_status("delivered"), _label_status("from_clicks"))
        .groupBy("delivered", "from_clicks")
        .agg(F.count("*").alias("pairs"))
    )
