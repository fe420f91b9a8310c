"""Steps that expand rows scale their task count with the input, keeping task size bounded."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import Days
from brandloom.operators import partitions
from brandloom.operators.dwell import aggregate_window_dwell, with_customer_brand_count

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.select(
        F.spark_partition_id(), F.xxhash64(*df.columns)
    ).toArrow()[0]
    return partition_ids.value_counts().field("counts").to_pylist()


@pytest.mark.parametrize("customers", [2000, 6000])
def test_dwell_window_aggregation_has_bounded_task_size(spark, customers):
    events_df = spark.range(customers).selectExpr(
        "id AS event_id",
        "string(id) AS pcid",
        "'view' AS event_type",
        "timestamp'2024-03-08 12:00:00Z' AS event_ts",
        "'p' AS prd_id",
        "5L AS dwell_sec",
    )
    products_df = spark.sql("SELECT 'p' AS prd_id, 'b' AS brd_id")
    dwell_df = aggregate_window_dwell(
        events_df, products_df, Days.between("2024-03-07", "2024-03-15")
    )
    task_sizes = count_rows_per_task(with_customer_brand_count(dwell_df))
    assert sum(task_sizes) == 7 * customers
    assert max(task_sizes) < 1.5 * 7 * ROWS_PER_TASK
