"""Large-table aggregations shuffle once by customer; only hot keys need a second shuffle."""

import pytest
from pyspark.sql import functions as F

from brandloom.operators import totals
from brandloom.operators.recall import brand_totals
from tests.helpers import to_multiset
from tests.test_task_sizes import count_rows_per_task


@pytest.fixture
def counts(spark, session_settings, monkeypatch):
    """Return skewed daily counts: a third of rows share one customer ID and a third have NULL."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 6000)
    return spark.range(60_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 3000) END AS pcid",
        "nullif(string(id % 7), '0') AS brd_id",
        "if(id % 7 = 1, NULL, id % 5 - 1) AS view_cnt",
        "1L AS cart_cnt",
        "0L AS ord_cnt",
    )


@pytest.mark.parametrize("condition", ["true", "pcid != 'hot'", "view_cnt > 9"])
def test_sum_within_matches_plain_group_by(counts, condition):
    filtered_df = counts.filter(condition)
    expected_df = filtered_df.groupBy("pcid", "brd_id").agg(
        *map(F.sum, filtered_df.columns[2:])
    )
    assert to_multiset(totals.sum_within(filtered_df, "pcid", "brd_id")) == to_multiset(
        expected_df
    )


def test_recall_shuffles_only_hot_keys_twice_and_bounds_task_size(counts, capsys):
    totals_df = brand_totals(counts, counts.selectExpr("pcid AS userid"))
    totals_df.explain(extended=True)
    assert "IN (hot)" in capsys.readouterr().out
    task_sizes = count_rows_per_task(totals_df)
    assert sum(task_sizes) == 7 * 1001 and max(task_sizes) < sum(task_sizes) / 5
