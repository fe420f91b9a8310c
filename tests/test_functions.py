from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from brandloom.functions import hundredths
from brandloom.functions.days import Days, format_dt, parse_date, to_utc_date
from tests.helpers import create_df
from tests.shop import parse_utc


@pytest.mark.parametrize(
    "text", ["20240314", "2024-3-14", "2024-02-30", "2024-03-14 ", ""]
)
def test_parse_date_rejects_malformed_dates(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_default_window_covers_seven_days_ending_on_target_date():
    window = Days.ending("2024-03-03")
    assert (window.first, window.end) == (date(2024, 2, 26), date(2024, 3, 4))
    assert len(window.dates()) == 7


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="is after"):
        Days.between("2024-03-02", "2024-03-01")


def test_days_begin_at_midnight_utc(spark):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "2024-03-13 23:59:59.999999",
        "2024-03-14",
        "2024-03-15",
    ]
    df = create_df(spark, "at timestamp", [(parse_utc(ts),) for ts in timestamps])
    result_df = df.select(
        format_dt(to_utc_date("at")), Days.only("2024-03-14").holds_instant("at")
    )
    assert result_df.collect() == [
        ("19691231", False),
        ("20240313", False),
        ("20240314", True),
        ("20240315", False),
    ]


def test_shares_are_rounded_like_numpy_and_ranks_like_spark(spark):
    fractions = [
        (part, total) for total in (3, 7, 8, 40, 200, 1000) for part in range(total + 1)
    ]
    df = create_df(spark, "part long, total long", fractions).select(
        hundredths.percent_half_even("part", "total"),
        hundredths.ratio_half_up("part", "total"),
        F.round(F.col("part") / F.col("total"), 2),
    )
    for (part, total), (share, rank, spark_rounded) in zip(fractions, df.collect()):
        assert share / 100 == np.round(part / total, 2)
        assert rank / 100 == spark_rounded


def test_format_hundredths_matches_python_float_formatting(spark):
    formatted_rows = (
        spark.range(251).select(hundredths.format_hundredths("id")).collect()
    )
    assert [text for (text,) in formatted_rows] == [
        str(value / 100) for value in range(251)
    ]
