"""The serving format: one row per customer, with parallel delimited lists."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Delimiter for each list column. Delimiters inside a value are not escaped.
DELIMITERS = {"brand": ",", "score": ",", "brd_nm": "^", "cnt": ","}


def to_lists(entries: DataFrame, score_text: Column) -> DataFrame:
    """Serialize each customer's entries as delimited lists, ordered by `rnk`, then brand name.

    `entries` has userid, rnk, brand, brd_nm and cnt, and is already truncated to the list length.
    """
    entry = F.struct(
        "rnk",
        "brd_nm",
        "brand",
        score_text.alias("score"),
        F.expr("string(cnt) AS cnt"),
    )
    grouped = entries.groupBy("userid").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    lists = (
        f"array_join(entries.{name}, '{sep}') AS {name}"
        for name, sep in DELIMITERS.items()
    )
    return grouped.selectExpr("userid", *lists, "'' AS prdid")


def from_lists(lists: DataFrame) -> DataFrame:
    """Explode published lists into typed rows, one per `userid` and 1-based `pos`.

    Scores can't contain a delimiter, so their list has the true length. If another list's length
    differs, its values are null and `aligned` is false for that customer.
    """
    arrays = lists.select(
        "userid",
        *(
            F.split(name, re.escape(sep)).alias(f"{name}s")
            for name, sep in DELIMITERS.items()
        ),
    )
    size_checks = {
        name: f"size({name}s) = size(scores)" for name in ("brand", "brd_nm", "cnt")
    }
    items = {
        name: f"if({check}, get({name}s, place), NULL)"
        for name, check in size_checks.items()
    }
    return arrays.selectExpr("*", "posexplode(scores) AS (place, score)").selectExpr(
        "userid",
        "place + 1 AS pos",
        f"{items['brand']} AS brand",
        "try_cast(score AS DOUBLE) AS score",
        f"{items['brd_nm']} AS brd_nm",
        f"try_cast({items['cnt']} AS BIGINT) AS cnt",
        f"{' AND '.join(size_checks.values())} AS aligned",
    )
