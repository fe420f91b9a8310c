"""Helpers for building small DataFrames and comparing results against DuckDB or plain Python."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, product
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brandloom.sources.inputs import INPUT_COLUMNS


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _round_if_float(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_round_if_float, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a multiset of rows for unordered comparison, with floats rounded to nine decimals."""
    return Counter(
        map(_round_if_float, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def group_rows(rows: Iterable, key: str) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def run_queries(
    spark: SparkSession, data_dir: str, *queries: Callable
) -> dict[Callable, list]:
    """Run and collect queries concurrently, since small tables leave most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                queries,
                pool.map(lambda query: query(spark, data_dir).collect(), queries),
            )
        )


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in INPUT_COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    sql_rows = run_sql(statement, data_dir)
    assert all(sorted(row) == sorted(df.columns) for row in sql_rows[:1])
    actual = to_multiset(df)
    expected = to_multiset([row[name] for name in df.columns] for row in sql_rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{data_dir}: extra {extra[:3]}, missing {missing[:3]}"


def files_in(folder) -> dict[Path, int]:
    """Recursively list the files in a folder with their modification times."""
    paths = Path(str(folder)).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def parse_entries(text: str) -> list[tuple[int, float]]:
    return [
        (int(entry.split(":")[0]), float(entry.split(":")[1]))
        for entry in text.split(" ")
    ]


def brute_force_score(parameters: Mapping, text: str) -> float:
    """Compute a factorization machine score pairwise, from parameters keyed by feature_index."""
    entries = parse_entries(text)
    linear_term = sum(parameters[index].weight * value for index, value in entries)
    interaction_term = sum(
        x * y * np.dot(parameters[i].factors, parameters[j].factors)
        for (i, x), (j, y) in combinations(entries, 2)
    )
    return float(parameters[-1].weight + linear_term + interaction_term)


def brute_force_auc(predictions: Iterable[tuple[float, int]]) -> float | None:
    """Compute AUC from (score, label) tuples by comparing every positive-negative pair."""
    predictions = list(predictions)
    positives, negatives = (
        [s for s, label in predictions if label == target] for target in (1, 0)
    )
    concordance = [(p > n) + (p == n) / 2 for p, n in product(positives, negatives)]
    return sum(concordance) / len(concordance) if concordance else None


def top_k_brands(scores: Mapping[str, float], k: int) -> list[tuple[str, float]]:
    """Return the top k brands with their scores, breaking ties by ascending brand code."""
    return sorted(scores.items(), key=lambda item: (-round(item[1], 9), item[0]))[:k]
