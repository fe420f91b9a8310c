"""Schemas, schema validation and readers for the shop's input tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.functions.days import to_dt
from brandloom.session import run_in_parallel

INPUT_COLUMNS = {
    "shop_events": {
        "event_id": "bigint",
        "pcid": "string",
        "event_type": "string",
        "event_ts": "timestamp",
        "received_at": "timestamp",
        "prd_id": "string",
        "sect_b_cd": "bigint",
        "dwell_sec": "bigint",
        "amount": "bigint",
        "referrer": "string",
    },
    "daily_cust_brand": {
        "pcid": "string",
        "brd_id": "string",
        "view_cnt": "bigint",
        "cart_cnt": "bigint",
        "ord_cnt": "bigint",
        "dt": "string",
    },
    "daily_prd_view_cnt": {
        "pcid": "string",
        "prd_id": "string",
        "view_cnt": "bigint",
        "dt": "string",
    },
    "daily_sect_view_cnt": {
        "pcid": "string",
        "sect_b_cd": "bigint",
        "view_cnt": "bigint",
        "dt": "string",
    },
    "products": {"prd_id": "string", "brd_id": "string", "cate1": "bigint"},
    "deal_items": {"item_id": "bigint", "brd_id": "string"},
    "brand_info": {"brand_cd": "string", "brand_nm": "string"},
    "scope_customers": {"userid": "string"},
    "candidate_lists": {"userid": "string", "brand": "string"},
    "brand_target": {"pcid": "string", "brand": "string", "is_prefer": "int"},
    "daily_brand_target": {
        "pcid": "string",
        "brand": "string",
        "is_prefer": "int",
        "dt": "string",
    },
}

# Source types that can be losslessly upcast to each declared type.
# Timestamps without a time zone are interpreted as UTC.
NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when a declared input column is missing or has an incompatible type."""


def input_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder}/{name}.{file_format}"


def declared_schema(name: str) -> str:
    return ", ".join(
        f"{column} {dtype}" for column, dtype in INPUT_COLUMNS[name].items()
    )


def validate_schema(name: str, df: DataFrame) -> None:
    """Raise SchemaError listing any missing or incompatible columns. Extra columns are allowed."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = []
    for column, expected_type in INPUT_COLUMNS[name].items():
        # Spark infers date partition values (dt=20240301) as integers.
        compatible_types = (
            ("int",) if column == "dt" else NARROWER_TYPES.get(expected_type, ())
        )
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column] not in (expected_type, *compatible_types):
            errors.append(
                f"column {column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Validate `df`, then select and cast its columns to the declared schema of input `name`."""
    validate_schema(name, df)
    ntz_columns = (column for column, dtype in df.dtypes if dtype == "timestamp_ntz")
    df = df.withColumns(
        {column: F.expr(f"string(`{column}`) || 'Z'") for column in ntz_columns}
    )
    columns = INPUT_COLUMNS[name].items()
    return df.select(
        [F.col(column).cast(dtype).alias(column) for column, dtype in columns]
    )


class Inputs:
    """Input tables by name. Each is loaded and validated once, on first access."""

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Inputs:
        """Read tables from `<folder>/<name>.<file_format>`, each a file or a directory."""

        def open_table(name: str) -> DataFrame:
            path = input_path(folder, name, file_format)
            # Validate first: an explicit schema would silently fill missing columns with nulls.
            validate_schema(name, spark.read.load(path, file_format))
            df = spark.read.load(path, file_format, schema=declared_schema(name))
            return df.selectExpr(*INPUT_COLUMNS[name])

        return cls(spark, open_table)

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Inputs:
        """Read tables from a metastore database."""
        return cls(
            spark,
            lambda name: conform_to_schema(
                name, spark.read.table(f"{database}.{name}")
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def require(self, *names: str) -> list[DataFrame]:
        """Load and validate tables up front so a job fails before writing any output."""
        pending_names = [
            name for name in dict.fromkeys(names) if name not in self._opened
        ]
        run_in_parallel(
            self.spark, *(partial(self.__getitem__, name) for name in pending_names)
        )
        return [self[name] for name in names]

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return inputs with the given tables overridden, e.g. by another job's output."""
        overrides = {name: conform_to_schema(name, df) for name, df in tables.items()}
        return Inputs(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def history_before(self, day: str | date) -> Inputs:
        """Return inputs with the daily tables filtered to dates before `day`."""

        def open_table(name: str) -> DataFrame:
            is_daily = "dt" in INPUT_COLUMNS[name]
            return (
                self[name].filter(F.col("dt") < to_dt(day)) if is_daily else self[name]
            )

        return Inputs(self.spark, open_table)
