"""Plain text files exchanged with trainers and scorers outside Spark."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.functions import sparse_text
from brandloom.sources.files import Location


def write_lines(df: DataFrame, folder: str) -> None:
    """Write the non-null values of the `line` column as text files, overwriting the folder."""
    df.filter("line IS NOT NULL").select("line").write.mode("overwrite").text(
        str(folder)
    )


def write_line_sets(
    df: DataFrame, folder: Location, partition_col: str, values: Iterable[str]
) -> None:
    """Write non-null lines to a new folder in one pass, partitioned by `partition_col`. Each of
    `values` gets a subfolder of that name, which is empty if the partition has no lines.
    """
    df.filter("line IS NOT NULL").select(partition_col, "line").write.partitionBy(
        partition_col
    ).text(folder.path)
    for value in values:
        partition_folder = folder / f"{partition_col}={value}"
        partition_folder.make_folder()
        partition_folder.rename(folder / value)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's text files into a single `line` column."""
    return spark.read.text(str(folder)).selectExpr("value AS line")


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `line` with its `file` name and `block` offset, for order-sensitive files.

    Large files are read in parallel blocks, and line order is preserved within each block.
    """
    return spark.read.text(str(folder)).selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_blocks`, but parse each line as `score`, or null if it is not a finite number."""
    text = F.trim("line")
    number = F.col("line").try_cast("double")
    is_number = sparse_text.matches(
        text, sparse_text.NUMBER_PATTERN
    ) & sparse_text.is_finite(number)
    score = F.when(is_number, number).alias("score")
    return read_blocks(spark, folder).select("file", "block", score)
