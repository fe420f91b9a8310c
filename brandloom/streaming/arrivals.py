"""Streaming file sources for the input tables."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brandloom.sources.inputs import validate_schema, declared_schema
from brandloom.sources.scratch import create_temp_folder

BATCH_BYTES = 1 << 30
REPLAY_CHUNKS = 3

Job = Callable[[DataFrame], StreamingQuery]


def _read_parquet_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int
) -> DataFrame:
    # By default Spark skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(declared_schema(name)).parquet(
        str(folder), recursiveFileLookup=True
    )


def read_input_stream(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from `folder`, using the schema of input table `name`.

    Each micro-batch reads up to `batch_bytes`, but always at least one file. If the folder
    already contains files, one of them is validated against the declared schema first.
    """
    try:
        validate_schema(name, spark.read.parquet(str(folder), recursiveFileLookup=True))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return _read_parquet_stream(spark, folder, name, batch_bytes)


def replay(
    spark: SparkSession,
    path: str,
    name: str,
    start_job: Job,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay a stored input table through a streaming job, to backfill its output or test it.

    The rows are split unchanged into a few chunks, regardless of input size and file layout.
    The job processes each chunk in size-limited micro-batches, stops, and restarts from its
    checkpoint for the next chunk, as it would under a scheduler.
    """
    source_df = spark.read.schema(declared_schema(name)).parquet(path)
    folder = create_temp_folder(spark)
    staging_folder = folder / "waiting"
    landing_folder = folder / "arrived"
    chunked_df = source_df.withColumn(
        "delivery", F.monotonically_increasing_id() % REPLAY_CHUNKS
    )
    chunked_df.write.parquet(staging_folder.path, partitionBy="delivery")
    landing_folder.make_folder()
    for chunk_id in range(REPLAY_CHUNKS):
        chunk_folder = staging_folder / f"delivery={chunk_id}"
        if chunk_folder.exists():
            chunk_folder.rename(landing_folder / str(chunk_id))
        start_job(
            _read_parquet_stream(spark, landing_folder.path, name, batch_bytes)
        ).awaitTermination()
