"""Intermediate data, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, and unlike a checkpointed RDD it tells the
optimizer its true size, so Spark broadcasts it only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from brandloom.sources.files import Location


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brandloom-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession) -> Location:
    """Create an empty, uniquely named folder that is deleted when the application exits."""
    folder = (
        Location(spark, _get_shared_folder(spark)) / f"brandloom-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def _write_and_read(frame: DataFrame, folder: Location, **options: str) -> DataFrame:
    path = (folder / "rows").path
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, **options: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result is kept until application exit.

    `options` are passed to the Parquet writer, e.g. a stronger `compression` for long texts.
    """
    return _write_and_read(frame, create_temp_folder(frame.sparkSession), **options)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the temporary folder when the context exits."""
    folder = create_temp_folder(frame.sparkSession)
    try:
        yield _write_and_read(frame, folder)
    finally:
        folder.file_system.delete(folder.hadoop_path, True)
        folder.file_system.cancelDeleteOnExit(folder.hadoop_path)


@contextmanager
def staging() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that keeps any number of DataFrames `staged` until the context exits."""
    with ExitStack() as stack:
        yield lambda frame: stack.enter_context(staged(frame))
