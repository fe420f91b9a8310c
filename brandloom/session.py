"""Spark session setup for the CLI, and a helper to run independent jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed partitions (crawlers, best-sellers) is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Sketches are grouped by brand. Above this many groups per task, Spark falls back to
    # sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Epochs and micro-batches repeat the same plans, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@contextmanager
def job_session(hive: bool = False) -> Iterator[SparkSession]:
    """Yield the active session, or create one and stop it on exit.

    Master and resources come from spark-submit.
    """
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        yield active_session
        return
    builder = SparkSession.builder.appName("brandloom").config(map=SESSION_SETTINGS)
    with (builder.enableHiveSupport() if hive else builder).getOrCreate() as spark:
        yield spark


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so straggler tasks don't leave the cluster idle.

    Waits for all steps, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
