"""Shared fixtures: the Spark session and input datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brandloom.session import SESSION_SETTINGS
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse
from tests import shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = SESSION_SETTINGS | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("metastore")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset exposes dates that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Seoul",
    }
    # Retry failed tasks once to mimic a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample shop dataset with about 1,500 customers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small shop dataset of edge cases and return its path."""
    return shop.write_tables(
        tmp_path_factory.mktemp("odd"), shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd_inputs(spark, odd_dir) -> Inputs:
    return Inputs.from_folder(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
