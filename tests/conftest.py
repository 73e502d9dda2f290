"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import contextlib
import os
from pathlib import Path

import pytest

from placeweave.session import session_builder
from tests import awkward_tables
from tests.helpers import write_rows

# Test tables are tiny, so favour a small heap and fast JIT compilation over peak throughput.
SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    builder = (
        session_builder("placeweave-tests").master("local[4]").config(map=SETTINGS)
    )
    builder = builder.config("spark.checkpoint.dir", str(work_dir / "checkpoints"))
    # Start outside the repository so that, as on a cluster, workers cannot import the package.
    with contextlib.chdir(work_dir):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of sample tables (about 2,000 places)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small synthetic edge-case tables and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def frame(spark, tmp_path_factory):
    """Return a factory that builds DataFrames from rows, backed by Parquet like real inputs."""

    def create_dataframe(rows, schema: str):
        return spark.read.schema(schema).parquet(
            write_rows(tmp_path_factory.mktemp("rows") / "rows.parquet", rows, schema)
        )

    return create_dataframe


@pytest.fixture
def several_tasks(spark):
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
