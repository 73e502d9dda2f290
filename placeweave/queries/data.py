"""Input table readers and release ids used by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeweave.sources import files
from placeweave.sources.layers import read_parquet
from placeweave.sources.releases import get_release_places

RELEASE = "2026-01-21.0"
PREVIOUS_RELEASE = "2025-12-17.0"


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return files.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(spark, table_path(data_dir, name), f"table {name}")


def read_places_and_pois(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the user-supplied place file and the POI extract."""
    return table(spark, data_dir, "places"), table(spark, data_dir, "pois")


def read_current_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the places in the current release as points."""
    return get_release_places(table(spark, data_dir, "release_features"), RELEASE)
