"""Profiling of stored datasets. Read errors are logged rather than raised."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from placeweave.sources.layers import read_parquet
from placeweave.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_READ_ERRORS = (FileNotFoundError, PySparkException, Py4JJavaError)
_PROFILE_SCHEMA = (
    "table_name string, column_name string, column_no int, data_type string, "
    "row_count bigint, null_count bigint"
)


def profile_datasets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return the data type, row count and null count of each column in each Parquet dataset.

    An unreadable dataset is logged and produces a single row with only ``table_name`` set.
    """
    profiles, unreadable = [], []
    for name, path in paths.items():
        try:
            profiles.append(
                checkpoint(profile_columns(read_parquet(spark, path, name), name))
            )
        except _READ_ERRORS as error:
            _log_unreadable(name, error)
            unreadable.append({"table_name": name})
    if unreadable or not profiles:
        profiles.append(spark.createDataFrame(unreadable, _PROFILE_SCHEMA))
    return reduce(DataFrame.unionByName, profiles)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile all top-level columns of a table in one scan."""
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(index + 1).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(f"column_{index}")).alias("null_count"),
        )
        for index, field in enumerate(df.schema)
    ]
    renamed = df.toDF(*(f"column_{index}" for index in range(len(column_stats))))
    return renamed.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def count_or_none(name: str, read_fn: Callable[[], DataFrame | None]) -> int | None:
    """Return the row count of a stored dataset, or ``None`` if it is missing or unreadable."""
    try:
        df = read_fn()
        return None if df is None else df.count()
    except _READ_ERRORS as error:
        _log_unreadable(name, error)
        return None


def _log_unreadable(name: str, error: Exception) -> None:
    log.warning("cannot read %s: %s", name, str(error).partition("\n\tat ")[0])
