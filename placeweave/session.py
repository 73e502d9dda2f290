"""SparkSession setup, plus helpers that also work with caller-provided sessions."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings speed up job startup and execution; none is required for correctness.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MIN_TASK_BYTES = 2**20
BYTES_PER_CORE = 16 * 2**20
SMALL_INPUT_BYTES = 8 * 2**20


def session_builder(app_name: str = "placeweave") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def choose_partition_count(*dfs: DataFrame) -> int:
    """Choose a partition count for work that is expensive relative to its input size.

    The count is at least one per core and grows with the input, up to
    ``spark.sql.shuffle.partitions``.
    """
    spark = dfs[0].sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions <= cores:
        return cores
    return max(
        cores, min(shuffle_partitions, sum(map(estimated_bytes, dfs)) // MIN_TASK_BYTES)
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame is cheaper to shuffle directly than to profile first."""
    return estimated_bytes(df) <= SMALL_INPUT_BYTES


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input so that expensive per-row work runs on all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if estimated_bytes(df) < cores * BYTES_PER_CORE else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps to finish before raising the first failure, if any.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
