"""Checkpoint intermediate results to a shared directory so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from placeweave.session import ensure_min_parallelism
from placeweave.sources import files
from placeweave.sources.layers import write_and_count

_checkpoint_scope: ContextVar[files.TemporaryOutputs | None] = ContextVar(
    "pins", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    return files.join(_shared_folder(spark), spark.sparkContext.applicationId, name)


def checkpoint(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, in its own session or in ``spark``.

    This truncates the lineage like ``DataFrame.checkpoint()``. Parquet also preserves column
    pruning and provides the size statistics that Spark uses to choose a broadcast join.
    """
    spark = spark or df.sparkSession
    path = _checkpoint_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame like :func:`checkpoint`, counting its rows in the same pass."""
    return write_and_count(df, _checkpoint_folder(df.sparkSession))


def repartition_and_checkpoint(df: DataFrame) -> DataFrame:
    """Apply :func:`ensure_min_parallelism`, checkpointing any shuffle so later scans reuse it."""
    repartitioned_df = ensure_min_parallelism(df)
    return df if repartitioned_df is df else checkpoint(repartitioned_df)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """Delete the block's checkpoints on exit. Dependent results must be written before then."""
    checkpoints = files.TemporaryOutputs(spark)
    token = _checkpoint_scope.set(checkpoints)
    try:
        yield
    finally:
        _checkpoint_scope.reset(token)
        checkpoints.remove()


def _checkpoint_folder(spark: SparkSession) -> str:
    path = scratch_folder(spark, "pinned")
    checkpoints = _checkpoint_scope.get()
    return checkpoints.claim(path) if checkpoints else path


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(_local_folder().name).as_uri()


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local sessions, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="placeweave-", ignore_cleanup_errors=True)
