"""Shared streaming utilities: file sources and exactly-once micro-batch processing.

The feeds deliver rows days late, and none may be lost. The jobs therefore set no watermark, which
would drop late data, and keep their state on disk: in RocksDB or in the stored tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placeweave.session import estimated_bytes
from placeweave.sources import files
from placeweave.sources.layers import read_parquet
from placeweave.sources.scratch import checkpoint, scratch_folder, temporary_pins

REPLAY_FILE_BYTES = 64 * 2**20

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the stored result."""
        self.query.awaitTermination()
        return self.read()


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def replay(
    spark: SparkSession, table_path: str, schema: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table in several micro-batches, e.g. for a backfill. The rows are unchanged."""
    table = read_parquet(spark, table_path)
    files_per_batch = max(
        1, math.ceil(estimated_bytes(table) / batches / REPLAY_FILE_BYTES)
    )
    folder = scratch_folder(spark, "replay")
    table.repartition(batches * files_per_batch).write.parquet(folder)
    return read_feed(spark, folder, schema, files_per_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each numeric ``key``, no matter how late its duplicates arrive.

    ``dropDuplicates`` shuffles all copies of a row to one task, so most are removed map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def for_each_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a label that is stable across retries.

    ``every`` is the trigger interval, such as "1 minute"; by default the query processes the
    available data and stops. When restarted with the same ``output``, it resumes from its checkpoint.
    """
    spark = stream.sparkSession

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch exactly once also lets its stateful operators commit.
        with temporary_pins(spark):
            process_batch(checkpoint(batch, spark), f"batch{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    state_partition_config = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    with _default_session_config(spark, _ROCKSDB_STATE_CONFIG | state_partition_config):
        return writer.option(
            "checkpointLocation", files.join(output, "checkpoint")
        ).start()


@contextmanager
def _default_session_config(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``defaults`` to unset session config keys, for queries started within this context."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
