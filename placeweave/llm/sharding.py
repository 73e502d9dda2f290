"""Size-balanced sharding that co-locates groups, using longest-processing-time (LPT) scheduling.

Groups are assigned, largest first, to the least loaded shard. Groups of equal size are
interchangeable, so the scheduler only needs the group count per size. There are fewer than
sqrt(2 * total size) distinct sizes, and they stream through a single task whose only state is the
heap. Spark then numbers the groups of each size and assigns them according to the resulting plan.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from placeweave.llm.frames import unique_column_name
from placeweave.llm.words import text_or_empty
from placeweave.operators.ranking import with_row_number
from placeweave.operators.skew import lookup_join
from placeweave.session import register_pickle_by_value
from placeweave.sources.scratch import checkpoint

register_pickle_by_value(__name__)

ROW_OVERHEAD_BYTES = 16

_ASSIGNMENT_SCHEMA = "size long, first long, last long, shards array<int>"


def text_digest() -> Column:
    """Return the SHA-256 key that groups identical texts. Null and empty texts share a key."""
    return unhex(sha2(text_or_empty(), 256))


def text_size() -> Column:
    """Return the text's UTF-8 byte length (zero for null) plus the per-row overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, group: Column, size: Column, order: Column
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based row index per shard.

    Rows with the same ``group``, including null, share a shard and get consecutive slots sorted by
    ``order``; ties and duplicate rows each get their own slot. Shard sizes differ by at most the
    largest group's ``size``, so a group larger than the average shard gets a dedicated shard. Sizes
    that are null or below 1 count as 1. With fewer groups than shards, the last shards stay empty.

    All columns are shuffled twice, so select only the required columns before calling.
    """
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed: {num_shards}")
    keyed_rows = df.select(
        struct("*").alias("row"),
        struct(group.alias("value")).alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        order.alias("order"),
    )
    group_sizes = checkpoint(
        keyed_rows.groupBy("group").agg(F.sum("size").alias("size"))
    )
    group_assignments = (
        with_row_number(group_sizes, ["size"], ["group"])
        .join(checkpoint(_plan_shard_assignments(group_sizes, num_shards)), "size")
        .filter("rank_no BETWEEN first AND last")
        .selectExpr("group", "shards[int((rank_no - first) % size(shards))] AS shard")
    )
    assigned = lookup_join(
        keyed_rows.drop("size"), checkpoint(group_assignments), ["group"]
    )
    # Break ties by source partition id so the sort can spread exact duplicates across partitions.
    assigned = assigned.withColumn("origin", spark_partition_id())
    numbered = with_row_number(assigned, ["shard"], ["group", "order", "origin"])

    assignment_col = unique_column_name(df, "place")
    unpacked = numbered.select(
        "row.*", struct("shard", "rank_no").alias(assignment_col)
    )
    columns = {
        "shard": col(assignment_col).shard,
        "slot": col(assignment_col).rank_no - 1,
    }
    return unpacked.withColumns(columns).drop(assignment_col)


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write documents to a new Parquet dataset partitioned by ``shard``.

    Identical texts share a shard, and each file is sorted by slot.
    """
    assigned = assign_shards(
        docs, num_shards, text_digest(), text_size(), col("doc_id")
    )
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size_counts: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Assign groups, given as (size, count), to the least loaded shard in a (load, shard) heap.

    Yields (size, first, last, shards): the groups of that size numbered ``first`` through ``last``
    (one-based, inclusive) are assigned round-robin to ``shards``.
    """
    for size, count in size_counts:
        num_assigned = 0
        while num_assigned < count:
            # Round-robin over shards within one group size of the minimum load, until their load
            # exceeds that of the next shard in the heap.
            least_loaded = [heapq.heappop(heap)]
            while (
                heap
                and num_assigned + len(least_loaded) < count
                and heap[0][0] < least_loaded[0][0] + size
            ):
                least_loaded.append(heapq.heappop(heap))
            rounds = (count - num_assigned) // len(least_loaded)
            if heap:
                rounds = min(rounds, (heap[0][0] - least_loaded[-1][0]) // size + 1)
            yield size, num_assigned + 1, num_assigned + rounds * len(least_loaded), [
                shard for _, shard in least_loaded
            ]
            num_assigned += rounds * len(least_loaded)
            for load, shard in least_loaded:
                heapq.heappush(heap, (load + rounds * size, shard))


def _plan_shard_assignments(group_sizes: DataFrame, num_shards: int) -> DataFrame:
    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        chunk_size = max(2**20 // num_shards, 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                size_counts = zip(*batch.slice(start, chunk_size).to_pydict().values())
                size, first, last, shard_ids = zip(
                    *assign_to_least_loaded(heap, size_counts)
                )
                shard_ids = pa.array(shard_ids, pa.list_(pa.int32()))
                yield pa.record_batch(
                    {"size": size, "first": first, "last": last, "shards": shard_ids}
                )

    size_counts = group_sizes.groupBy("size").count()
    return (
        size_counts.repartition(1)
        .sortWithinPartitions(desc("size"))
        .mapInArrow(schedule, _ASSIGNMENT_SCHEMA)
    )
