"""A distributed Gray-order index that links all fingerprints within a given Hamming distance.

1. The 64 bits are assigned round-robin to blocks. Similar fingerprints differ in only a few blocks,
   so they share a bucket when each is indexed under every combination that omits that many blocks.
2. The entries are sorted by bucket and Gray rank. Range partitioning spreads even a heavily skewed
   bucket over many tasks, which split it into runs of bounded size.
3. The bits common to a run form its parent node. Two runs in a bucket are compared only if their
   nodes are within the distance, which is checked before any of their members are shuffled.
4. Each run and each candidate pair of runs is searched as a tree, producing a spanning forest.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from placeweave.llm.batches import to_list_array, slice_batches
from placeweave.llm.gray_tree import find_component_roots
from placeweave.session import register_pickle_by_value, choose_partition_count
from placeweave.sources.scratch import checkpoint

register_pickle_by_value(__name__)

RUN_SIZE = 10_000
# Larger inputs use longer bucket keys to keep the mean bucket size below this value.
MEAN_BUCKET_SIZE = 128
MAX_KEY_BLOCKS = 4
SEARCH_BATCH_SIZE = 2**14

_RUN_SCHEMA = (
    "bucket long, rank long, ones long, zeros long, is_cut boolean, members array<long>"
)


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    run_size: int = RUN_SIZE,
) -> DataFrame:
    """Return edges that span the connected components of the ``fingerprint`` values.

    Two values are connected if and only if a path joins them with each step within ``max_distance``.
    Values must be distinct. ``num_fingerprints`` and ``run_size`` only tune how the work is divided.
    """
    if not 0 <= max_distance < 16:
        raise ValueError(f"the distance must be 0 to 15 bits: {max_distance}")
    fingerprint = col("fingerprint")
    masks = map(lit, key_masks(num_fingerprints, max_distance))
    buckets = array(*(xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in masks))
    ranked = fingerprints.select(fingerprint, gray_rank(fingerprint).alias("rank"))
    entries = ranked.withColumn("bucket", explode(buckets))
    runs = checkpoint(_split_into_runs(entries.orderBy("bucket", "rank"), run_size))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(
            (batch["members"] for batch in batches), SEARCH_BATCH_SIZE
        ):
            members = chunk.flatten().to_numpy()
            offsets = chunk.offsets.to_numpy()
            roots = members[
                find_component_roots(members, offsets - offsets[0], max_distance)
            ]
            yield pa.record_batch({"one": members, "other": roots}).filter(
                members != roots
            )

    single_runs = runs.filter("size(members) > 1").select("members")
    return single_runs.union(_candidate_run_pairs(runs, max_distance)).mapInArrow(
        find_edges, "one long, other long"
    )


def key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that two fingerprints within the distance match under at least one."""
    for key_blocks in range(1, MAX_KEY_BLOCKS + 1):
        num_blocks = max_distance + key_blocks
        if num_fingerprints <= MEAN_BUCKET_SIZE * 2 ** (64 * key_blocks / num_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in itertools.combinations(block_masks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def gray_rank(bits: Column) -> Column:
    """Return a 64-bit value's rank in reflected Gray code order, starting at the minimum long."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(lit(-(2**63)))


def _split_into_runs(entries: DataFrame, run_size: int) -> DataFrame:
    """Return one row per run of a bucket. ``is_cut`` means the bucket may continue in another run."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_start in range(0, len(batch), run_size):
                members, rank, bucket = (
                    column.to_numpy() for column in batch.slice(slice_start, run_size)
                )
                starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
                offsets = np.append(starts, len(bucket))
                is_boundary = (starts == 0) | (starts == starts[-1])
                runs = {
                    "bucket": bucket[starts],
                    "rank": rank[starts],
                    "ones": np.bitwise_and.reduceat(members, starts),
                    "zeros": np.bitwise_and.reduceat(~members, starts),
                    "is_cut": is_boundary,
                    "members": to_list_array(members, offsets),
                }
                yield pa.record_batch(runs).filter(is_boundary | (np.diff(offsets) > 1))

    return entries.select("fingerprint", "rank", "bucket").mapInArrow(
        split_batches, _RUN_SCHEMA
    )


def _candidate_run_pairs(runs: DataFrame, max_distance: int) -> DataFrame:
    """Return the combined members of each same-bucket run pair whose common bits allow a match."""
    boundary_runs = runs.filter("is_cut")
    later_runs = boundary_runs.toDF(
        "bucket", *(f"later_{name}" for name in boundary_runs.columns[1:])
    )
    min_distance = expr("bit_count(ones & later_zeros | zeros & later_ones)")
    pairs = (
        boundary_runs.join(later_runs, "bucket")
        .filter((col("rank") < col("later_rank")) & (min_distance <= max_distance))
        .select("bucket", "rank", "later_rank")
    )
    return (
        pairs.join(boundary_runs, ["bucket", "rank"])
        .join(later_runs, ["bucket", "later_rank"])
        .repartition(choose_partition_count(runs), "bucket", "rank", "later_rank")
        .selectExpr("concat(members, later_members) AS members")
    )
