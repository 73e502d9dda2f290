"""Aggregate the targets within a radius of each point without materializing the pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import StructType

from placeweave.operators.cubes import chord_m
from placeweave.operators.point_search import (
    TargetBlock,
    fixed_search_bound,
    search_blocks,
)
from placeweave.operators.point_tree import distinct_ranges, expand_ranges
from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Batches of query points, each with the index ranges of the block's targets within the radius.
_RangeBatches = Iterator[tuple[pa.Table, np.ndarray]]


def sum_nearby(
    points: DataFrame, targets: DataFrame, radius_m: float, weight: str
) -> DataFrame:
    """Sum ``weight`` over nearby targets for each point that has any. Points must be distinct."""

    def sum_weights(
        block: TargetBlock, range_batches: _RangeBatches
    ) -> Iterator[pa.Table]:
        prefix_sums = np.append(0, np.cumsum(block.targets[weight].to_numpy()))
        for batch, (query_idx, start, stop) in range_batches:
            totals = np.zeros(len(batch), dtype=np.int64)
            np.add.at(totals, query_idx, prefix_sums[stop] - prefix_sums[start])
            yield batch.append_column(weight, [totals]).take(np.unique(query_idx))

    schema = StructType([*points.schema]).add(weight, "long")
    partial_sums = _search_within_radius(points, targets, radius_m, sum_weights, schema)
    return partial_sums.groupBy(*points.columns).agg(F.sum(weight).alias(weight))


def count_nearby(
    points: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[float],
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Return the points with a ``radius_m``, target ``kinds`` and a positive partial ``count``.

    A point's partial counts sum to the number of targets of those kinds within that radius.
    """
    chords = {float(radius_m): chord_m(radius_m) for radius_m in radii_m}
    columns = points.columns

    def count_in_block(block: TargetBlock, queries: pa.Table) -> pa.Table:
        ranks, results = block.ranks("_kind"), []
        kinds_by_rank = block.targets.select(kinds).take(
            np.unique(ranks, return_index=True)[1]
        )
        for batch, coords in block.visit(queries):
            for radius_m, chord in chords.items():
                query_idx, rank, count = _count_in_ranges(
                    ranks, *block.tree.within(coords, chord)
                )
                data = {name: batch[name].take(query_idx) for name in columns}
                data |= {name: kinds_by_rank[name].take(rank) for name in kinds}
                data |= {"radius_m": np.full(len(count), radius_m), "count": count}
                results.append(pa.table(data))
        return pa.concat_tables(results)

    schema = StructType([*points.schema, *targets.select(*kinds).schema])
    schema = schema.add("radius_m", "double").add("count", "long")
    labelled = targets.withColumn("_kind", to_json(struct(lit(0), *kinds)))
    search_bound = fixed_search_bound(max(chords))
    return search_blocks(
        points,
        labelled,
        search_bound,
        count_in_block,
        schema,
        region_scale=16 if kinds else 1,
    )


def least_nearby(
    points: DataFrame, targets: DataFrame, radius_m: float, label: str
) -> DataFrame:
    """Return each distinct point that has nearby targets, with their minimum non-null ``label``."""

    def find_min_labels(
        block: TargetBlock, range_batches: _RangeBatches
    ) -> Iterator[pa.Table]:
        ranks = block.ranks(label)
        for batch, (query_idx, start, stop) in range_batches:
            min_ranks = np.full(len(batch), len(ranks), dtype=ranks.dtype)
            np.minimum.at(min_ranks, query_idx, _min_per_range(ranks, start, stop))
            matched_idx = np.unique(query_idx)
            yield batch.take(matched_idx).append_column(
                label, block.ranked(label, min_ranks[matched_idx])
            )

    schema = StructType([*points.schema, targets.schema[label]])
    partial_mins = _search_within_radius(
        points, targets, radius_m, find_min_labels, schema
    )
    return partial_mins.groupBy(*points.columns).agg(F.min(label).alias(label))


def build_proximity_edges(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    node_col: str,
    *,
    on: str | None = None,
) -> DataFrame:
    """Build sparse edges with the same connectivity as all pairs within the radius sharing ``on``.

    A range of targets within the radius of a point is connected through that point. Each run of
    overlapping ranges is linked only to its first target, so a dense cluster produces only a few
    edges per node.
    """

    def emit_edges(
        block: TargetBlock, range_batches: _RangeBatches
    ) -> Iterator[pa.Table]:
        nodes = block.targets[node_col]
        target_idx = np.arange(block.tree.size)
        coverage_deltas = np.zeros_like(target_idx)
        for batch, (query_idx, start, stop) in range_batches:
            np.add.at(coverage_deltas, start, 1)
            np.add.at(coverage_deltas, stop - 1, -1)
            continues_run = np.append(False, np.cumsum(coverage_deltas[:-1]) > 0)
            run_start = np.maximum.accumulate(np.where(continues_run, 0, target_idx))
            query_idx, root_idx = np.divmod(
                np.unique(query_idx * len(run_start) + run_start[start]), len(run_start)
            )
            yield pa.table(
                {"one": batch[node_col].take(query_idx), "other": nodes.take(root_idx)}
            )
        yield pa.table({"one": nodes, "other": nodes.take(run_start)})

    schema = points.select(
        col(node_col).alias("one"), col(node_col).alias("other")
    ).schema
    return _search_within_radius(
        points, targets, radius_m, emit_edges, schema, on
    ).filter("one != other")


def _search_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    aggregate_fn: Callable[[TargetBlock, _RangeBatches], Iterator[pa.Table]],
    schema: StructType,
    on: str | None = None,
) -> DataFrame:
    chord = chord_m(radius_m)

    def search(block: TargetBlock, queries: pa.Table) -> pa.Table:
        range_batches = (
            (batch, block.tree.within(coords, chord))
            for batch, coords in block.visit(queries)
        )
        return pa.concat_tables(aggregate_fn(block, range_batches))

    return search_blocks(
        points, targets, fixed_search_bound(radius_m), search, schema, on
    )


def _count_in_ranges(
    ranks: np.ndarray, query_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, rank, count) arrays over the ranges, scanning each distinct range once."""
    start, stop, range_inverse = distinct_ranges(start, stop)
    range_idx, target_idx = expand_ranges(start, stop)
    bins, counts = np.unique(range_idx << 32 | ranks[target_idx], return_counts=True)
    bin_offsets = np.searchsorted(bins >> 32, np.arange(len(start) + 1))
    input_idx, bin_idx = expand_ranges(
        bin_offsets[range_inverse], bin_offsets[range_inverse + 1]
    )
    packed_keys, key_inverse = np.unique(
        query_idx[input_idx] << 32 | bins[bin_idx] & 0xFFFFFFFF, return_inverse=True
    )
    return *np.divmod(packed_keys, 1 << 32), np.bincount(
        key_inverse, counts[bin_idx]
    ).astype(np.int64)


def _min_per_range(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each range, scanning each distinct range once."""
    start, stop, range_inverse = distinct_ranges(start, stop)
    bounds = np.column_stack([start, stop]).ravel()
    return np.minimum.reduceat(np.append(values, 0), bounds)[::2][range_inverse]
