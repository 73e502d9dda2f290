"""Spatial searches whose result is much smaller than the candidate pairs a join would produce.

Spark partitions the targets into compact regions of similar load, regardless of spatial skew, and
replicates each point to the regions within its search bound. Each task then searches one
bounded-size block with a k-d tree, which accepts or prunes dense clusters as a whole.

Region boundaries are computed from a sample of at most ``MAX_SAMPLE`` targets, which is the only
data sent to every task. The sample affects only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from placeweave.operators.cubes import AXES, chord_m, with_cartesian_coords
from placeweave.operators.point_tree import PointTree
from placeweave.operators.skew import balanced_cogroup
from placeweave.session import register_pickle_by_value, ensure_min_parallelism
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

register_pickle_by_value(__name__)

TARGETS_PER_REGION = 2_048
# A region is split into blocks if it receives this many times its expected row count.
REGIONS_PER_BLOCK = 4
MAX_BLOCK_ROWS = 1_000_000
MAX_SAMPLE = 2**20
# Each region covers 2 ** SAMPLE_BITS sampled targets.
SAMPLE_BITS = 6
POINTS_AT_ONCE = 2_048

# Groups are spaced this far apart on a fourth axis, which exceeds any distance on Earth.
_GROUP_SPACING_M = 1e9
_ANY_DISTANCE_M = 1e8


class TargetBlock:
    """A block of ``targets``, indexed by a k-d ``tree`` and stored in tree order."""

    def __init__(self, targets: pa.Table) -> None:
        self._groups = pc.unique(targets["_group"])
        self.tree = PointTree(self._place(targets))
        self.targets = targets.take(self.tree.order)
        self._rankings: dict[str, tuple[pa.Array, np.ndarray]] = {}

    def ranks(self, column: str) -> np.ndarray:
        """Return the zero-based dense rank of each target by ``column``."""
        return self._ranking(column)[1]

    def ranked(self, column: str, ranks: np.ndarray) -> pa.Array:
        """Map dense ranks from :meth:`ranks` back to the values of ``column``."""
        return self._ranking(column)[0].take(ranks)

    def visit(self, points: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
        """Yield the points in batches, each with its query coordinates for the tree."""
        for start in range(0, len(points), POINTS_AT_ONCE):
            batch = points.slice(start, POINTS_AT_ONCE)
            yield batch, self._place(batch)

    def _ranking(self, column: str) -> tuple[pa.Array, np.ndarray]:
        if column not in self._rankings:
            values = pc.unique(self.targets[column]).sort()
            self._rankings[column] = (
                values,
                pc.index_in(self.targets[column], values).to_numpy(),
            )
        return self._rankings[column]

    def _place(self, rows: pa.Table) -> np.ndarray:
        group_idx = pc.index_in(rows["_group"], self._groups).fill_null(-1).to_numpy()
        return np.array(
            [*(rows[axis].to_numpy() for axis in AXES), group_idx * _GROUP_SPACING_M]
        )


SearchBound = Callable[[TargetBlock, np.ndarray, np.ndarray], np.ndarray]


def fixed_search_bound(radius_m: float) -> SearchBound:
    """Return a fixed-radius bound, slightly padded so that the search decides borderline cases."""
    bound_m = chord_m(radius_m) + 0.001
    return lambda _sample, _queries, limits: np.minimum(limits, bound_m)


def search_blocks(
    points: DataFrame,
    targets: DataFrame,
    bound_fn: SearchBound,
    search_fn: Callable[[TargetBlock, pa.Table], pa.Table],
    schema: StructType,
    on: str | None = None,
    region_scale: int = 1,
) -> DataFrame:
    """Apply ``search_fn`` to each block of targets and the points within range of it.

    ``bound_fn`` takes a block of sampled targets, queries and a distance limit per query. It
    tightens each limit to a Euclidean distance that contains the query's results; ``search_fn``
    receives these in column ``_reach``. Points match only targets with the same value in the
    non-null column ``on``. A search with a large output per region can set ``region_scale`` to
    multiply the region size.
    """
    group_key = lit(0) if on is None else col(on)
    points = with_cartesian_coords(points).withColumns(
        {"_group": group_key, "_reach": lit(_ANY_DISTANCE_M)}
    )
    targets, target_count = checkpoint_and_count(
        with_cartesian_coords(targets).withColumn("_group", group_key)
    )
    region_rows = max(
        TARGETS_PER_REGION * region_scale, (target_count << SAMPLE_BITS) // MAX_SAMPLE
    )
    block_rows = min(REGIONS_PER_BLOCK * region_rows, MAX_BLOCK_ROWS)
    samples = (
        _sample_large_groups(targets, region_rows) if target_count > block_rows else {}
    )

    # Small groups are not split into regions; they are hashed into shared blocks.
    shared_block_id = pmod(
        xxhash64("_group"), lit(math.ceil((target_count + 1) / region_rows))
    )
    block_id = when(isnull("_region"), shared_block_id).otherwise(
        xxhash64("_group", "_region")
    )
    targets = _replicate_to_regions(targets, samples, None).withColumn(
        "_block", block_id
    )
    points = checkpoint(
        _replicate_to_regions(points, samples, bound_fn).withColumn("_block", block_id)
    )

    def search_block(block_points: pa.Table, block_targets: pa.Table) -> pa.Table:
        if not len(block_points) or not len(block_targets):
            return pa.table({})
        return search_fn(TargetBlock(block_targets), block_points).select(schema.names)

    blocks = balanced_cogroup(points, targets, "_block", block_rows)
    return blocks.applyInArrow(search_block, schema)


def _sample_large_groups(
    targets: DataFrame, region_rows: int
) -> dict[object, TargetBlock]:
    """Sample the targets of each group that spans more than one region."""
    sample = targets.sample(min(2**SAMPLE_BITS / region_rows, 1.0), seed=0)
    sample = sample.limit(MAX_SAMPLE).toArrow().sort_by("_group")
    blocks, start = {}, 0
    for group in pc.value_counts(sample["_group"]).to_pylist():
        if group["counts"] > 2**SAMPLE_BITS:
            blocks[group["values"]] = TargetBlock(sample.slice(start, group["counts"]))
        start += group["counts"]
    return blocks


def _replicate_to_regions(
    rows: DataFrame, samples: dict[object, TargetBlock], bound_fn: SearchBound | None
) -> DataFrame:
    """Replicate each row to every ``_region`` in range, or only its own if ``bound_fn`` is None."""
    rows = rows.withColumn("_region", lit(None).cast("bigint"))

    def replicate_group(
        group_rows: pa.Table, sample: TargetBlock
    ) -> Iterator[pa.RecordBatch]:
        for batch, queries in sample.visit(group_rows):
            bounds = np.zeros(len(batch))
            if bound_fn is not None:
                bounds = bound_fn(sample, queries, batch["_reach"].to_numpy())
                batch = _replace_column(batch, "_reach", bounds)
            query_idx, region_ids = sample.tree.regions(queries, bounds, SAMPLE_BITS)
            yield from _replace_column(
                batch.take(query_idx), "_region", region_ids
            ).to_batches()

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in samples.keys() & pc.unique(batch["_group"]).to_pylist():
                in_group = pc.equal(batch["_group"], group)
                yield from replicate_group(
                    pa.table(batch.filter(in_group)), samples[group]
                )
                batch = batch.filter(pc.invert(in_group))
            yield batch

    return (
        ensure_min_parallelism(rows).mapInArrow(assign_regions, rows.schema)
        if samples
        else rows
    )


def _replace_column(table: pa.Table, column: str, values: np.ndarray) -> pa.Table:
    return table.set_column(
        table.column_names.index(column), table.field(column), [values]
    )
