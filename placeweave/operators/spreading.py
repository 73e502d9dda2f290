"""Label propagation from the nearest source over a proximity graph of points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, when

from placeweave.functions.geo import POINT_COLUMNS
from placeweave.operators.cubes import AXES, chord_m
from placeweave.operators.point_search import (
    TargetBlock,
    fixed_search_bound,
    search_blocks,
)
from placeweave.operators.point_tree import distinct_ranges, expand_ranges
from placeweave.session import register_pickle_by_value
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

register_pickle_by_value(__name__)

_COLUMNS = [*POINT_COLUMNS, "hops", "label"]
_UNREACHED = np.iinfo(np.int32).max


def propagate_labels(points: DataFrame, radius_m: float) -> DataFrame:
    """Assign each point its minimum ``hops`` to a source and the smallest ``label`` at that count.

    Points must be distinct and are connected if they are at most ``radius_m`` apart. Sources
    already have ``hops`` and ``label`` set; both stay null where no source is reachable. Each task
    propagates to convergence within its region, so one iteration is needed per region crossed, not
    per hop. Only the points updated in the previous iteration form the next frontier.
    """
    chord = chord_m(radius_m)

    def propagate_block(block: TargetBlock, incoming: pa.Table) -> pa.Table:
        tables = (
            rows.select([*_COLUMNS, *AXES, "_group"])
            for rows in (block.targets, incoming)
        )
        return _propagate_within_block(TargetBlock(pa.concat_tables(tables)), chord)

    points = checkpoint(points.select(*_COLUMNS))
    frontier = points.filter("label IS NOT NULL")
    while True:
        frontier, update_count = checkpoint_and_count(
            search_blocks(
                frontier,
                points,
                fixed_search_bound(radius_m),
                propagate_block,
                points.schema,
            )
        )
        if not update_count:
            return points
        best = F.min(when(isnotnull("label"), struct("hops", "label"))).alias("best")
        points = checkpoint(
            points.union(frontier)
            .groupBy(*POINT_COLUMNS)
            .agg(best)
            .select(*POINT_COLUMNS, "best.*")
        )


def _propagate_within_block(block: TargetBlock, chord: float) -> pa.Table:
    """Propagate within a block and return the points updated to fewer hops or a smaller label."""
    points = block.targets
    label_ranks = block.ranks("label")
    hop_cost = block.tree.size
    # Encode both as a single integer cost that sorts by hops and then by label.
    initial_costs = (
        points["hops"].fill_null(_UNREACHED).to_numpy().astype(np.int64) * hop_cost
        + label_ranks
    )
    costs = initial_costs.copy()
    frontier = np.flatnonzero(initial_costs < _UNREACHED * hop_cost)
    while len(frontier):
        previous_costs = costs.copy()
        frontier_points = points.take(frontier).append_column(
            "offer", [previous_costs[frontier] + hop_cost]
        )
        for batch, queries in block.visit(frontier_points):
            query_idx, start, stop = block.tree.within(queries, chord)
            _apply_range_minimums(
                costs, start, stop, batch["offer"].to_numpy()[query_idx]
            )
        frontier = np.flatnonzero(costs < previous_costs)

    updated_idx = np.flatnonzero(costs < initial_costs)
    hops, updated_ranks = np.divmod(costs[updated_idx], hop_cost)
    updates = (
        points.select(POINT_COLUMNS)
        .take(updated_idx)
        .append_column("hops", [hops.astype(np.int32)])
    )
    return updates.append_column("label", block.ranked("label", updated_ranks))


def _apply_range_minimums(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, limits: np.ndarray
) -> None:
    """Cap the values in each range at its limit in place, processing duplicate ranges only once."""
    start, stop, inverse = distinct_ranges(start, stop)
    min_limits = np.full(len(start), np.iinfo(np.int64).max)
    np.minimum.at(min_limits, inverse, limits)
    range_idx, positions = expand_ranges(start, stop)
    np.minimum.at(values, positions, min_limits[range_idx])
