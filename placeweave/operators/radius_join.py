"""Exact distance join: an equi-join on grid cubes, refined by the haversine formula."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    degrees,
    expr,
    greatest,
    least,
    lit,
    sqrt,
)

from placeweave.functions.geo import EARTH_RADIUS_M, haversine_m
from placeweave.operators.cubes import (
    AXES,
    to_cartesian,
    chord_m,
    cube_id,
    replicate_to_nearby_cubes,
    with_cartesian_coords,
)
from placeweave.operators.skew import SLICES, HotKeys, balanced_join, semi_join

# Larger cubes replicate fewer rows to their neighbours but produce more candidate pairs. Up to the
# size of a few street blocks, cubes hold so few rows that replication dominates the cost.
SIDE_IN_RADII = 3
SPARSE_SIDE_M = 400.0
# Padding on the grid's search bound, so that only the haversine distance decides borderline pairs.
MARGIN_M = 0.5


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    *,
    on: Sequence[str] = (),
    collapse: Callable[[DataFrame], DataFrame] | None = None,
    keep_blocks: bool = False,
) -> DataFrame:
    """Join rows at most ``radius_m`` apart with equal ``on`` columns, returning each pair once.

    Both sides must have ``lat`` and ``lon``; rows without coordinates never match. The result has
    the columns of both sides, with the right coordinates as ``near_lat`` and ``near_lon``, plus
    ``distance_m``. Right rows are replicated about twice, so put the wider side on the left.
    ``collapse`` merges duplicates in hot cubes, as in :func:`balanced_join`. With
    ``keep_blocks``, the result also has the columns returned by :func:`get_block_columns`.
    """
    bound_m, side_m = get_grid_params(radius_m)
    left = with_cartesian_coords(left).withColumn("_cube", cube_id(side_m))
    near_axes = [f"_near{axis}" for axis in AXES]
    right = replicate_to_nearby_cubes(
        with_cartesian_coords(right), side_m, bound_m
    ).withColumnsRenamed(
        {"lat": "near_lat", "lon": "near_lon", **dict(zip(AXES, near_axes))}
    )
    coord_exprs = dict(
        zip(
            AXES + near_axes,
            to_cartesian("lat", "lon") + to_cartesian("near_lat", "near_lon"),
        )
    )
    candidates = balanced_join(
        left,
        right,
        ["_cube", *on],
        collapse=collapse,
        derived=coord_exprs,
        keep_blocks=keep_blocks,
    )
    squared_diffs = (f"({a} - {b}) * ({a} - {b})" for a, b in zip(AXES, near_axes))
    chord = sqrt(expr(" + ".join(squared_diffs)))
    distance = haversine_m("lat", "lon", "near_lat", "near_lon")
    within_inner_radius = chord <= chord_m(radius_m) - MARGIN_M
    pairs = (
        candidates.filter(
            (chord <= bound_m) & (within_inner_radius | (distance <= radius_m))
        )
        .withColumn("distance_m", distance)
        .drop(*coord_exprs)
    )
    return pairs if keep_blocks else pairs.drop("_cube")


def get_block_columns(pairs: DataFrame) -> list[str]:
    """Return a join result's partitioning columns. A groupBy including them needs no shuffle."""
    return [name for name in ("_cube", *SLICES) if name in pairs.columns]


def in_vicinity(
    rows: DataFrame,
    points: DataFrame,
    radius_m: float,
    *,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return all rows within ``radius_m`` of any point, possibly with false positives.

    Use this to prefilter a large table before joining it to a small batch. If the batch is under
    Spark's broadcast threshold, the table is filtered during the scan and never shuffled.
    Calls with the same table and radius can share a ``hot_keys`` cache, as in :func:`lookup_join`.
    """
    bound_m, side_m = get_grid_params(radius_m)
    nearby_cubes = replicate_to_nearby_cubes(
        with_cartesian_coords(points), side_m, bound_m
    )
    rows_with_cube = with_cartesian_coords(rows).withColumn("_cube", cube_id(side_m))
    return semi_join(rows_with_cube, nearby_cubes, ["_cube"], hot_keys=hot_keys).select(
        *rows.columns
    )


def filter_to_extent(rows: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Filter rows to the bounding box of any number of points, padded by ``radius_m``.

    This excludes distant rows from a regional join. The box's latitude range is also applied as a
    separate predicate, so that the scan can use it to skip files.
    """
    bound_m, _ = get_grid_params(radius_m)
    axis_ranges = (
        array(F.min(axis) - bound_m, F.max(axis) + bound_m).alias(axis) for axis in AXES
    )
    extent = with_cartesian_coords(points).select(*axis_ranges).first()
    sines = (lit(z).cast("double") / EARTH_RADIUS_M for z in extent["_z"])
    lat_range = (
        degrees(asin(greatest(least(sine, lit(1)), lit(-1)))) for sine in sines
    )
    # Latitudes outside [-90, 90] wrap over the pole and may still fall within the range.
    filtered = with_cartesian_coords(
        rows.filter(col("lat").between(*lat_range) | ~col("lat").between(-90, 90))
    )
    for axis in AXES:
        filtered = filtered.filter(col(axis).between(*extent[axis]))
    return filtered.drop(*AXES)


def get_grid_params(radius_m: float) -> tuple[float, float]:
    """Return the Euclidean search bound and the cube side length for ``radius_m``."""
    bound_m = chord_m(radius_m) + MARGIN_M
    return bound_m, max(SIDE_IN_RADII * bound_m, SPARSE_SIDE_M)
