"""An Earth-centred 3D grid of cubes, used to bucket points for distance joins.

Chord distance never exceeds great-circle distance, so points within a radius of each other lie in
cubes within that radius of each other. Unlike a latitude/longitude grid, this one has no
discontinuity at the antimeridian or the poles, and it handles out-of-range coordinates exactly as
the haversine formula does.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from placeweave.functions.geo import EARTH_RADIUS_M, has_position

AXES = ["_x", "_y", "_z"]

# A cube id packs three grid indices into 21 bits each, enough for cubes as small as 8 m.
_AXIS_WEIGHTS = {"_x": 2**42, "_y": 2**21, "_z": 1}


def with_cartesian_coords(points: DataFrame) -> DataFrame:
    """Drop rows without a position and add Earth-centred Cartesian coordinates in metres."""
    coords = (
        value.alias(axis) for axis, value in zip(AXES, to_cartesian("lat", "lon"))
    )
    return points.filter(has_position()).select("*", *coords)


def to_cartesian(lat_col: str, lon_col: str) -> list[Column]:
    """Convert latitude and longitude columns to Cartesian coordinates, in ``AXES`` order."""
    return [
        expr(f"cos(radians({lat_col})) * cos(radians({lon_col})) * {EARTH_RADIUS_M}d"),
        expr(f"cos(radians({lat_col})) * sin(radians({lon_col})) * {EARTH_RADIUS_M}d"),
        expr(f"sin(radians({lat_col})) * {EARTH_RADIUS_M}d"),
    ]


def cube_id(side_m: float) -> Column:
    """Return the id of the cube that contains the row's point."""
    return expr(" + ".join(_grid_position(axis, side_m) for axis in AXES))


def replicate_to_nearby_cubes(
    points: DataFrame, side_m: float, radius_m: float
) -> DataFrame:
    """Replicate each point to the one to eight cubes within ``radius_m``, adding ``_cube``.

    ``radius_m`` must be at most half of ``side_m``.
    """
    bounds = {}
    for axis in AXES:
        # Neighbours also lie on the surface, so they barely vary along a near-vertical axis.
        tangent_scale = f"sqrt(abs(1 - {axis} * {axis} * {EARTH_RADIUS_M**-2}d))"
        max_offset = (
            f"least({tangent_scale} + {radius_m / EARTH_RADIUS_M}d, 1) * {radius_m}d"
        )
        bounds[f"{axis}_low"] = _grid_position(axis, side_m, f"- {max_offset}")
        bounds[f"{axis}_high"] = _grid_position(axis, side_m, f"+ {max_offset}")
    corners = product(*((f"{axis}_low", f"{axis}_high") for axis in AXES))
    cube_ids = f"array_distinct(array({', '.join(map(' + '.join, corners))}))"
    # Project the bounds first so they are computed once, not once per corner in the generator.
    # Use explode_outer because explode would recompute them in an inferred empty-array filter.
    with_bounds = points.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in bounds.items())
    )
    return with_bounds.selectExpr("*", f"explode_outer({cube_ids}) AS _cube").drop(
        *bounds
    )


def chord_m(distance_m: float) -> float:
    """Convert a great-circle distance to its chord length."""
    if not 0 <= distance_m < math.inf:
        raise ValueError(
            f"the radius must be a finite, non-negative distance, not {distance_m}"
        )
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def extent_m() -> Column:
    """Return an aggregate upper bound on the great-circle distance between a group's points."""
    dx, dy, dz = (f"max({axis}) - min({axis})" for axis in AXES)
    diameter = f"{2 * EARTH_RADIUS_M}d"
    return expr(
        f"asin(least(hypot(hypot({dx}, {dy}), {dz}) / {diameter}, 1)) * {diameter}"
    )


def _grid_position(axis: str, side_m: float, offset: str = "") -> str:
    return f"floor(({axis} {offset}) / {side_m}d) * {_AXIS_WEIGHTS[axis]}"
