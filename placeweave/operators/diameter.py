"""Maximum pairwise distance within each group of points, without an all-pairs comparison."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    size,
    struct,
    xxhash64,
)

from placeweave.functions.geo import POINT_COLUMNS, has_position, haversine_m
from placeweave.operators.cubes import AXES, extent_m, with_cartesian_coords
from placeweave.operators.ranking import top_n_per_group
from placeweave.operators.skew import lookup_join, semi_join
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

# Groups with at most this many positions are collected into one row and compared pairwise.
MAX_BRUTE_FORCE_POSITIONS = 32
SPLITS_PER_AXIS = 4
TOLERANCE_M = 1e-7


def compute_diameters(points: DataFrame, key: str) -> DataFrame:
    """Return the maximum pairwise distance, ``diameter_m``, for each ``key`` with a position."""
    points = points.filter(has_position()).select(key, *POINT_COLUMNS).distinct()
    collected = checkpoint(
        top_n_per_group(points, [key], POINT_COLUMNS, MAX_BRUTE_FORCE_POSITIONS + 1)
        .groupBy(key)
        .agg(collect_list(struct(*POINT_COLUMNS)).alias("points"))
    )
    is_small = size("points") <= MAX_BRUTE_FORCE_POSITIONS
    small_diameters = (
        collected.filter(is_small)
        .withColumn("_a", explode("points"))
        .withColumn("_b", explode("points"))
        .groupBy(key)
        .agg(
            F.max(haversine_m("_a.lat", "_a.lon", "_b.lat", "_b.lon")).alias(
                "diameter_m"
            )
        )
    )
    large_keys = collected.filter(~is_small).select(key)
    if large_keys.isEmpty():
        return small_diameters
    return small_diameters.union(
        _large_group_diameters(checkpoint(semi_join(points, large_keys, [key])), key)
    )


def _large_group_diameters(points: DataFrame, key: str) -> DataFrame:
    """Compute diameters by branch and bound over successively smaller cubes.

    One representative point per cube gives a lower bound on the diameter, and adding the cubes'
    extents gives an upper bound for each cube pair. Only pairs that could exceed the group's best
    distance are subdivided, so the number of comparisons does not scale with the group's size.
    """
    points = with_cartesian_coords(points)
    extents = checkpoint(points.groupBy(key).agg(extent_m().alias("group_m")))
    diameters = extents.select(key, lit(0.0).alias("diameter_m"))
    nonzero_extents = extents.filter(col("group_m") > TOLERANCE_M)
    points = lookup_join(points, nonzero_extents, [key], "inner")
    candidates = nonzero_extents.select(
        key, _cube_at_level(0).alias("a_parent"), _cube_at_level(0).alias("b_parent")
    )

    for level in count(1):
        pairs = checkpoint(
            _split_cube_pairs(candidates, _summarize_cubes(points, key, level), key)
        )
        lower_bounds = diameters.union(pairs.select(key, "reached_m"))
        diameters = checkpoint(
            lower_bounds.groupBy(key).agg(F.max("diameter_m").alias("diameter_m"))
        )
        candidates, candidate_count = checkpoint_and_count(
            pairs.join(diameters, key)
            .filter(col("possible_m") > col("diameter_m") + TOLERANCE_M)
            .select(
                key, col("a_cube").alias("a_parent"), col("b_cube").alias("b_parent")
            )
        )
        if not candidate_count:
            break
    return diameters


def _cube_at_level(level: int) -> Column:
    """Return a point's cube id on a grid scaled to its group's extent. Level 0 is the whole group."""
    if level == 0:
        return xxhash64("group_m")
    side_m = col("group_m") / float(SPLITS_PER_AXIS**level)
    return xxhash64(
        _cube_at_level(level - 1), *(floor(col(axis) / side_m) for axis in AXES)
    )


def _summarize_cubes(points: DataFrame, key: str, level: int) -> DataFrame:
    by_cube = points.groupBy(
        key,
        _cube_at_level(level - 1).alias("parent"),
        _cube_at_level(level).alias("cube"),
    )
    summaries = by_cube.agg(
        extent_m().alias("extent_m"), F.min(struct("lat", "lon")).alias("at")
    )
    return checkpoint(summaries.select(key, "parent", "cube", "extent_m", "at.*"))


def _split_cube_pairs(candidates: DataFrame, cubes: DataFrame, key: str) -> DataFrame:
    """Expand each cube pair into pairs of child cubes, with their distance bounds."""
    for side in "ab":
        children = cubes.toDF(key, *(f"{side}_{name}" for name in cubes.columns[1:]))
        candidates = candidates.join(children, [key, f"{side}_parent"])
    lower_bound = haversine_m("a_lat", "a_lon", "b_lat", "b_lon")
    return candidates.filter("a_parent != b_parent OR a_cube <= b_cube").select(
        key,
        "a_cube",
        "b_cube",
        lower_bound.alias("reached_m"),
        (lower_bound + col("a_extent_m") + col("b_extent_m")).alias("possible_m"),
    )
