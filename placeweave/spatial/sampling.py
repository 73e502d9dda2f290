"""Deterministic development samples, independent of input order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, sha2, unhex

from placeweave.functions.box import WORLD, BoundingBox
from placeweave.functions.geo import (
    TILE_COLUMNS,
    midpoint,
    is_in_world_bounds,
    tile_of_point,
)
from placeweave.operators.ranking import with_row_number, smallest_n_per_group


def limit_per_theme(
    features: DataFrame, limit: int = 10_000, bbox: BoundingBox = WORLD
) -> DataFrame:
    """Return up to ``limit`` features per theme inside ``bbox``, taking the smallest ids."""
    points = features.filter(bbox.contains_midpoint()).withColumns(midpoint())
    candidates = points.select(col("id").alias("gers_id"), "theme", "lat", "lon")
    return smallest_n_per_group(candidates, ["theme"], ["gers_id"], limit)


def sample_each_tile(places: DataFrame, one_in_n: int = 10) -> DataFrame:
    """Sample one in ``one_in_n`` released places per tile, at least one, by the hash of the id.

    ``sample_weight`` is the number of places that each sampled place represents.
    """
    tiled = (
        places.filter(is_in_world_bounds())
        .withColumns(tile_of_point())
        .select("id", *TILE_COLUMNS)
    )
    ranked = with_row_number(
        tiled.withColumn("digest", unhex(sha2("id", 256))), TILE_COLUMNS, ["digest"]
    )
    sample_size = ceil(col("group_size") / one_in_n)
    return ranked.filter(col("rank_no") <= sample_size).select(
        "id", *TILE_COLUMNS, (col("group_size") / sample_size).alias("sample_weight")
    )
