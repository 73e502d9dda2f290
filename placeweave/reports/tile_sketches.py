"""Approximate distinct id counts per tile, using HyperLogLog sketches that merge across tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from placeweave.functions.geo import is_in_world_bounds, tile_of_point
from placeweave.functions.text import normalize_id

# A sketch has 2 ** 14 buckets: at most 16 kB, with a standard error of 0.8%.
SKETCH_BITS = 14

_ID_COLUMNS = ["gers_ids", "osm_ids"]


def sketch_tiles(places: DataFrame, pois: DataFrame) -> DataFrame:
    """Compute the exact row count and an HLL sketch of each input's ids for every tile."""
    # HLL sketches ignore empty strings, so add a prefix to make blank ids count.
    gers_id = concat(lit("#"), normalize_id("gers_id"))
    points = places.select("lat", "lon", gers_id.alias("gers_ids")).unionByName(
        pois.select("lat", "lon", col("osm_id").alias("osm_ids")),
        allowMissingColumns=True,
    )
    tile = concat_ws("_", *tile_of_point().values())
    sketches = (
        hll_sketch_agg(column, SKETCH_BITS).alias(column) for column in _ID_COLUMNS
    )
    return (
        points.filter(is_in_world_bounds())
        .groupBy(tile.alias("tile"))
        .agg(count("*").alias("row_count"), *sketches)
    )


def estimate_tiles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts from the sketches, per tile and overall (as tile ``all``)."""
    overall = sketches.agg(
        lit("all").alias("tile"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(column).alias(column) for column in _ID_COLUMNS),
    )
    estimates = (
        hll_sketch_estimate(column).alias(f"approx_{column}") for column in _ID_COLUMNS
    )
    return sketches.unionByName(overall).select("tile", "row_count", *estimates)
