"""One-degree tiles, the partitioning unit for storing, resuming and rebuilding a continent's data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    row_number,
    sequence,
    when,
    xxhash64,
)

from placeweave.functions.geo import TILE_COLUMNS, is_in_world_bounds, tile_of_point
from placeweave.session import choose_partition_count
from placeweave.sources import files
from placeweave.sources.layers import write_tiles

# Buffer around each tile that its POI files include, slightly wider than the match radius.
BORDER_DEGREES = 0.0005
# Beyond this latitude the buffer spans all longitudes.
POLAR_LATITUDE = 89.99


def union_sources(places: DataFrame, pois: DataFrame) -> DataFrame:
    """Union the coordinates of places and POIs, flagging the source with ``is_place``."""
    place_points = places.select("lat", "lon", lit(True).alias("is_place"))
    return place_points.union(pois.select("lat", "lon", lit(False)))


def union_located_sources(places: DataFrame, pois: DataFrame) -> DataFrame:
    """Return the rows of :func:`union_sources` that are within world bounds."""
    return union_sources(places, pois).filter(is_in_world_bounds())


def count_by_source() -> list[Column]:
    """Return ``place_rows`` and ``poi_rows`` count aggregates over :func:`union_sources`."""
    is_place = col("is_place")
    return [
        count_if(is_place).alias("place_rows"),
        count_if(~is_place).alias("poi_rows"),
    ]


def sum_by_source() -> list[Column]:
    """Return aggregates that roll up the results of :func:`count_by_source`."""
    return [F.sum(name).alias(name) for name in ("place_rows", "poi_rows")]


def build_tile_manifest(places: DataFrame, pois: DataFrame) -> DataFrame:
    """Return each non-empty tile with its sequence number, row counts and data bounding box."""
    tiles = (
        union_located_sources(places, pois)
        .withColumns(tile_of_point())
        .groupBy(*TILE_COLUMNS)
        .agg(
            *count_by_source(),
            F.min("lat").alias("south"),
            F.min("lon").alias("west"),
            F.max("lat").alias("north"),
            F.max("lon").alias("east"),
        )
    )
    # An unpartitioned window is safe: there are only about 65,000 tiles, regardless of data size.
    tile_no = row_number().over(Window.orderBy(*TILE_COLUMNS))
    return tiles.select(
        *TILE_COLUMNS, tile_no.alias("tile_no"), *tiles.columns[len(TILE_COLUMNS) :]
    )


def with_border_tiles(
    pois: DataFrame, border_degrees: float = BORDER_DEGREES
) -> DataFrame:
    """Replicate each POI to every tile within the buffer, flagging its own tile with ``is_home``."""
    lat, lon = col("lat"), col("lon")
    lon_buffer = border_degrees / cos(radians(lat))
    is_polar = (F.abs(lat) > POLAR_LATITUDE) | (lon_buffer >= 179)

    def to_tile_lat(degrees: Column) -> Column:
        return greatest(least(floor(degrees), lit(89)), lit(-90)).cast("int")

    def wrap_longitude(whole_degrees: Column) -> Column:
        return (pmod(whole_degrees + 180, lit(360)) - 180).cast("int")

    west = when(is_polar, -180).otherwise(floor(lon - lon_buffer))
    east = when(is_polar, 179).otherwise(floor(lon + lon_buffer))
    tile_lats = sequence(
        to_tile_lat(lat - border_degrees), to_tile_lat(lat + border_degrees)
    )
    is_home = (col("tile_lat") == to_tile_lat(lat)) & (
        col("tile_lon") == wrap_longitude(floor(lon))
    )
    return (
        pois.filter(is_in_world_bounds())
        .withColumn("tile_lat", explode(tile_lats))
        .withColumn("tile_lon", explode(sequence(west, east)))
        .withColumn("tile_lon", wrap_longitude(col("tile_lon")))
        .withColumn("is_home", is_home)
    )


def store_pois_by_tile(pois: DataFrame, output: str) -> DataFrame:
    """Write POIs partitioned by tile, with a buffer so that a tile's files contain all its matches."""
    tiled = with_border_tiles(pois)
    # Range partitioning balances rows across tasks: a dense tile is written by many, while a sparse
    # one stays a single file. Ordering tiles by hash also spreads the small files across tasks.
    balanced = tiled.repartitionByRange(
        choose_partition_count(pois), xxhash64(*TILE_COLUMNS), "row_no"
    )
    write_tiles(balanced, output)
    return pois.sparkSession.read.schema(tiled.schema).parquet(str(output))


def read_tile(
    spark: SparkSession, store_path: str, lat: float, lon: float
) -> DataFrame:
    """Read the tile partition that contains a point, without listing or scanning any others."""
    folder = files.join(
        store_path, f"tile_lat={math.floor(lat)}", f"tile_lon={math.floor(lon)}"
    )
    return spark.read.option("basePath", str(store_path)).parquet(folder)
