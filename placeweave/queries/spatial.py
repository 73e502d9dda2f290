"""Spatial queries over tiles, grids, areas and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeweave.functions.geo import TILE_COLUMNS
from placeweave.queries.data import (
    RELEASE,
    read_current_places,
    read_places_and_pois,
    table,
)
from placeweave.sources.releases import get_division_areas
from placeweave.sources.scratch import scratch_folder
from placeweave.spatial import areas, clusters, grids, ordered_store, tiles


def tile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty one-degree tiles with their bounding boxes and row counts."""
    return tiles.build_tile_manifest(*read_places_and_pois(spark, data_dir))


def poi_tile_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition POIs by tile, replicating those near a border into the adjacent tiles."""
    pois = table(spark, data_dir, "pois")
    partitioned = tiles.store_pois_by_tile(pois, scratch_folder(spark, "poi-tiles"))
    return partitioned.select("row_no", *TILE_COLUMNS, "osm_id", "is_home")


def adaptive_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quadtree tiles with at most 250 rows each."""
    return grids.build_quadtree_tiles(*read_places_and_pois(spark, data_dir))


def geohash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count places and POIs per geohash cell at five precision levels."""
    return grids.geohash_counts(*read_places_and_pois(spark, data_dir))


def hex_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index places and POIs by H3 cell at resolutions 8 (with neighbouring cells) and 3."""
    return grids.index_by_hexagon(*read_places_and_pois(spark, data_dir))


def density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the local maxima of POI density."""
    return grids.density_peaks(table(spark, data_dir, "pois"))


def spatially_ordered_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the place file sorted by geohash and return the stored rows."""
    places = table(spark, data_dir, "places")
    stored = ordered_store.write_ordered(places, scratch_folder(spark, "ordered"))
    return stored.select("gers_id", "lat", "lon", "name", "geohash")


def region_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each configured region and count the places and POIs it would ingest."""
    regions = table(spark, data_dir, "extract_regions")
    return areas.count_by_region(regions, *read_places_and_pois(spark, data_dir))


def division_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place in the current release to the smallest division area containing it."""
    divisions = get_division_areas(table(spark, data_dir, "release_features"), RELEASE)
    return areas.assign_divisions(read_current_places(spark, data_dir), divisions)


def city_fill_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing cities in the current release by propagating them through nearby places."""
    return areas.fill_cities(read_current_places(spark, data_dir))


def poi_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster POIs by density (e.g. malls, shopping streets) as core, border or noise points."""
    return clusters.density_clusters(table(spark, data_dir, "pois"))
