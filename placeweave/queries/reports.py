"""Reporting queries for input data, matches and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeweave.queries.data import table_path, read_places_and_pois, table
from placeweave.reports import (
    coverage,
    datasets,
    inputs,
    match_quality,
    tags,
    tile_sketches,
)
from placeweave.sources.layers import write_parquet
from placeweave.sources.scratch import scratch_folder


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct ids in the place and POI tables."""
    return inputs.input_profile(*read_places_and_pois(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three main tables, reporting each column's type, row count and null count."""
    names = ("places", "pois", "release_features")
    return datasets.profile_datasets(
        spark, {name: table_path(data_dir, name) for name in names}
    )


def duplicate_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate place ids and the maximum distance between each id's rows."""
    return inputs.duplicate_place_ids(table(spark, data_dir, "places"))


def poi_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate POI ids as copies, conflicts or collisions across element types."""
    return inputs.poi_id_conflicts(table(spark, data_dir, "pois"))


def approx_tile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct id counts per tile and overall from persisted sketches."""
    sketches = tile_sketches.sketch_tiles(*read_places_and_pois(spark, data_dir))
    return tile_sketches.estimate_tiles(
        write_parquet(sketches, scratch_folder(spark, "sketches"))
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match coverage: matched place rows, matches per row and matched POIs."""
    return coverage.coverage(*read_places_and_pois(spark, data_dir))


def coverage_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up match coverage and dog-friendly counts by city and category."""
    return coverage.coverage_by_city_and_category(
        *read_places_and_pois(spark, data_dir)
    )


def top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten amenities most frequently matched to places."""
    return coverage.top_amenities(*read_places_and_pois(spark, data_dir))


def unmatched_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POIs that do not match any place."""
    return coverage.unmatched_pois(*read_places_and_pois(spark, data_dir))


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pair counts and coverage for match radii from 10 m to 500 m."""
    return coverage.radius_sweep(*read_places_and_pois(spark, data_dir))


def neighbourhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the POIs within 500 m of each place."""
    return coverage.neighbourhood_profile(*read_places_and_pois(spark, data_dir))


def match_quality_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the precision and recall of radius matching against manual labels."""
    labels = table(spark, data_dir, "match_labels")
    return match_quality.quality_by_radius(
        labels, *read_places_and_pois(spark, data_dir)
    )


def approx_match_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile match distance per amenity."""
    return match_quality.distance_quantiles(*read_places_and_pois(spark, data_dir))


def tag_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tags of matched POIs into one row per place and tag key."""
    return tags.merge_tags(*read_places_and_pois(spark, data_dir))


def tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often POIs matched to the same place have conflicting values, per tag key."""
    return tags.tag_conflicts(*read_places_and_pois(spark, data_dir))


def tag_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and fill rate of each raw tag key."""
    return tags.tag_key_usage(table(spark, data_dir, "pois"))


def frequent_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that account for at least 0.1% of all tags, with approximate counts."""
    return tags.frequent_tags(table(spark, data_dir, "pois"))


def category_amenity_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk of place categories and OSM amenities from their co-occurrence."""
    return tags.category_crosswalk(*read_places_and_pois(spark, data_dir))


def top_cuisines_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common cuisines in each city."""
    return tags.top_cuisines(*read_places_and_pois(spark, data_dir))
