"""Queries that ingest, clean and sample the input data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.functions.box import NORTH_AMERICA
from placeweave.plans import ingest
from placeweave.queries.data import RELEASE, read_current_places, table_path, table
from placeweave.session import run_concurrently
from placeweave.sources import files, pois, releases, responses
from placeweave.sources.scratch import scratch_folder
from placeweave.spatial import sampling


def release_theme_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release directories and sample each theme's points in the default bounding box."""
    releases_dir = scratch_folder(spark, "releases")
    samples_dir = scratch_folder(spark, "samples")
    releases.store_releases(table(spark, data_dir, "release_features"), releases_dir)
    sample = partial(
        ingest.ingest_theme,
        spark,
        samples_dir,
        release_source=releases_dir,
        release=RELEASE,
    )
    run_concurrently(spark, *(partial(sample, theme) for theme in releases.THEMES))
    combined = ingest.combine_samples(spark, samples_dir)
    return combined.select("gers_id", "theme", "lat", "lon", *releases.LABELS)


def release_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the release's feature types with the row count and extent of each stored sample."""
    source = table_path(data_dir, "release_features")
    samples_dir = scratch_folder(spark, "samples")
    return ingest.catalog_feature_types(spark, samples_dir, source, RELEASE)


def place_file_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the user-supplied place file to the default bounding box, keeping all columns."""
    samples_dir = scratch_folder(spark, "samples")
    return ingest.ingest_theme(
        spark, samples_dir, source=table_path(data_dir, "places")
    ).rows


def poi_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved map responses into the raw POI table, one row per element with coordinates."""
    output_dirs = scratch_folder(spark, "raw-pois"), scratch_folder(spark, "unreadable")
    return ingest.ingest_responses(
        table(spark, data_dir, "map_responses"), *output_dirs
    )


def poi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns required for conflation from the POI file."""
    return ingest.store_extract(
        spark, table_path(data_dir, "pois"), scratch_folder(spark, "extract")
    )


def poi_tag_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the POI extract to the rows the map service would return for North America."""
    selected = pois.select_pois(table(spark, data_dir, "pois"), NORTH_AMERICA)
    keys = pois.poi_keys().alias("poi_keys")
    return selected.select("row_no", "osm_type", "osm_id", "lat", "lon", keys)


def standardized_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize place ids and fill missing city and theme values with empty strings."""
    return standardize_places(table(spark, data_dir, "places"))


def standardized_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POIs with the free-text ``dog_friendly`` flag parsed as a boolean."""
    standardized = standardize_pois(table(spark, data_dir, "pois"))
    return standardized.select(
        "row_no", "osm_id", "lat", "lon", *pois.DEFAULT_TAG_COLUMNS
    )


def input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place and POI rows quarantined for invalid ids or coordinates, with the reasons."""
    output_dir = scratch_folder(spark, "quarantine")

    def quarantine_rows(name: str, id_column: str) -> DataFrame:
        invalid = ingest.quarantine_invalid_rows(
            table(spark, data_dir, name), id_column, files.join(output_dir, name)
        )
        record_id = col(id_column).cast("string").alias("record_id")
        return invalid.select(
            lit(name).alias("source_table"), record_id, "lat", "lon", "reasons"
        )

    return quarantine_rows("places", "gers_id").union(quarantine_rows("pois", "osm_id"))


def response_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cached response for each requested bounding box as fresh, expired or missing."""
    return responses.build_refetch_plan(table(spark, data_dir, "map_responses"))


def theme_sample_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic development sample of at most 10,000 features per theme."""
    features = table(spark, data_dir, "release_features")
    return sampling.limit_per_theme(
        releases.select_themes(features, RELEASE, releases.THEMES)
    )


def stratified_place_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of current places, stratified by tile."""
    return sampling.sample_each_tile(read_current_places(spark, data_dir))
