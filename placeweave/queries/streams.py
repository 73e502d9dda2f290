"""Queries that replay a table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeweave import schemas
from placeweave.queries.data import table_path, read_places_and_pois, table
from placeweave.sources.scratch import scratch_folder
from placeweave.streaming import edits, responses, silver
from placeweave.streaming.batches import replay


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each map element in the response stream."""
    output_dir = scratch_folder(spark, "sightings")
    return responses.track_sightings(
        _read_response_stream(spark, data_dir), output_dir
    ).finish()


def stream_stale_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cached responses to the edits that invalidated them within their 24-hour TTL."""
    streams = _read_response_stream(spark, data_dir), _read_change_stream(
        spark, data_dir
    )
    return responses.find_stale_responses(
        *streams, scratch_folder(spark, "stale")
    ).finish()


def stream_place_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming place with the POIs within 50 m."""
    places = replay(spark, table_path(data_dir, "places"), schemas.PLACES)
    pois = table(spark, data_dir, "pois")
    enriched = silver.enrich_arrivals(
        places, pois, scratch_folder(spark, "arrivals")
    ).finish()
    return enriched.select(
        "gers_id", "lat", "lon", "osm_ids", "osm_amenities", "has_dog_friendly"
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's matches after applying the full POI change stream."""
    inputs = *read_places_and_pois(spark, data_dir), _read_change_stream(
        spark, data_dir
    )
    return silver.keep_matches_current(
        *inputs, scratch_folder(spark, "live-matches")
    ).finish()


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed and route changes delayed by over 24 hours as late."""
    deduplicated = edits.land_changes(
        _read_change_stream(spark, data_dir), scratch_folder(spark, "landed")
    ).finish()
    return deduplicated.select(
        "change_id",
        "osm_type",
        "osm_id",
        "change_kind",
        "edited_at",
        "delay_seconds",
        "route",
    )


def stream_tile_edit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per tile in 24-hour windows sliding every six hours."""
    output_dir = scratch_folder(spark, "edit-rates")
    return edits.track_edit_rates(
        _read_change_stream(spark, data_dir), output_dir
    ).finish()


def stream_tile_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tile's edits into session windows separated by gaps of over 30 minutes."""
    return edits.track_bursts(
        _read_change_stream(spark, data_dir), scratch_folder(spark, "bursts")
    ).finish()


def stream_poi_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edited element's current state and its number of moves over 50 m."""
    return edits.track_moves(
        _read_change_stream(spark, data_dir), scratch_folder(spark, "moves")
    ).finish()


def _read_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, table_path(data_dir, "map_responses"), schemas.MAP_RESPONSES)


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, table_path(data_dir, "poi_changes"), schemas.POI_CHANGES)
