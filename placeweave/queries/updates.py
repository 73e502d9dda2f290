"""Incremental update queries for new releases and batches of POI changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeweave.plans.poi_updates import (
    IncrementalMatchStore,
    IncrementalPoiStore,
    find_stale_tiles,
)
from placeweave.plans.release_updates import FeatureHistory, ReleaseGold
from placeweave.queries.data import (
    PREVIOUS_RELEASE,
    RELEASE,
    read_current_places,
    read_places_and_pois,
    table,
)
from placeweave.reports import release_changes
from placeweave.sources.scratch import scratch_folder


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features added, removed or changed in the current release."""
    features = table(spark, data_dir, "release_features")
    return release_changes.diff_releases(features, PREVIOUS_RELEASE, RELEASE)


def release_id_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places whose ID changes between consecutive releases."""
    return release_changes.id_churn(table(spark, data_dir, "release_features"))


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the releases in order and return the SCD Type 2 history of every feature."""
    history = FeatureHistory(spark, scratch_folder(spark, "history"))
    history.merge_all(table(spark, data_dir, "release_features"))
    return history.read()


def gold_release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current release into the gold table and return each description's outcome."""
    features = table(spark, data_dir, "release_features")
    pois = table(spark, data_dir, "pois")
    gold = ReleaseGold(spark, scratch_folder(spark, "release-gold"))
    gold.apply(features, PREVIOUS_RELEASE, pois)
    return gold.apply(features, RELEASE, pois)


def poi_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored POI extract and return the result."""
    poi_store = IncrementalPoiStore(spark, scratch_folder(spark, "live-pois"))
    poi_store.load(table(spark, data_dir, "pois"))
    poi_store.merge(table(spark, data_dir, "poi_changes"))
    attribute_columns = "lat", "lon", "amenity", "name", "dog_friendly"
    return poi_store.read().select(
        "osm_type", "osm_id", *attribute_columns, "row_no", "change_id"
    )


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return affected places with their added and removed matches."""
    match_store = IncrementalMatchStore(spark, scratch_folder(spark, "live-matches"))
    match_store.load(*read_places_and_pois(spark, data_dir))
    return match_store.apply(table(spark, data_dir, "poi_changes"))


def tile_rebuild_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tiles in the current release whose silver data is invalidated by the change feed."""
    pois = table(spark, data_dir, "pois")
    changes = table(spark, data_dir, "poi_changes")
    return find_stale_tiles(read_current_places(spark, data_dir), pois, changes)
