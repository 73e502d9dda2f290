"""Queries that run the silver and gold jobs and return their stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from placeweave.conflation.silver import build_silver
from placeweave.functions.box import WORLD
from placeweave.functions.geo import TILE_COLUMNS, midpoint, tile_of_point
from placeweave.plans import continent, ingest, publish
from placeweave.plans.regional import (
    Layout,
    RegionalJob,
    check_layers,
    clean_up,
    run_regional,
)
from placeweave.plans.semantic_ids import build_semantic_ids
from placeweave.queries.data import RELEASE, table_path, read_places_and_pois, table
from placeweave.sources import layers, releases
from placeweave.sources.scratch import scratch_folder

_MATCH_COLUMNS = ["osm_ids", "osm_amenities", "has_dog_friendly"]


def regional_venue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold for the default bounding box from three release themes and saved map responses."""
    gold = run_regional(spark, _make_regional_job(spark, data_dir)).gold
    return gold.select(
        "gers_id", "theme", "lat", "lon", *releases.LABELS, *_MATCH_COLUMNS, "gold_text"
    )


def raw_layer_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the regional job keeping its raw layer, then clean up and report the removed layers."""
    job = _make_regional_job(spark, data_dir)
    run_regional(spark, job, keep_raw=True, report=False)
    return clean_up(spark, job)


def own_files_venue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold for the default bounding box from a user-supplied place file and POI extract."""
    job = RegionalJob(
        output=scratch_folder(spark, "own-files"),
        place_sources={"places": table_path(data_dir, "places")},
        poi_source=table_path(data_dir, "pois"),
    )
    gold = run_regional(spark, job, keep_raw=True).gold
    return gold.select(
        "gers_id", "theme", "lat", "lon", "osm_ids", "has_dog_friendly", "gold_text"
    )


def silver_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver by enriching every place row with its matched POIs' IDs, amenities and tags."""
    input_paths = table_path(data_dir, "places"), table_path(data_dir, "pois")
    return publish.publish_silver(
        spark, *input_paths, scratch_folder(spark, "silver")
    ).rows


def gold_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gold description for every place row from the stored silver layer."""
    return _publish_silver_and_gold(spark, data_dir, "parquet").select(
        "gers_id", "lat", "lon", "gold_text"
    )


def gold_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold as text lines, built from a silver layer stored as JSON Lines."""
    return _publish_silver_and_gold(spark, data_dir, "text")


def silver_jsonl_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as JSON Lines and read it back."""
    silver = build_silver(*read_places_and_pois(spark, data_dir))
    reloaded = layers.export_silver_json(silver, scratch_folder(spark, "silver-json"))
    return reloaded.select(
        "gers_id", "lat", "lon", "name", "osm_ids", "has_dog_friendly", "osm_tags"
    )


def theme_union_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the union of the place file and the release's division and base points."""
    layout = Layout.under(scratch_folder(spark, "themes"))
    features = table(spark, data_dir, "release_features").withColumns(midpoint())
    samples = {"places": table(spark, data_dir, "places")}
    for theme in ("divisions", "base"):
        points = releases.select_themes(features, RELEASE, [theme])
        points = points.selectExpr("id AS gers_id", "lat", "lon")
        samples[theme] = points.filter("lat IS NOT NULL AND lon IS NOT NULL")
    for theme, sample in samples.items():
        layers.write_parquet(sample, ingest.sample_folder(layout.samples, theme))
    poi_path = table_path(data_dir, "pois")
    silver = publish.publish_silver_of_samples(
        spark, layout.samples, poi_path, layout.combined, layout.silver, report=False
    )
    return silver.rows.select(
        "gers_id", "theme", "lat", "lon", "name", "city", "osm_ids"
    )


def layer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers for the global bounding box and reconcile their row counts."""
    job = RegionalJob(
        output=scratch_folder(spark, "world"),
        release=RELEASE,
        release_source=table_path(data_dir, "release_features"),
        poi_source=table_path(data_dir, "pois"),
        box=WORLD,
        themes=releases.THEMES,
    )
    run_regional(spark, job, keep_raw=True, report=False)
    return check_layers(spark, job.output)


def continent_tile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the continent's silver layer, partitioned by tile."""
    job = _make_continent_job(spark, data_dir)
    continent.conflate_tiles(spark, job)
    return continent.read_tiles(spark, job).select(
        "gers_id", *TILE_COLUMNS, "lat", "lon", *_MATCH_COLUMNS
    )


def continent_merge_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the continent's gold layer by merging its stored tiles."""
    job = _make_continent_job(spark, data_dir)
    gold = continent.run_continent(spark, job).withColumn(
        "release_id", lit(job.release)
    )
    return gold.select("gers_id", "release_id", "lat", "lon", "osm_ids", "gold_text")


def continent_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflate the first half of the tiles, resume, and report which run wrote each tile."""
    job = _make_continent_job(spark, data_dir)
    continent.conflate_tiles(
        spark, job, first_tiles=len(continent.plan_tiles(spark, job)) // 2
    )
    continent.conflate_tiles(spark, job)
    return continent.summarize_tiles(continent.read_tiles(spark, job))


def continent_edit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the continent's gold layer from the change feed and flag places in rebuilt tiles."""
    job = _make_continent_job(spark, data_dir)
    gold = continent.refresh_continent(
        spark, job, table(spark, data_dir, "poi_changes")
    )
    latest_runs = (
        continent.read_tiles(spark, job)
        .groupBy(*TILE_COLUMNS)
        .agg(F.max("run_no").alias("run_no"))
    )
    columns = (
        "osm_ids",
        "has_dog_friendly",
        "osm_tags",
        "gold_text",
        "run_no > 1 AS rebuilt",
    )
    # Safe to broadcast: there are only about 65,000 tiles worldwide.
    gold_with_runs = gold.withColumns(tile_of_point()).join(
        broadcast(latest_runs), TILE_COLUMNS
    )
    return gold_with_runs.selectExpr("gers_id", *TILE_COLUMNS, *columns)


def venue_semantic_id_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continent's descriptions, each with a rotated embedding and 64 learned tokens."""
    return build_semantic_ids(spark, _make_continent_job(spark, data_dir))


def _make_regional_job(spark: SparkSession, data_dir: str) -> RegionalJob:
    return RegionalJob(
        output=scratch_folder(spark, "regional"),
        release=RELEASE,
        release_source=table_path(data_dir, "release_features"),
        responses=table_path(data_dir, "map_responses"),
        themes=releases.THEMES,
    )


def _publish_silver_and_gold(
    spark: SparkSession, data_dir: str, output_format: str
) -> DataFrame:
    layout = Layout.under(scratch_folder(spark, "venues"), output_format)
    input_paths = table_path(data_dir, "places"), table_path(data_dir, "pois")
    publish.publish_silver(
        spark, *input_paths, layout.silver, output_format=output_format, report=False
    )
    return publish.publish_gold(spark, layout.silver, layout.gold, output_format)


def _make_continent_job(spark: SparkSession, data_dir: str) -> continent.ContinentJob:
    return continent.ContinentJob(
        output=scratch_folder(spark, "continent"),
        release=RELEASE,
        release_source=table_path(data_dir, "release_features"),
        poi_source=table_path(data_dir, "pois"),
    )
