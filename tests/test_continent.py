"""Tests for the tiled job: restarts, single-tile reprocessing, limits and merging."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from placeweave import schemas, session
from placeweave.functions.box import BoundingBox
from placeweave.plans import continent, poi_updates
from placeweave.queries import venues_sql
from placeweave.queries.data import PREVIOUS_RELEASE, RELEASE, table_path, table
from placeweave.sources import files, layers
from tests.helpers import (
    Interruption,
    assert_same_rows,
    inject_failure,
    run_sql,
    shuffled,
    snapshot_mtimes,
    write_rows,
)

POI = "row_no bigint, osm_id bigint, lat double, lon double"

PLACES = [(44.9999, -100.0001), (44.5, -100.5), (45.0001, -100.0), (50.5, -70.5)]
TILES = [(44, -101), (45, -100), (50, -71)]
# The first POI is in a tile with no places, at the corner shared with two populated tiles.
POIS = [(1, 7, 45.0001, -100.0001), (2, 8, 50.5, 289.5)]
EXPECTED_MATCHES = [("A", [7]), ("B", []), ("C", [7]), ("D", [8])]


@pytest.fixture
def job(spark, tmp_path) -> continent.ContinentJob:
    features = [
        (key, release, "places", "place", (lon, lon, lat, lat), release, None, None)
        for key, (lat, lon) in zip("abcd", PLACES)
        for release in (PREVIOUS_RELEASE, RELEASE)
    ]
    return continent.ContinentJob(
        output=str(tmp_path / "output"),
        release="2026-01-21",
        release_source=write_rows(
            tmp_path / "features", features, schemas.RELEASE_FEATURES
        ),
        poi_source=write_rows(tmp_path / "pois", POIS, POI),
    )


def tile_folder(job: continent.ContinentJob, tile: continent.Tile) -> Path:
    return Path(job.tiles_folder, f"tile_lat={tile[0]}", f"tile_lon={tile[1]}")


@pytest.mark.parametrize(
    ("option", "named"), [("release", "release"), ("poi_source", "POI")]
)
def test_job_requires_release_and_poi_source(job, option, named):
    with pytest.raises(ValueError, match=named):
        replace(job, **{option: ""})


def test_restart_overwrites_only_incomplete_tiles(spark, job, monkeypatch):
    inject_failure(monkeypatch, files, "write_note", call_no=3)
    with pytest.raises(Interruption):
        continent.conflate_tiles(spark, job)
    with pytest.raises(RuntimeError, match="2 tiles .* not finished"):
        continent.merge_tiles(spark, job)
    # Simulate a partial file left by an interrupted write.
    (tile_folder(job, TILES[1]) / "part-remnant.parquet").write_text("PAR1")

    completed_tile_mtimes = snapshot_mtimes(tile_folder(job, TILES[0]))
    assert continent.conflate_tiles(spark, job) == TILES[1:]
    assert snapshot_mtimes(tile_folder(job, TILES[0])) == completed_tile_mtimes
    stored = continent.read_tiles(spark, job).select("gers_id", "osm_ids", "run_no")
    assert_same_rows(
        stored, [(*row, run_no) for row, run_no in zip(EXPECTED_MATCHES, (1, 1, 2, 2))]
    )

    output_mtimes = snapshot_mtimes(job.output)
    assert continent.conflate_tiles(spark, job) == []
    assert snapshot_mtimes(job.output) == output_mtimes


def test_full_run_reprocesses_tiles_from_limited_run(spark, job):
    continent.run_continent(spark, replace(job, places_per_tile=1), first_tiles=2)
    assert_same_rows(
        continent.read_tiles(spark, job).select("gers_id"), [("A",), ("C",)]
    )
    assert_same_rows(
        continent.run_continent(spark, job).select("gers_id", "osm_ids"),
        EXPECTED_MATCHES,
    )
    northern = continent.run_continent(
        spark, replace(job, box=BoundingBox(50, -80, 60, -60))
    )
    assert_same_rows(northern.select("gers_id"), [("D",)])


def test_reprocessing_tile_with_edited_pois_leaves_other_tiles_unchanged(
    spark, job, tmp_path
):
    continent.conflate_tiles(spark, job)
    mtimes_before = [snapshot_mtimes(tile_folder(job, tile)) for tile in TILES[:2]]
    job = replace(job, poi_source=write_rows(tmp_path / "edited", POIS[:1], POI))
    gold = continent.run_continent(spark, job, redo=TILES[2:])
    assert [
        snapshot_mtimes(tile_folder(job, tile)) for tile in TILES[:2]
    ] == mtimes_before
    assert_same_rows(
        gold.select("gers_id", "osm_ids"), [*EXPECTED_MATCHES[:3], ("D", [])]
    )


def test_merge_reads_only_data_files_for_current_release(spark, job):
    assert continent.merge_tiles(spark, job).count() == 0
    continent.run_continent(spark, replace(job, release=PREVIOUS_RELEASE))
    previous_mtimes = {
        path: mtime
        for path, mtime in snapshot_mtimes(job.output).items()
        if PREVIOUS_RELEASE in path
    }
    continent.conflate_tiles(spark, job)
    for folder in (Path(job.tiles_folder), tile_folder(job, TILES[0])):
        (folder / "notes.txt").write_text("not data")
    gold = continent.merge_tiles(spark, job).select("gers_id", "osm_ids", "name")
    assert_same_rows(gold, [(*row, RELEASE) for row in EXPECTED_MATCHES])
    assert previous_mtimes.items() <= snapshot_mtimes(job.output).items()


def test_limited_run_or_unknown_release_leaves_gold_unchanged(spark, job):
    continent.run_continent(spark, job)
    gold_mtimes = snapshot_mtimes(Path(job.output, "gold"))
    assert (
        continent.run_continent(spark, replace(job, radius_m=5), first_tiles=1) is None
    )
    with pytest.raises(ValueError, match="limit"):
        continent.merge_tiles(spark, replace(job, places_per_tile=1))
    with pytest.raises(FileNotFoundError, match="not found"):
        continent.run_continent(spark, replace(job, release="2026-01-22"))
    assert snapshot_mtimes(Path(job.output, "gold")) == gold_mtimes


def test_resumed_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sources = table_path(awkward_dir, "release_features"), table_path(
        awkward_dir, "pois"
    )
    job = continent.ContinentJob(
        str(tmp_path), RELEASE, *sources, places_per_wave=10**6
    )
    changes = table(spark, awkward_dir, "poi_changes")
    inject_failure(monkeypatch, layers, "write_tiles", call_no=2)
    with pytest.raises(Interruption):
        continent.refresh_continent(spark, job, changes)
    gold = continent.refresh_continent(spark, job, changes)
    columns = ["gers_id", "osm_ids", "osm_tags", "gold_text"]
    expected = run_sql(venues_sql.CONTINENT_EDIT_REFRESH, awkward_dir)
    assert_same_rows(gold.select(columns), expected.select(columns))

    output_mtimes = snapshot_mtimes(tmp_path)
    continent.refresh_continent(spark, job, changes)
    assert snapshot_mtimes(tmp_path) == output_mtimes


def test_tile_batch_scans_large_extract_once(spark, job, tmp_path, monkeypatch):
    distant_pois = [(n, n, 47.0, n / 100) for n in range(10, 2_010)]
    extract = write_rows(tmp_path / "large", POIS + distant_pois, POI)
    job = replace(job, poi_source=extract, places_per_wave=len(PLACES))
    monkeypatch.setattr(session, "SMALL_INPUT_BYTES", -1)
    with shuffled(spark) as metrics:
        continent.conflate_tiles(spark, job)
    assert_same_rows(
        continent.read_tiles(spark, job).select("gers_id", "osm_ids"), EXPECTED_MATCHES
    )
    assert 2_000 <= metrics.scanned < 2_100


def test_refresh_plans_tiles_and_deduplicates_edge_case_changes_once(
    spark, job, frame, monkeypatch
):
    edge_case_pois = [
        (3, 8, 50.5, -70.5),
        (4, None, 44.5, -100.5),
        (5, 9, None, -100.5),
    ]
    pois = frame(
        [(*row, "node") for row in POIS + edge_case_pois], f"{POI}, osm_type string"
    )
    job = replace(job, poi_source=pois.inputFiles()[0], places_per_wave=len(PLACES))
    changes = [
        (1, "node", 8, 3, "delete", None, None, None, None, None, None, None),
        (2, "node", 8, 2, "modify", None, None, 45.0001, -100.0, None, None, None),
        (3, "node", 9, 2, "modify", None, None, 44.5, -100.5, None, None, None),
        (4, "way", 7, 1, "create", None, None, None, None, None, None, None),
    ]
    monkeypatch.setattr(session, "SMALL_INPUT_BYTES", -1)
    steps = (
        (continent, "_features"),
        (continent, "_loads"),
        (poi_updates, "latest_changes"),
    )
    for module, name in steps:
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    continent.refresh_continent(spark, job, frame(changes * 2, schemas.POI_CHANGES))
    assert [getattr(*step).call_count for step in steps] == [1, 1, 1]

    continent.refresh_continent(spark, job, frame([], schemas.POI_CHANGES))
    stored = continent.read_tiles(spark, job).select("gers_id", "osm_ids", "run_no")
    assert_same_rows(
        stored, [("A", [7], 2), ("B", [9], 2), ("C", [7], 1), ("D", [], 2)]
    )
