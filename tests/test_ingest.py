"""Test raw-layer ingestion: sources, error handling, and overwrite or reuse on rerun."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial

import pytest

from placeweave.functions.box import WORLD
from placeweave.plans import ingest
from placeweave.plans.publish import publish_silver_of_samples
from placeweave.queries.data import RELEASE, table_path, table
from placeweave.sources import releases
from placeweave.sources.responses import read_responses
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    to_tuples,
    snapshot_mtimes,
    write_rows,
)

RESPONSE_SCHEMA = "response_id bigint, body string"


def make_response_body(*ids: int) -> str:
    """Build a synthetic map service response with one cafe node per ID."""
    cafe = {"type": "node", "lat": 37.5, "lon": -122.4, "tags": {"amenity": "cafe"}}
    return json.dumps(
        {"elements": [{"id": osm_id, **cafe} for osm_id in ids]}, indent=1
    )


def test_date_without_suffix_resolves_to_first_release_of_day():
    expected = "root/release/2024-03-12.0/theme=base/type=bathymetry"
    assert releases.release_folder("root/", " 2024-03-12", "base") == expected
    assert releases.release_id("2024-03-12.1") == "2024-03-12.1"
    with pytest.raises(ValueError, match="unknown theme 'roads'"):
        releases.release_folder("root", "2024-03-12", "roads")


def test_read_theme_prunes_partitions(spark, awkward_dir, tmp_path):
    releases.store_releases(
        table(spark, awkward_dir, "release_features"), str(tmp_path)
    )
    plan = get_physical_plan(
        releases.read_theme(spark, str(tmp_path), "2026-01-21", "base")
    )
    (filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert all(
        f"= {partition})" in filters for partition in (RELEASE, "base", "bathymetry")
    )


def test_upstream_layout_is_sampled_by_midpoint(spark, tmp_path):
    folder = tmp_path / "release" / RELEASE / "theme=places" / "type=place"
    rows = [("in", (-122.5, -122.25, 37.25, 37.75)), ("out", (0.0, 1.0, 0.0, 1.0))]
    bbox_type = "struct<xmin:float,xmax:float,ymin:float,ymax:float>"
    write_rows(folder / "part.parquet", rows, f"id string, bbox {bbox_type}")
    run_ingest = partial(
        ingest.ingest_theme, spark, str(tmp_path / "samples"), release_source=tmp_path
    )
    assert to_tuples(run_ingest(release="2026-01-21").rows) == [
        ("in", 37.5, -122.375, "places")
    ]
    with pytest.raises(FileNotFoundError, match="2020-01-01.0"):
        run_ingest(release="2020-01-01")


def test_fresh_sample_is_reused_and_rerun_preserves_other_themes(
    spark, awkward_dir, tmp_path
):
    source = table_path(awkward_dir, "release_features")
    run_ingest = partial(
        ingest.ingest_theme, spark, tmp_path, release_source=source, release=RELEASE
    )
    first_run = run_ingest("places")
    _ = run_ingest("base")
    base_mtimes = snapshot_mtimes(tmp_path / "base")
    rerun = run_ingest("places")
    assert rerun.reused and not first_run.reused
    assert 0 < rerun.rows_kept == first_run.rows.count() < rerun.rows_read
    assert not run_ingest("places", reuse_period=timedelta(0)).reused
    assert run_ingest("places", box=WORLD).rows_kept > first_run.rows_kept
    assert run_ingest("places", box=WORLD, limit=3).rows_kept == 3
    assert snapshot_mtimes(tmp_path / "base") == base_mtimes


@pytest.mark.parametrize(("second", "gers_id"), [("name", "one"), ("gers_id", "other")])
def test_custom_source_overrides_release_and_gers_id_falls_back_to_id(
    spark, tmp_path, second, gers_id
):
    rows = [("one", "other", 37.2, -122.35), ("", "", 37.1, -122.35)]
    source = write_rows(
        tmp_path / "own", rows, f"id string, {second} string, lat double, lon double"
    )
    sample = ingest.ingest_theme(
        spark, tmp_path / "samples", source=source, release_source="unused"
    )
    assert (sample.rows_read, sample.rows_kept, sample.rows.first().gers_id) == (
        2,
        1,
        gers_id,
    )


def test_conflation_is_skipped_without_samples(spark, tmp_path, caplog):
    paths = (str(tmp_path / name) for name in ("samples", "pois", "combined", "silver"))
    assert publish_silver_of_samples(spark, *paths) is None
    assert "skipping" in caplog.text and not snapshot_mtimes(tmp_path)


def test_malformed_responses_are_quarantined(spark, frame, tmp_path):
    # The truncated body and the error page are synthetic.
    malformed = [(2, make_response_body(8)[:-4]), (3, "<html>busy</html>"), (4, None)]
    responses = frame(
        [(1, make_response_body(7)), *malformed, (5, make_response_body())],
        RESPONSE_SCHEMA,
    )
    pois = ingest.ingest_responses(
        responses, str(tmp_path / "pois"), str(tmp_path / "aside")
    )
    assert to_tuples(pois.select("osm_id", "amenity")) == [(7, "cafe")]
    assert_same_rows(spark.read.parquet(str(tmp_path / "aside")), malformed)


def test_responses_without_elements_fail_and_write_nothing(frame, tmp_path):
    responses = frame(
        [(1, make_response_body()), (2, '{"elements": [{"type": "way", "id": 1}]}')],
        RESPONSE_SCHEMA,
    )
    with pytest.raises(ValueError, match="no elements"):
        ingest.ingest_responses(
            responses, str(tmp_path / "pois"), str(tmp_path / "aside")
        )
    assert not snapshot_mtimes(tmp_path)


def test_extract_preserves_json_file_and_element_order(spark, tmp_path):
    for name, ids in (("b", (2, 1)), ("a", (9, 3))):
        (tmp_path / f"{name}.json").write_text(make_response_body(*ids))
    responses = read_responses(spark, f"{tmp_path}/*.json")
    raw_path = str(tmp_path / "raw")
    ingest.ingest_responses(responses, raw_path, str(tmp_path / "aside"))
    extract = ingest.store_extract(spark, raw_path, str(tmp_path / "extract"))
    assert [row.osm_id for row in extract.orderBy("row_no").collect()] == [9, 3, 2, 1]


def test_extract_validates_source_and_adds_missing_tag_columns(spark, tmp_path):
    source = tmp_path / "raw"
    output = str(tmp_path / "extract")
    with pytest.raises(FileNotFoundError, match="POI source"):
        ingest.store_extract(spark, str(source), output)
    write_rows(source, [(1, 2.0)], "osm_id bigint, lat double")
    with pytest.raises(ValueError, match="'lon'"):
        ingest.store_extract(spark, str(source), output)
    write_rows(
        source,
        [("x", 1, 2.0, 3.0)],
        "note string, osm_id bigint, lat double, lon double",
    )
    ingest.store_extract(spark, str(source), output)
    (row,) = ingest.store_extract(spark, str(source), output, ["addr:city"]).collect()
    assert row.asDict() == {"osm_id": 1, "lat": 2.0, "lon": 3.0, "addr:city": None}


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    pois = table(spark, awkward_dir, "pois")
    for _ in range(2):
        quarantined_df = ingest.quarantine_invalid_rows(pois, "osm_id", str(tmp_path))
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert_same_rows(clean_df.union(quarantined_df.drop("reasons")), pois)
