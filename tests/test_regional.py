"""Test the regional job: upfront validation, resuming, running individual steps and cleanup."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from placeweave import schemas
from placeweave.functions.box import WORLD
from placeweave.plans import publish, regional
from placeweave.plans.regional import RegionalJob, check_layers, run_regional
from placeweave.queries.data import RELEASE, table_path
from placeweave.sources.releases import list_feature_types, release_folder
from tests.helpers import (
    Interruption,
    assert_same_rows,
    inject_failure,
    to_tuples,
    snapshot_mtimes,
    write_rows,
)


@pytest.fixture
def job(awkward_dir, tmp_path) -> RegionalJob:
    return RegionalJob(
        output=str(tmp_path),
        place_sources={"places": table_path(awkward_dir, "places")},
        poi_source=table_path(awkward_dir, "pois"),
    )


@pytest.mark.parametrize(
    ("options", "steps", "message"),
    [
        ({"themes": ["roads"]}, ["gold"], "unknown theme 'roads'"),
        ({"output_format": "csv"}, ["gold"], "unknown format 'csv'"),
        ({}, ["samples", "bronze"], "unknown step 'bronze'"),
        ({"place_sources": {}}, ["samples"], "a release is required"),
        (
            {"poi_source": None},
            ["samples", "responses"],
            "no POI source or map responses",
        ),
        (
            {"poi_source": "/no/such/file"},
            ["samples", "extract"],
            "POI source not found",
        ),
        ({}, ["gold"], "silver not found"),
    ],
)
def test_invalid_request_writes_no_layers(spark, job, options, steps, message):
    with pytest.raises((ValueError, FileNotFoundError), match=message):
        run_regional(spark, replace(job, **options), steps)
    assert not any(path.is_dir() for path in Path(job.output).iterdir())


def test_resume_runs_only_remaining_steps(spark, job, monkeypatch):
    inject_failure(monkeypatch, publish, "publish_silver")
    with pytest.raises(Interruption):
        run_regional(spark, job)
    layer_status = check_layers(spark, job.output).first()
    assert layer_status.sample_rows > 0
    assert (layer_status.gold_rows, layer_status.silver_equals_sample) == (None, None)

    sample_mtimes = snapshot_mtimes(job.layout.samples)
    resumed = run_regional(spark, job, resume=True, keep_raw=True, report=False)
    assert resumed.steps == ["silver", "gold"]
    assert snapshot_mtimes(job.layout.samples) == sample_mtimes
    assert check_layers(spark, job.output).first()[-2:] == (True, True)
    assert run_regional(spark, job, resume=True).steps == ["cleanup"]
    assert not snapshot_mtimes(Path(job.output, "raw"))
    assert run_regional(spark, job, resume=True).steps == []


def test_raw_outputs_are_deleted_on_success_and_gold_rebuilds_independently(spark, job):
    job = replace(job, output_format="text")
    unrelated_file = Path(job.output, "raw", "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("not the job's")
    result = run_regional(spark, job)
    assert list(snapshot_mtimes(unrelated_file.parent)) == [str(unrelated_file)]
    lines = to_tuples(result.gold)
    silver_mtimes = snapshot_mtimes(job.layout.silver)
    assert len(lines) == result.report.inputs["place_rows"] > 0

    assert_same_rows(run_regional(spark, job, ["gold"]).gold, lines)
    assert snapshot_mtimes(job.layout.silver) == silver_mtimes


def test_silver_rebuilds_from_retained_raw_layers_and_fails_without_them(spark, job):
    def count_matches(result) -> int:
        return sum(len(row.osm_ids) for row in result.gold.collect())

    baseline_count = count_matches(
        run_regional(spark, job, keep_raw=True, report=False)
    )
    job = replace(job, radius_m=5)
    assert (
        count_matches(
            run_regional(spark, job, ["silver", "gold", "cleanup"], report=False)
        )
        < baseline_count
    )

    gold_mtimes = snapshot_mtimes(job.layout.gold)
    with pytest.raises(FileNotFoundError, match="no sample"):
        run_regional(spark, replace(job, radius_m=9), ["silver", "gold"])
    assert snapshot_mtimes(job.layout.gold) == gold_mtimes


def test_cleanup_reports_but_does_not_delete_outputs_of_other_applications(
    spark, job, monkeypatch
):
    run_regional(spark, job, ["samples", "extract"])
    raw_mtimes = snapshot_mtimes(Path(job.output, "raw"))
    monkeypatch.setattr(regional, "_created", {})
    leftover_paths = run_regional(spark, job, ["cleanup"]).left_over
    assert [Path(path).name for path in leftover_paths] == ["places", "poi_extract"]
    assert snapshot_mtimes(Path(job.output, "raw")) == raw_mtimes


def test_unknown_release_fails_before_any_write(spark, job, awkward_dir):
    job = replace(
        job,
        place_sources={},
        release_source=table_path(awkward_dir, "release_features"),
    )
    with pytest.raises(FileNotFoundError, match="release 2026-01-22.0 not found"):
        run_regional(spark, replace(job, release="2026-01-22"))
    assert not snapshot_mtimes(job.output)


@pytest.mark.parametrize("layout", ["table", "folders"])
def test_non_default_feature_type_is_conflated_from_either_layout(
    spark, job, tmp_path_factory, layout
):
    source = tmp_path_factory.mktemp(layout)
    feature_types = ("bathymetry", "land_use")
    for feature_type in feature_types:
        folder = (
            release_folder(source, RELEASE, "base", feature_type)
            if layout == "folders"
            else source
        )
        feature = (
            feature_type,
            RELEASE,
            "base",
            feature_type,
            (1.0, 1.0, 2.0, 2.0),
            None,
            None,
            None,
        )
        write_rows(
            Path(folder, f"{feature_type}.parquet"), [feature], schemas.RELEASE_FEATURES
        )
    assert list_feature_types(spark, str(source), RELEASE) == [
        ("base", feature_type) for feature_type in feature_types
    ]

    job = replace(
        job, release=RELEASE, release_source=str(source), box=WORLD, themes=["base"]
    )
    gold = run_regional(
        spark, replace(job, feature_types={"base": "land_use"}), report=False
    ).gold
    assert_same_rows(gold.select("gers_id", "theme"), [("LAND_USE", "base")])
