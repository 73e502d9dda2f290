"""Tests that incremental jobs match a full rebuild and that updates are idempotent."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from placeweave import schemas, session
from placeweave.conflation.silver import build_silver
from placeweave.plans.poi_updates import IncrementalMatchStore, IncrementalPoiStore
from placeweave.plans.release_updates import FeatureHistory, ReleaseGold
from placeweave.queries import streams_sql, updates_sql
from placeweave.queries.data import (
    PREVIOUS_RELEASE,
    RELEASE,
    read_places_and_pois,
    table,
)
from placeweave.sources.tables import KeyedTable
from tests.helpers import (
    Interruption,
    assert_same_rows,
    inject_failure,
    get_physical_plan,
    to_tuples,
    run_sql,
    shuffled,
    snapshot_mtimes,
)

PLACE_SCHEMA = "gers_id string, lat double, lon double"
POI = "row_no bigint, change_id bigint, osm_id bigint, lat double, lon double"
POI_ELEMENT_SCHEMA = f"{POI}, osm_type string"


def test_history_merge_is_idempotent_and_rejects_older_releases(
    spark, awkward_dir, tmp_path
):
    features = table(spark, awkward_dir, "release_features")
    history = FeatureHistory(spark, tmp_path)
    history.merge(features, RELEASE)
    mtimes_before = snapshot_mtimes(tmp_path)
    history.merge(features, RELEASE)
    with pytest.raises(ValueError, match="older than the stored"):
        history.merge(features, PREVIOUS_RELEASE)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_upserted_gold_matches_full_rebuild(spark, awkward_dir, tmp_path):
    features = table(spark, awkward_dir, "release_features")
    pois = table(spark, awkward_dir, "pois")
    upserted, rebuilt = (
        ReleaseGold(spark, tmp_path / name) for name in ("upserted", "rebuilt")
    )
    upserted.apply(features, PREVIOUS_RELEASE, pois)
    outcomes = to_tuples(upserted.apply(features, RELEASE, pois))
    rebuilt.apply(features, RELEASE, pois)
    assert_same_rows(upserted.read(), rebuilt.read())
    keys_to_embed = [
        (key,) for key, outcome, _ in outcomes if outcome in ("added", "rewritten")
    ]
    assert_same_rows(spark.read.parquet(upserted.to_embed_path(RELEASE)), keys_to_embed)

    mtimes_before = snapshot_mtimes(tmp_path / "upserted" / "gold")
    assert_same_rows(upserted.apply(features, RELEASE, pois), outcomes)
    assert snapshot_mtimes(tmp_path / "upserted" / "gold") == mtimes_before


def test_poi_merge_handles_out_of_order_and_replayed_edits(
    spark, awkward_dir, tmp_path
):
    changes = table(spark, awkward_dir, "poi_changes")
    poi_store = IncrementalPoiStore(spark, tmp_path)
    poi_store.load(table(spark, awkward_dir, "pois"))
    poi_store.merge(changes.filter("osm_version > 2"))
    poi_store.merge(changes.filter("osm_version <= 2"))
    mtimes_before = snapshot_mtimes(tmp_path)
    poi_store.merge(changes)
    assert snapshot_mtimes(tmp_path) == mtimes_before
    expected = run_sql(updates_sql.POI_CHANGES_MERGE, awkward_dir)
    assert_same_rows(poi_store.read().select(expected.column_names), expected)
    unedited = run_sql(
        "FROM pois ANTI JOIN poi_changes USING (osm_type, osm_id)", awkward_dir
    )
    assert_same_rows(
        poi_store.read().filter("change_id IS NULL").select(unedited.column_names),
        unedited,
    )


def test_edited_pois_sort_last_and_invalid_sort_keys_raise(frame):
    def build_silver_row(*rows):
        pois = frame([(*row, 1.0, 2.0) for row in rows], POI)
        return build_silver(frame([("a", 1.0, 2.0)], PLACE_SCHEMA), pois).first()

    assert build_silver_row((None, 9, 1), (None, 3, 2), (70, None, 3)).osm_ids == [
        3,
        2,
        1,
    ]
    with pytest.raises((PySparkException, Py4JJavaError), match="neither a row_no nor"):
        build_silver_row((None, None, 1))
    with pytest.raises((PySparkException, Py4JJavaError), match="share a row_no"):
        build_silver_row((5, None, 1), (5, None, 2))


def test_single_edit_scans_small_fraction_of_files(spark, frame, tmp_path, monkeypatch):
    grid = [(n, n // 20 + 0.5, n % 20 + 0.5) for n in range(400)]
    places = frame([(str(n), *coords) for n, *coords in grid], PLACE_SCHEMA)
    store = IncrementalMatchStore(spark, tmp_path)
    store.load(
        places,
        frame(
            [(n, None, n, *coords, "node") for n, *coords in grid], POI_ELEMENT_SCHEMA
        ),
    )
    all_files = list(tmp_path.rglob("*.parquet"))
    scanned_files = set()
    original_scan = KeyedTable._scan

    def record_scan(*args):
        df = original_scan(*args)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(KeyedTable, "_scan", record_scan)
    move_edit = 1, "node", 0, 2, "modify", None, None, 0.5, 1.5, None, None, None
    changed_df = store.apply(frame([move_edit], schemas.POI_CHANGES))
    assert_same_rows(changed_df, [("0", [], [], [0]), ("1", [0, 1], [0], [])])
    assert len(scanned_files) <= len(all_files) / 6


def test_interrupted_refresh_matches_full_rebuild_after_retry(
    spark, awkward_dir, tmp_path, monkeypatch
):
    changes = table(spark, awkward_dir, "poi_changes")
    store = IncrementalMatchStore(spark, tmp_path)
    store.load(*read_places_and_pois(spark, awkward_dir))
    inject_failure(monkeypatch, IncrementalPoiStore, "store")
    with pytest.raises(Interruption):
        store.apply(changes)
    store.apply(changes)
    assert_same_rows(
        store.read(), run_sql(streams_sql.STREAM_SILVER_UPSERT, awkward_dir)
    )

    mtimes_before = snapshot_mtimes(tmp_path)
    assert store.apply(changes).isEmpty()
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_load_and_apply_recover_from_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    changes = table(spark, awkward_dir, "poi_changes")
    store = IncrementalMatchStore(spark, tmp_path)
    inputs = read_places_and_pois(spark, awkward_dir)
    inject_failure(monkeypatch, store._poi_map, "replace")
    with pytest.raises(Interruption):
        store.load(*inputs)
    store.load(*inputs)
    inject_failure(monkeypatch, IncrementalMatchStore, "_affected_by")
    with pytest.raises(Interruption):
        store.apply(changes)
    store.apply(changes)
    assert_same_rows(
        store.read(), run_sql(streams_sql.STREAM_SILVER_UPSERT, awkward_dir)
    )


def test_hot_keys_are_detected_once_per_snapshot_and_stay_salted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "SMALL_INPUT_BYTES", -1)
    store = KeyedTable(spark, tmp_path, "id bigint", ["id"])
    lookup_keys = spark.range(1)
    for key_expr, expected_count in (("id", 1), ("0L", 120_000)):
        store.replace(spark.range(120_000).selectExpr(f"{key_expr} AS id"))
        for expected_scans in (2, 1):
            with shuffled(spark) as metrics:
                df = store.read(only=lookup_keys)
                assert df.count() == expected_count
            assert metrics.scanned == expected_scans * 120_000 + lookup_keys.count()
            assert ("_slice" in get_physical_plan(df)) == (expected_count > 1)


def test_edge_case_edits_are_applied_without_reading_matches(
    spark, frame, tmp_path, monkeypatch
):
    places = [("a", 1.0, 2.0), (" A", 3.0, 4.0), ("b", None, 2.0), (None, 1.0, 2.0)]
    pois = [
        (n, None, osm_id, 1.0, 2.0, "node")
        for n, osm_id in enumerate([1, 1, 2, 3, 4, 5, None])
    ]
    edits = [
        (1, "node", 1, 2, "modify", None, None, None, 2.0, None, None, None),
        (2, "node", 2, 2, "modify", None, None, float("nan"), 2.0, None, None, None),
        (3, "node", 3, 2, "delete", None, None, 1.0, 2.0, None, None, None),
        (4, "node", 4, 2, "modify", None, None, 9.0, 9.0, None, None, None),
        (5, "node", 6, 1, "create", None, None, 3.0, 4.0, None, None, None),
    ]
    store = IncrementalMatchStore(spark, tmp_path)
    inputs = (frame(places, PLACE_SCHEMA), frame(pois, POI_ELEMENT_SCHEMA))
    inject_failure(monkeypatch, store._place_map, "replace")
    with pytest.raises(Interruption):
        store.load(*inputs)
    store.load(*inputs)
    with monkeypatch.context() as patch:
        inject_failure(patch, store._matches, "read")
        for batch in (edits * 2, []):
            assert store.apply(frame(batch, schemas.POI_CHANGES), report=False) is None
    assert_same_rows(store.read(), [("A", [5, 6], False), ("B", [], False)])
