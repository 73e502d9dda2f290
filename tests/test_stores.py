"""Tests for table storage: atomic updates, scratch space and layouts that enable file pruning."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pytest

from placeweave.functions.box import DEFAULT_BBOX
from placeweave.queries import spatial
from placeweave.queries.data import read_places_and_pois, table
from placeweave.sources import files, layers
from placeweave.sources.point_table import PointTable
from placeweave.sources.scratch import checkpoint, temporary_pins
from placeweave.sources.tables import AppendTable, KeyedTable
from placeweave.spatial import ordered_store, tiles
from tests.helpers import (
    Interruption,
    assert_same_rows,
    inject_failure,
    to_tuples,
    snapshot_mtimes,
)

ENTRY_SCHEMA = "key int, value string"


def test_append_is_idempotent_per_label(spark, frame, tmp_path):
    store = AppendTable(spark, tmp_path, ENTRY_SCHEMA)
    assert to_tuples(store.read()) == []
    for label, key in (("first", 1), ("second", 2), ("second", 3)):
        store.append(frame([(key, label)], ENTRY_SCHEMA), label)
    assert_same_rows(store.read(), [(1, "first"), (2, "second")])
    assert_same_rows(store.read(before="second"), [(1, "first")])


def test_appends_are_compacted_and_earlier_versions_stay_readable(
    spark, frame, tmp_path
):
    rows = [(key, f"step{key}") for key in range(5)]
    for row in rows:
        AppendTable(spark, tmp_path, ENTRY_SCHEMA, merge_every=2).append(
            frame([row], ENTRY_SCHEMA), row[1]
        )
    store = AppendTable(spark, tmp_path, ENTRY_SCHEMA, merge_every=2)
    store.append(frame([(9, "again")], ENTRY_SCHEMA), "step1")
    assert_same_rows(store.read(), rows)
    assert len(store.read().inputFiles()) == 2
    assert_same_rows(store.read(before="step3"), rows[:3])
    assert store.labels() == [label for _, label in rows]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, frame, tmp_path, monkeypatch
):
    rows = [(1, "a"), (2, "b"), (3, "c")]
    store = AppendTable(spark, tmp_path, ENTRY_SCHEMA, merge_every=2)
    store.append(frame(rows[:1], ENTRY_SCHEMA), "a")
    inject_failure(monkeypatch, files, "write_note", call_no=2)
    with pytest.raises(Interruption):
        store.append(frame(rows[1:2], ENTRY_SCHEMA), "b")
    assert_same_rows(store.read(), rows[:2])
    store.append(frame(rows[2:], ENTRY_SCHEMA), "c")
    assert_same_rows(store.read(), rows)
    assert len(store.read().inputFiles()) == 1


@pytest.mark.parametrize("bucket_by", [[], ["key"]])
@pytest.mark.parametrize("max_upserts", [2, 50])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, frame, tmp_path, max_upserts, bucket_by
):
    store = KeyedTable(
        spark, tmp_path, ENTRY_SCHEMA, ["key"], max_upserts, bucket_by=bucket_by
    )
    store.replace(
        frame([(1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")], ENTRY_SCHEMA)
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    store.upsert(
        frame([(1, "c"), (4, "c")], ENTRY_SCHEMA), remove=frame([(2,), (3,)], "key int")
    )
    store.upsert(frame([(2, "d"), (2, "e")], ENTRY_SCHEMA))
    store.upsert(frame([(4, "f")], ENTRY_SCHEMA))
    assert_same_rows(
        store.read(), [(1, "c"), (2, "d"), (2, "e"), (4, "f"), (None, "a")]
    )
    assert_same_rows(store.read(only=frame([(3,), (4,)], "key int")), [(4, "f")])
    assert mtimes_before.items() <= snapshot_mtimes(tmp_path).items()
    assert len(store.superseded_files()) == (3 if max_upserts == 2 else 0)


def test_moved_point_is_found_only_at_new_position(spark, frame, tmp_path):
    schema = "key int, lat double, lon double"
    rows = [(1, 0.0, 179.9999), (2, 0.0, -179.9999), (3, None, 5.0)]
    moved = [(1, 40.0, 40.0)]
    store = PointTable(spark, tmp_path, schema, ["key"], radius_m=50)
    store.replace(frame(rows, schema))
    store.upsert(frame(moved, schema), remove=frame(moved, schema))
    assert_same_rows(store.around(frame(rows[:1], schema)), rows[1:2])
    assert_same_rows(store.around(frame(moved, schema)), moved)


def test_interrupted_upsert_preserves_existing_rows(
    spark, frame, tmp_path, monkeypatch
):
    store = KeyedTable(spark, tmp_path, ENTRY_SCHEMA, ["key"])
    store.replace(frame([(1, "old")], ENTRY_SCHEMA))
    inject_failure(monkeypatch, files, "write_note")
    with pytest.raises(Interruption):
        store.upsert(frame([(1, "lost")], ENTRY_SCHEMA), "step")
    assert to_tuples(store.read()) == [(1, "old")]
    store.upsert(frame([(1, "new")], ENTRY_SCHEMA), "step")
    assert to_tuples(store.read()) == [(1, "new")]


def test_checkpoints_use_configured_dir_and_temporary_ones_are_removed(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    retained_path = get_first_input_file(checkpoint(spark.range(3)))
    with temporary_pins(spark):
        temporary_path = get_first_input_file(checkpoint(spark.range(3)))
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_path.exists() and not temporary_path.exists()


def test_cleanup_preserves_preexisting_directory(spark, tmp_path):
    outputs = files.TemporaryOutputs(spark)
    outputs.claim(str(tmp_path))
    outputs.remove()
    assert tmp_path.exists()


def test_write_parquet_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "places.parquet").write_text("somebody's input")
    with pytest.raises(ValueError, match="not an earlier output"):
        layers.write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "places.parquet").exists()


def test_ordered_files_are_balanced_disjoint_and_pruned_by_bbox(
    spark, data_dir, tmp_path
):
    places = table(spark, data_dir, "places")
    ordered_store.write_ordered(places, str(tmp_path), file_count=16)
    index = (
        spark.read.parquet(str(tmp_path / "index")).orderBy("first_geohash").collect()
    )
    assert all(prev.last_geohash < curr.first_geohash for prev, curr in pairwise(index))
    row_counts = [entry.row_count for entry in index]
    assert sum(row_counts) == places.count() and max(row_counts) < 2 * min(row_counts)

    bbox_df = ordered_store.read_box(spark, str(tmp_path), DEFAULT_BBOX)
    assert len(bbox_df.inputFiles()) <= len(index) / 2
    assert_same_rows(
        bbox_df.drop("geohash"), places.filter(DEFAULT_BBOX.contains_point())
    )


def test_only_oversized_geohashes_are_split_across_files(spark, frame, tmp_path):
    latitudes = (
        [None] * 95 + [1.0] * 100 + [2.0] * 400 + [n / 50 + 0.01 for n in range(205)]
    )
    rows = [(str(n), lat, 5.0) for n, lat in enumerate(latitudes)]
    places = frame(rows, "gers_id string, lat double, lon double")
    written_df = ordered_store.write_ordered(places, str(tmp_path), file_count=8)
    counts_df = written_df.groupBy("lat", "_metadata.file_name").count()
    assert_same_rows(
        counts_df.groupBy("lat").count().filter("count > 1").drop("count"), [(2.0,)]
    )
    assert max(row["count"] for row in counts_df.collect()) < 150


def test_read_tile_scans_one_partition_and_includes_border_rows(spark, frame, tmp_path):
    rows = [(1, 10.5, -179.5), (2, 10.9999, 179.9999), (3, 10.5, 179.9)]
    tiles.store_pois_by_tile(
        frame(rows, "row_no long, lat double, lon double"), str(tmp_path)
    )
    tile_df = tiles.read_tile(spark, str(tmp_path), 10.2, -179.2)
    assert_same_rows(tile_df.select("row_no", "is_home"), [(1, True), (2, False)])
    assert all("tile_lat=10/tile_lon=-180/" in path for path in tile_df.inputFiles())


def test_hex_cell_index_preserves_all_rows(spark, awkward_dir):
    indexed_rows = spatial.hex_cell_index(spark, awkward_dir).collect()
    assert len(indexed_rows) == sum(
        df.count() for df in read_places_and_pois(spark, awkward_dir)
    )
    for row in indexed_rows:
        if (
            None not in (row.lat, row.lon)
            and abs(row.lat) <= 90
            and abs(row.lon) <= 180
        ):
            assert (row.cell[:2], row.tile_cell[:2], len(row.neighbours)) == (
                "88",
                "83",
                6,
            )
            assert row.cell not in row.neighbours
        else:
            assert (row.cell, row.neighbours, row.tile_cell) == (None, None, None)
