"""Test the repair and rebuild reports against hand-computed expected rows."""

from __future__ import annotations

from placeweave import schemas
from placeweave.conflation.positions import offsets_by_tile, propose_repairs
from placeweave.plans.poi_updates import find_stale_tiles
from placeweave.queries.data import read_current_places, table
from tests.helpers import DEGREES_PER_METRE, assert_same_rows

NAMED_POINT_SCHEMA = "name string, lat double, lon double"


def test_swapped_and_unwrapped_coordinates_are_repaired(frame):
    places = [("fine", 10.0, 20.0), ("swapped", 20.0, 10.0)]
    places += [("east", 5.0, 350.0), ("lone", 1.0, 2.0)]
    actual = propose_repairs(
        frame(places, "gers_id string, lat double, lon double"),
        frame([("a", 10.0, 20.0), ("b", 10.001, 20.0)], NAMED_POINT_SCHEMA),
    )
    expected = [
        ("swapped", 20.0, 10.0, "swapped", 10.0, 20.0, 2),
        ("east", 5.0, 350.0, "wrapped", 5.0, -10.0, 0),
    ]
    assert_same_rows(actual, expected)


def test_moved_poi_invalidates_tiles_around_old_and_new_positions(frame):
    places = [("old", 0.9999, 0.5), ("old too", 1.0001, 0.5), ("aside", 1.5, 0.5)]
    places += [("new", 5.5, 5.5), ("elsewhere", 9.5, 9.5)]
    pois = [("node", 1, "moved", 1.0, 0.5), ("way", 1, "still", 9.5, 9.5)]
    move_event = 1, "node", 1, 2, "modify", None, None, 5.5, 5.5, None, None, None
    actual = find_stale_tiles(
        frame(places, NAMED_POINT_SCHEMA),
        frame(pois, f"osm_type string, osm_id bigint, {NAMED_POINT_SCHEMA}"),
        frame([move_event], schemas.POI_CHANGES),
    )
    assert_same_rows(actual, [(0, 0, 1, 1), (1, 0, 2, 1), (5, 5, 1, 1)])


def test_offsets_ignore_outliers_and_include_every_tile(frame):
    shifts = {"a": 79, "b": 80, "c": 5_000}
    places = [(name, name, 0.5, 0.5) for name in shifts] + [("branch", "a", 7.5, 7.5)]
    pois = [
        (n, name, 0.5 + shifts[name] * DEGREES_PER_METRE, 0.5)
        for n, name in enumerate(shifts)
    ]
    actual = offsets_by_tile(
        frame(places, f"id string, {NAMED_POINT_SCHEMA}"),
        frame(pois, f"row_no long, {NAMED_POINT_SCHEMA}"),
    )
    assert_same_rows(actual, [(0, 0, 3, 80.0, 0.0, 80.0), (7, 7, 0, None, None, None)])


def test_offset_beyond_match_radius_is_measured_accurately(spark, data_dir):
    pois = table(spark, data_dir, "pois")
    shifted_pois = pois.withColumn("lat", pois.lat + 80 * DEGREES_PER_METRE)
    tiles = offsets_by_tile(read_current_places(spark, data_dir), shifted_pois).filter(
        "pair_count >= 50"
    )
    offsets = [tile.north_m for tile in tiles.collect()]
    assert offsets and all(abs(north_m - 80) <= 2 for north_m in offsets)
