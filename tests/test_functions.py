"""Test column functions against published values and pure Python references."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit

from placeweave.functions import geo, hexagons, text
from placeweave.functions.box import BoundingBox
from placeweave.functions.strict_json import with_parsed_json
from tests.helpers import get_physical_plan, to_tuples

POINT_SCHEMA = "lat double, lon double"


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


def test_bbox_is_parsed_as_south_west_north_east():
    assert BoundingBox.parse(" 37.2, -122.52,3.782e1 ,-122.35") == BoundingBox(
        37.2, -122.52, 37.82, -122.35
    )


@pytest.mark.parametrize(
    "written", ["", "1,2,3", "1;2;3;4", "nan,0,1,1", "2,0,1,1", "0,2,1,1"]
)
def test_malformed_or_inverted_bbox_is_rejected(written):
    with pytest.raises(ValueError, match="box"):
        BoundingBox.parse(written)


def test_midpoint_filter_is_inclusive_and_pushed_down(frame):
    boxes = {
        "on the corner": (0.0, 2.0, 0.0, 2.0),
        "corners reversed": (5.0, -2.0, 1.0, 2.0),
        "only overlapping": (1.0, 9.0, 1.0, 2.0),
        "not a number": (1.0, math.nan, 1.0, 2.0),
        "missing": None,
    }
    bbox_fields = ",".join(f"{field}:double" for field in geo.BBOX_FIELDS)
    df = frame(boxes.items(), f"id string, bbox struct<{bbox_fields}>")
    filtered_df = df.filter(BoundingBox(1, 1, 2, 2).contains_midpoint())
    assert values(filtered_df, "id") == ["on the corner", "corners reversed"]
    assert "GreaterThanOrEqual(bbox.xmin,1.0)" in get_physical_plan(filtered_df)


def test_id_and_name_normalization_is_unicode_aware_and_locale_independent(
    spark, frame
):
    df = frame(
        [("\u3000 café\xa0\n",), ("Iris \t  inn",), (" ",), (None,)], "text string"
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert values(df, text.normalize_id("text")) == [
            "CAFÉ",
            "IRIS \t  INN",
            "",
            None,
        ]
        assert values(df, text.normalize_name("text")) == ["café", "iris inn", "", None]
    finally:
        locale.setDefault(original_locale)


def test_distance_wraps_longitude_and_is_null_for_missing_coordinates(frame):
    quarter_circle_m = math.pi / 2 * geo.EARTH_RADIUS_M
    points = [(90.0, 33.0), (0.0, 180.0), (0.0, 360.0), (math.nan, 0.0), (0.0, None)]
    df = frame(points, POINT_SCHEMA).withColumn("zero", lit(0.0))
    distances = values(df, geo.distance_or_null("lat", "lon", "zero", "zero"))
    assert distances == pytest.approx(
        [quarter_circle_m, 2 * quarter_circle_m, 0, None, None], abs=1e-6
    )


def test_geohash_matches_published_values(frame):
    expected = {
        (57.64911, 10.40744): "u4pruydqq",
        (0.0, 0.0): "s00000000",
        (-1e-300, -1e-300): "7zzzzzzzz",
        (90.0, 180.0): "zzzzzzzzz",
        (-90.0, -180.0): "000000000",
        (0.0, 180.5): None,
    }
    assert values(frame(expected, POINT_SCHEMA), geo.geohash(9)) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("point", "resolution", "cell"),
    [
        ((37.7752702151959, -122.418307270836), 9, "8928308280fffff"),
        ((37.7752702151959, -122.418307270836), 8, "8828308281fffff"),
        ((37.3615593, -122.0553238), 7, "87283472bffffff"),
        ((37.3615593, -122.0553238), 5, "85283473fffffff"),
        ((40.689167, -74.044444), 10, "8a2a1072b59ffff"),
        ((0.0, 0.0), 0, "8075fffffffffff"),
    ],
)
def test_hex_cell_matches_published_values(frame, point, resolution, cell):
    assert values(frame([point], POINT_SCHEMA), hexagons.hex_cell(resolution)) == [cell]


def test_hex_cells_tile_the_globe_with_twelve_pentagons(frame):
    rng = random.Random(1)
    points = [
        (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        for _ in range(20_000)
    ]
    cells_df = frame(points, POINT_SCHEMA).select(
        hexagons.hex_cell(1), hexagons.hex_neighbours(1)
    )
    rings = to_tuples(cells_df.distinct())
    neighbours = dict(rings)
    assert len(rings) == len(neighbours) == 2 + 120 * 7
    assert sum(len(ring) == 5 for ring in neighbours.values()) == 12
    assert all(
        cell in neighbours[neighbour]
        for cell, ring in neighbours.items()
        for neighbour in ring
    )


def test_only_a_complete_json_object_is_parsed(frame):
    # The malformed inputs are synthetic.
    malformed = [
        '{"a": "b"',
        '{"a": "b"} x',
        "{'a': 'b'}",
        '{"a": "b"},{}',
        "[]",
        "null",
        "",
        None,
    ]
    df = frame([(body,) for body in [' {"a": "\\u00e9"}\n', *malformed]], "body string")
    parsed_df = with_parsed_json(df, "body", "map<string,string>", "parsed")
    assert values(parsed_df, "parsed") == [{"a": "é"}, *[None] * len(malformed)]
