"""Tests for standardization and the silver and gold layers, using small hand-verifiable cases."""

from __future__ import annotations

import json
import math

import pytest

from placeweave import schemas
from placeweave.conflation.gold import build_gold
from placeweave.conflation.matches import OSM_ELEMENT_KEY
from placeweave.conflation.silver import build_silver
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.plans.publish import publish_gold, publish_silver
from placeweave.sources import layers
from tests.helpers import DEGREES_PER_METRE, assert_same_rows, to_tuples, write_rows

PLACE_SCHEMA = "gers_id string, lat double, lon double"
POI = "osm_id bigint, lat double, lon double"
MATCH_COLUMNS = ["gers_id", "osm_ids", "osm_amenities", "has_dog_friendly", "osm_tags"]


@pytest.mark.parametrize(
    ("standardize", "schema"),
    [(standardize_places, PLACE_SCHEMA), (standardize_pois, POI)],
)
def test_error_names_missing_required_column(frame, standardize, schema):
    df = frame([], schema)
    for column in df.columns:
        with pytest.raises(ValueError, match=f"'{column}'"):
            standardize(df.drop(column))


def test_standardize_places_casts_strings_and_keeps_out_of_range_coordinates(frame):
    rows = [(" café\t", "37", " -122.5 "), ("b", "100", "north")]
    standardized = standardize_places(
        frame(rows, "gers_id string, lat string, lon string")
    )
    expected = [("CAFÉ", 37.0, -122.5, "", ""), ("B", 100.0, None, "", "")]
    assert_same_rows(
        standardized.select("gers_id", "lat", "lon", "city", "theme"), expected
    )
    assert_same_rows(standardize_places(standardized), standardized)


@pytest.mark.parametrize(
    ("kind", "yes", "no"),
    [
        ("string", ["1", "TRUE", "  yes\xa0", "Y"], ["no", "0", "leashed", "", None]),
        ("boolean", [True], [False, None]),
    ],
)
def test_dog_friendly_flag_is_never_null(frame, kind, yes, no):
    rows = [(1, "37", "-122", flag) for flag in yes + no]
    pois = frame(rows, f"osm_id bigint, lat string, lon string, dog_friendly {kind}")
    result = to_tuples(standardize_pois(pois).select("lat", "dog_friendly"))
    assert result == [(37.0, True)] * len(yes) + [(37.0, False)] * len(no)


@pytest.mark.parametrize(
    ("kind", "tags"),
    [
        ("map<string,string>", {"addr:city": "Oakby"}),
        ("struct<`addr:city`:string,wifi:string>", ("Oakby", None)),
        ("string", '{"addr:city": "Oakby"}'),
    ],
)
def test_converts_tags_to_map(frame, kind, tags):
    pois = frame([(1, 0.0, 0.0, tags), (2, 0.0, 0.0, None)], f"{POI}, osm_tags {kind}")
    result = to_tuples(standardize_pois(pois).select("osm_tags"))
    assert result == [({"addr:city": "Oakby"},), (None,)]


def test_silver_uses_first_matching_row_per_poi(frame):
    places = [("a", 0.0, 0.0), (" A", 10.0, 0.0), ("far", 20.0, 0.0), (None, 0.0, 0.0)]
    pois = [
        (1, 7, 50.1 * DEGREES_PER_METRE, 0.0, "too far", "yes", {"name": "Beyond"}),
        (
            2,
            9,
            49.9 * DEGREES_PER_METRE,
            0.0,
            "cafe",
            "no",
            {"name": "Cup", "wifi": None},
        ),
        (3, 7, 0.0, 0.0, None, None, {"name": "Bench", "lit": ""}),
        (4, 9, 0.0, 0.0, "later state", "yes", {"name": "Mug"}),
        (5, 8, 10.0, 360.0, "cafe", None, {"name": "Cup"}),
        (6, None, 0.0, 0.0, "no id", "yes", None),
    ]
    attribute_schema = (
        "amenity string, dog_friendly string, osm_tags map<string,string>"
    )
    silver = build_silver(
        frame(places, PLACE_SCHEMA),
        frame(pois, f"row_no bigint, {POI}, {attribute_schema}"),
    )
    matched = (
        "A",
        [9, 7, 8],
        ["cafe", "cafe"],
        False,
        {"name": ["Cup", "Bench"], "lit": [""]},
    )
    unmatched = [(gers_id, [], [], False, None) for gers_id in ("FAR", None)]
    assert_same_rows(silver.select(MATCH_COLUMNS), [matched, matched, *unmatched])


def test_element_key_distinguishes_node_and_way_with_same_id(frame):
    rows = [(1, 0.0, 0.0, "node", "cafe"), (1, 0.0, 0.0, "way", "park")]
    inputs = frame([("a", 0.0, 0.0)], PLACE_SCHEMA), frame(
        rows, f"{POI}, osm_type string, amenity string"
    )
    assert build_silver(*inputs).first().osm_amenities == ["cafe"]
    assert build_silver(*inputs, poi_key=OSM_ELEMENT_KEY).first().osm_amenities == [
        "cafe",
        "park",
    ]


@pytest.mark.parametrize(
    ("places", "pois"), [([("A", 1.0, 2.0)], []), ([], [(1, 1.0, 2.0)])]
)
def test_silver_schema_is_stable_without_rows_or_optional_columns(frame, places, pois):
    silver = build_silver(frame(places, PLACE_SCHEMA), frame(pois, POI))
    assert silver.dtypes == frame([], schemas.SILVER).dtypes
    assert to_tuples(silver) == [
        (*row, None, None, "", "", [], [], False, None) for row in places
    ]


def test_gold_text_formatting(frame):
    cases = [
        (
            ("Cup", "", "cafe", " Oakby\t", ["cafe", "", "bench"], 37.0, -122.0),
            "Cup is a cafe in Oakby. It features cafe, bench and is located at "
            "(37.00000, -122.00000).",
        ),
        (
            ("Den", "places", "dog \n park", " ", [], 0.000025, -122.403125),
            "Den is a places dog park. It is located at (0.00002, -122.40312).",
        ),
        (
            (None, "base", None, None, None, None, -0.000001),
            " is a base . It is located at (0.00000, -0.00000).",
        ),
        (
            ("", None, None, None, [""], math.nan, -math.inf),
            " is a . It is located at (0.00000, -inf).",
        ),
    ]
    attribute_schema = "name string, theme string, category string, city string, osm_amenities array<string>"
    gold = build_gold(
        frame([row for row, _ in cases], f"{attribute_schema}, lat double, lon double")
    )
    assert [row.gold_text for row in gold.collect()] == [text for _, text in cases]


def test_publish_silver_reports_metrics_and_overwrites_output(spark, tmp_path):
    rows = [("a", 0.0, 0.0), ("A", 0.0, 0.0), ("b", 9.0, 0.0)]
    places = write_rows(tmp_path / "places", rows, PLACE_SCHEMA)
    pois = write_rows(
        tmp_path / "pois",
        [(1, 80 * DEGREES_PER_METRE, 0.0, "cafe")],
        f"{POI}, amenity string",
    )
    publish_silver(spark, places, pois, str(tmp_path / "silver"), report=False)
    published = publish_silver(
        spark, places, pois, str(tmp_path / "silver"), radius_m=100
    )
    assert_same_rows(published.rows.select("osm_ids"), [([1],), ([1],), ([],)])
    assert list(published.report.inputs.values()) == [3, 2, 1, 1]
    assert published.report.coverage["matched_pct"] == pytest.approx(200 / 3)
    assert published.report.coverage["matched_pois"] == 1
    assert published.report.top_amenities == {"cafe": 2}


def test_text_format_writes_silver_as_jsonl_with_nulls_and_gold_as_plain_text(
    spark, frame, tmp_path
):
    row = (
        None,
        math.inf,
        0.1,
        'A "b"\r\n🐾',
        None,
        "",
        "",
        [2**62 + 1],
        [],
        False,
        None,
    )
    silver = tmp_path / "venues.jsonl"
    gold = tmp_path / "venues.txt"
    for copies in (3, 2):
        layers.write_silver(frame([row] * copies, schemas.SILVER), str(silver), "text")
        publish_gold(spark, str(silver), str(gold), "text")

    def read_lines(output_dir) -> list[str]:
        return "".join(
            part.read_text("utf-8") for part in output_dir.glob("part-*")
        ).splitlines()

    stored = json.loads(read_lines(silver)[0], parse_constant=pytest.fail)
    assert (stored["gers_id"], stored["name"], stored["osm_ids"]) == (
        None,
        row[3],
        [2**62 + 1],
    )
    assert read_lines(gold) == ['A "b"  🐾 is a . It is located at (inf, 0.10000).'] * 2
