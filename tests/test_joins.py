"""Test spatial joins, skew joins and ranking against brute-force results and with hot keys."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from placeweave.conflation.matches import find_radius_matches
from placeweave.operators import ranking, skew
from placeweave.operators.box_join import box_join
from placeweave.operators.radius_join import filter_to_extent, in_vicinity, radius_join
from placeweave.operators.ranking import top_n_per_group, with_row_number
from tests.helpers import assert_same_rows, haversine, get_physical_plan, to_tuples
from tests.points import generate_points

LEFT = "a int, lat double, lon double"
RIGHT = "b int, lat double, lon double"


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("radius_m", [0.001, 50, 5_000, 25_000_000])
def test_radius_join_finds_each_pair_once(frame, radius_m):
    left = generate_points(250, 1)
    right = generate_points(250, 2)
    distances = (
        (a, b, haversine(*coords_a, *coords_b))
        for a, *coords_a in left
        for b, *coords_b in right
    )
    expected = sorted((a, b) for a, b, distance in distances if distance <= radius_m)
    actual = radius_join(frame(left, LEFT), frame(right, RIGHT), radius_m)
    assert sorted(to_tuples(actual.select("a", "b"))) == expected


@pytest.mark.parametrize("radius_m", [-1, math.nan, math.inf])
def test_radius_join_rejects_negative_or_non_finite_radius(frame, radius_m):
    with pytest.raises(ValueError, match="radius"):
        radius_join(frame([], LEFT), frame([], RIGHT), radius_m)


def test_vicinity_filter_keeps_all_rows_within_radius(frame):
    rows = generate_points(400, 3)
    batch = generate_points(5, 4)
    actual_ids = {
        row.a
        for row in in_vicinity(frame(rows, LEFT), frame(batch, RIGHT), 50).collect()
    }
    required_ids = {
        a
        for a, *coords in rows
        for _, *target in batch
        if haversine(*coords, *target) <= 50
    }
    assert (
        required_ids and required_ids <= actual_ids and len(actual_ids) < len(rows) / 2
    )


@pytest.mark.parametrize(
    "point", [(37.5, 237.6), (-17.0, 180.0), (90.0001, 5.0), (None, 0.0)]
)
def test_extent_filter_keeps_all_rows_within_radius_and_is_pushed_down(frame, point):
    rows = generate_points(400, 3)
    filtered_df = filter_to_extent(frame(rows, LEFT), frame([(0, *point)], RIGHT), 100)
    actual_ids = {row.a for row in filtered_df.collect()}
    assert {a for a, *coords in rows if haversine(*coords, *point) <= 100} <= actual_ids
    assert actual_ids <= {a for a, *coords in rows if haversine(*coords, *point) <= 200}
    assert not actual_ids or "GreaterThanOrEqual(lat," in get_physical_plan(filtered_df)


def test_both_sides_are_deduplicated_before_join(spark):
    duplicates = spark.range(300_000).selectExpr(
        "id AS row_no", "37d AS lat", "-122d AS lon"
    )
    places = duplicates.withColumn("gers_id", lit("A"))
    pois = duplicates.withColumn("osm_id", lit(1))
    assert to_tuples(find_radius_matches(places, pois)) == [("A", 1, 0, 0.0)]


def test_matching_reads_only_id_and_coordinate_columns(spark, awkward_dir):
    inputs = (
        spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        for name in ("places", "pois")
    )
    plan = get_physical_plan(find_radius_matches(*inputs))
    assert "ReadSchema: struct<gers_id:string,lat:double,lon:double>" in plan
    assert (
        "ReadSchema: struct<row_no:bigint,osm_id:bigint,lat:double,lon:double>" in plan
    )
    assert "Python" not in plan


def test_balanced_join_distributes_hot_key_and_keeps_all_pairs(frame):
    left = frame(
        [(max(n - 200, 0), n) for n in range(260)] + [(None, 0)], "key int, a int"
    )
    right = frame(
        [(max(n - 100, 0), n % 90) for n in range(140)] + [(None, 0)], "key long, b int"
    )
    joined = skew.balanced_join(left, right, ["key"], block_rows=10)
    assert_same_rows(joined, left.join(right, "key"))
    assert max_partition_fraction(joined) < 0.5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_equals_a_plain_join(spark, frame, monkeypatch, how):
    monkeypatch.setattr(skew, "_needs_no_splitting", lambda *_: False)
    df = spark.range(0, 300, 1, 6).selectExpr(
        "array(0, NULL, id)[int(id % 3)] AS key", "id"
    )
    lookup_df = frame(
        [(0, "hot"), (0, "too"), (2, "calm"), (None, "no")], "key int, value string"
    )
    expected = df.join(lookup_df, "key", how)
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], how, block_rows=20), expected
    )


def test_semi_and_anti_join_split_matched_and_unmatched_rows(frame):
    left = frame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, value string")
    right = frame([(1, "x"), (1, "y"), (None, "z")], "key int, value string")
    assert_same_rows(skew.semi_join(left, right, ["key"]), [(1, "a"), (1, "a")])
    assert_same_rows(skew.anti_join(left, right, ["key"]), [(2, "b"), (None, "c")])


@pytest.mark.parametrize("are_few", [True, False])
def test_box_join_handles_boxes_of_every_size(frame, monkeypatch, are_few):
    monkeypatch.setattr(
        "placeweave.operators.box_join.fits_broadcast", lambda _: are_few
    )
    rng = random.Random(5)
    points = generate_points(300, 6)
    valid_points = [(a, y, x) for a, y, x in points if haversine(y, x, 0, 0) < math.inf]
    sizes = [0, 1e-4, 0.01, 3, 400, -1]
    boxes = [
        (b, y, x, y + rng.choice(sizes), x + rng.choice(sizes))
        for b, y, x in valid_points[:80]
    ]
    expected = [
        (a, b)
        for a, lat, lon in valid_points
        for b, south, west, north, east in boxes
        if south <= lat <= north and west <= lon <= east
    ]
    schema = "b int, south double, west double, north double, east double"
    assert_same_rows(
        box_join(frame(points, LEFT), frame(boxes, schema)).select("a", "b"), expected
    )


def test_rows_are_numbered_across_partitions(spark, several_tasks):
    df = spark.range(3_000).selectExpr(
        "-id AS value", "array(7, 7, NULL)[int(id % 3)] AS key"
    )
    expected = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY value) AS rank_no",
        "count(*) OVER (PARTITION BY key) AS group_size",
    )
    assert_same_rows(with_row_number(df, ["key"], ["value"]), expected)


@pytest.mark.parametrize("count", [0, 3, 1_200])
def test_top_n_per_group(spark, count):
    df = spark.range(3_000).selectExpr("id", "id % 2 AS key")
    expected = [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * count)]
    assert_same_rows(top_n_per_group(df, ["key"], ["id"], count), expected)


def test_smallest_n_per_group_handles_varied_group_sizes_and_duplicates(
    frame, monkeypatch
):
    monkeypatch.setattr(ranking, "MAP_SIDE_LIMIT", 10)
    monkeypatch.setattr(ranking, "is_small", lambda _: False)
    groups = {None: range(900), 1: range(40), 2: range(5), 3: [0] * 20 + [1] * 200}
    rows = [
        (key, value) for key, values in groups.items() for value in reversed(values)
    ]
    actual = ranking.smallest_n_per_group(
        frame(rows, "key int, value int"), ["key"], ["value"], 35
    )
    assert_same_rows(
        actual,
        [(key, value) for key, values in groups.items() for value in values[:35]],
    )
