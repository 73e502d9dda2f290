"""Tests for approximate report error bounds and for profiling unreadable datasets."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from placeweave.operators import match_counts
from placeweave.queries import reports
from placeweave.queries import sql_parts as sql
from placeweave.reports.coverage import neighbourhood_profile
from placeweave.reports.datasets import profile_datasets
from placeweave.reports.tags import frequent_tags
from placeweave.reports.tile_sketches import estimate_tiles, sketch_tiles
from tests.helpers import (
    DEGREES_PER_METRE,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    shuffled,
    write_rows,
)

PLACE_SCHEMA = "gers_id string, lat double, lon double"
POI = "row_no bigint, osm_id bigint, lat double, lon double, amenity string, dog_friendly string"


def test_tile_sketches_are_exact_at_low_cardinality(spark, awkward_dir):
    expected_sql = f"""
        WITH {sql.PLACE_ROWS}
        SELECT coalesce(own, 'all') AS tile, count(*) AS row_count,
               count(DISTINCT gers_id) AS approx_gers_ids, count(DISTINCT osm_id) AS approx_osm_ids
        FROM (SELECT *, {sql.TILE}, tile_lat || '_' || tile_lon AS own
              FROM (FROM place_rows UNION ALL BY NAME FROM pois) WHERE {sql.ON_MAP})
        GROUP BY ROLLUP (own)"""
    assert_same_rows(
        reports.approx_tile_profile(spark, awkward_dir),
        run_sql(expected_sql, awkward_dir),
    )


def test_merged_sketches_deduplicate_ids_across_tiles(spark):
    df = spark.range(200_000).selectExpr(
        "id DIV 2 AS osm_id",
        "string(id DIV 2) AS gers_id",
        "double(id % 2) AS lat",
        "0d AS lon",
    )
    estimates = estimate_tiles(sketch_tiles(df, df)).collect()
    assert {row.tile for row in estimates} == {"0_0", "1_0", "all"}
    assert all(abs(count - 100_000) < 5_000 for row in estimates for count in row[2:])


def test_frequent_tags_are_exact_at_low_cardinality(spark, awkward_dir):
    expected_sql = """
        SELECT tag.key AS tag_key, tag.value AS tag_value, count(*) AS approx_count,
               sum(count(*)) OVER ()::BIGINT AS total_items
        FROM (SELECT unnest(map_entries(osm_tags)) AS tag FROM pois)
        WHERE tag.value != '' GROUP BY 1, 2"""
    assert_same_rows(
        reports.frequent_tag_values(spark, awkward_dir),
        run_sql(expected_sql, awkward_dir),
    )


def test_frequent_tags_finds_heavy_hitters_at_high_cardinality(spark):
    value_expr = "CASE WHEN id % 1000 = 0 THEN 'often' WHEN id % 2500 = 1 THEN 'rarely' ELSE hex(id) END"
    pois = spark.range(200_000).select(expr(f"map('name', {value_expr}) AS osm_tags"))
    (top_tag,) = frequent_tags(pois).collect()
    assert (top_tag.tag_value, top_tag.total_items) == ("often", 200_000)
    assert abs(top_tag.approx_count - 200) <= 100


def test_profile_counts_only_sql_nulls_and_reports_unreadable_datasets(
    spark, tmp_path, caplog
):
    # Synthetic file that is deliberately not valid Parquet.
    (tmp_path / "broken").write_text("no footer")
    rows = [(float("nan"), (None,)), (None, (1,)), (None, None)]
    write_rows(tmp_path / "sound", rows, "`odd.name` double, box struct<x:int>")
    paths = {name: str(tmp_path / name) for name in ("broken", "sound", "absent")}
    expected = [
        ("sound", "odd.name", 1, "double", 3, 2),
        ("sound", "box", 2, "struct<x:int>", 3, 1),
        *((name, *[None] * 5) for name in ("broken", "absent")),
    ]
    assert_same_rows(profile_datasets(spark, paths), expected)
    assert "cannot read broken" in caplog.text


@pytest.mark.parametrize("size", [300, 3_000], ids=["even", "hot cube"])
def test_neighbourhood_profile_shuffles_counts_once(spark, frame, several_tasks, size):
    places = frame(
        [(str(n), 10 + n * DEGREES_PER_METRE / 100, 10.0) for n in range(size)],
        PLACE_SCHEMA,
    )
    pois = frame(
        [
            (n, n, 10 + n * DEGREES_PER_METRE, 10.0, f"kind {n % 50}", "no")
            for n in range(100)
        ],
        POI,
    )
    with shuffled(spark) as metrics:
        profile = neighbourhood_profile(places, pois)
        assert_same_rows(profile, [(str(n), 100, 0, 50, "kind 0") for n in range(size)])
    assert 0 < metrics.rows < 1.5 * 50 * size
    exchanges = [
        node
        for node in get_physical_plan(profile).split("\n\n")
        if ") Exchange\n" in node
    ]
    assert exchanges and not any("_x#" in node for node in exchanges)


@pytest.mark.parametrize("crowd_size", [1_000, 3], ids=["pairs", "tree"])
def test_neighbourhood_profile_handles_invalid_and_duplicate_rows(
    frame, monkeypatch, crowd_size
):
    monkeypatch.setattr(match_counts, "CROWD_SIZE", crowd_size)
    origin = (10.0, 10.0)
    near = (10 + 400 * DEGREES_PER_METRE, 10.0)
    far = (20.0, 20.0)
    places = [
        ("a", *origin),
        ("A ", *origin),
        ("b", *origin),
        ("b", *near),
        ("b", *far),
        ("c", *far),
    ]
    places += [("d", None, 10.0), ("e", 30.0, 30.0), (None, *origin)]
    pois = [
        (1, 1, *far, "pub", None),
        (2, 1, *near, "cafe", " Yes"),
        (3, 1, *origin, "bar", "no"),
        (4, 2, *origin, "cafe", "no"),
        (5, 2, *origin, "bank", "yes"),
        (6, 3, *near, "", "1"),
        (7, 4, *near, None, None),
        (8, None, *origin, "zoo", "yes"),
        (9, 5, float("nan"), 10.0, "zoo", "yes"),
    ]
    expected = [("A", 4, 2, 1, "cafe"), ("B", 4, 1, 2, "cafe"), ("C", 1, 0, 1, "pub")]
    profile = neighbourhood_profile(frame(places, PLACE_SCHEMA), frame(pois, POI))
    assert_same_rows(profile, [*expected, ("D", 0, 0, 0, None), ("E", 0, 0, 0, None)])
