"""Scalability tests on dense clusters and coincident points with too many pairs to enumerate."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, format_string

from placeweave.conflation.resolution import match_one_to_one
from placeweave.reports.coverage import coverage, top_amenities
from placeweave.sources.scratch import checkpoint
from tests.helpers import DEGREES_PER_METRE, assert_same_rows

SIZE = 20_000


@pytest.fixture
def crowd(spark):
    """Return a factory for points within a square of the given side length, usable as places or POIs."""

    def make_cluster(side_m: float):
        lat, lon = (
            f"pmod(hash(id, {n}), 10000) / 10000 * {side_m * DEGREES_PER_METRE}d"
            for n in (1, 2)
        )
        columns = {
            "gers_id": format_string("%05d", "id"),
            "osm_id": col("id"),
            "row_no": col("id"),
            "amenity": expr("IF(id % 4 = 0, 'bar', 'cafe')"),
            "lat": expr(lat),
            "lon": expr(lon),
        }
        return checkpoint(spark.range(SIZE).withColumns(columns))

    return make_cluster


def test_counts_dense_cluster_matches_without_enumerating_pairs(crowd):
    points = crowd(20)
    result = coverage(points, points).select(
        "matched_rows", "mean_matches", "matched_pois"
    )
    assert_same_rows(result, [(SIZE, float(SIZE), SIZE)])
    expected_amenities = [
        (1, "cafe", SIZE * SIZE * 3 // 4),
        (2, "bar", SIZE * SIZE // 4),
    ]
    assert_same_rows(top_amenities(points, points), expected_amenities)


def test_coincident_points_match_one_to_one_in_id_order(crowd):
    points = crowd(0)
    assert_same_rows(
        match_one_to_one(points, points), [(f"{n:05d}", n, 0.0) for n in range(SIZE)]
    )
