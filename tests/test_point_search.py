"""Test proximity searches against brute force, using small regions to exercise boundaries."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import rand

from placeweave.operators import point_search
from placeweave.operators.diameter import compute_diameters
from placeweave.operators.least_distance import with_min_distance
from placeweave.operators.neighbours import (
    least_nearby,
    build_proximity_edges,
    sum_nearby,
)
from placeweave.operators.spreading import propagate_labels
from tests.helpers import (
    DEGREES_PER_METRE,
    assert_same_rows,
    connected_components,
    haversine,
    to_tuples,
)
from tests.points import generate_points

POINTS = "a int, lat double, lon double"
TARGETS = "b int, lat double, lon double"


@pytest.fixture
def small_regions(monkeypatch):
    monkeypatch.setattr(point_search, "TARGETS_PER_REGION", 16)
    monkeypatch.setattr(point_search, "SAMPLE_BITS", 2)
    monkeypatch.setattr(point_search, "POINTS_AT_ONCE", 20)


def with_hot_key(points: list[tuple], num_keys: int) -> list[tuple]:
    return [
        (point_id % num_keys if point_id % 3 else 0, *coords)
        for point_id, *coords in points
    ]


@pytest.mark.parametrize(
    ("operator", "summary"), [(sum_nearby, sum), (least_nearby, min)]
)
def test_aggregates_targets_within_radius(frame, small_regions, operator, summary):
    points = generate_points(400, 3)
    targets = generate_points(400, 4)
    neighbours = {
        a: [b for b, *coords_b in targets if haversine(*coords_a, *coords_b) <= 100]
        for a, *coords_a in points
    }
    actual = operator(frame(points, POINTS), frame(targets, TARGETS), 100, "b")
    assert_same_rows(
        actual.select("a", "b"),
        [(a, summary(ids)) for a, ids in neighbours.items() if ids],
    )


def test_proximity_edges_preserve_connected_components_per_group(frame, small_regions):
    points = [
        (a, lat, lon, f"name {a % 9 if a % 2 else 0}")
        for a, lat, lon in generate_points(700, 5)
    ]
    pairs = (
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if left[3] == right[3] and haversine(*left[1:3], *right[1:3]) <= 60
    )
    df = frame(points, f"{POINTS}, name string")
    assert connected_components(
        to_tuples(build_proximity_edges(df, df, 60, "a", on="name"))
    ) == connected_components(pairs)


def test_labels_propagate_along_chain_and_ties_resolve_to_smallest_label(
    frame, small_regions
):
    seeds = {0: (0, "é"), 60: (0, "z")}
    chain = [
        (step * 90 * DEGREES_PER_METRE, 180.0, *seeds.get(step, (None, None)))
        for step in range(61)
    ]
    unreachable = [(50.0, lon, None, None) for lon in (0.0, DEGREES_PER_METRE)]
    df = frame(chain + unreachable, "lat double, lon double, hops int, label string")
    expected = [
        (*point[:2], *min((step, "é"), (60 - step, "z")))
        for step, point in enumerate(chain)
    ]
    assert_same_rows(propagate_labels(df, 100), expected + unreachable)


def test_dense_cluster_avoids_quadratic_pair_expansion(spark):
    size = 40_000
    cluster_df = spark.range(size).select(
        "id",
        *(
            (rand(seed) * 10 * DEGREES_PER_METRE).alias(axis)
            for seed, axis in enumerate(["lat", "lon"])
        ),
    )
    neighbour_counts = sum_nearby(
        cluster_df, cluster_df.selectExpr("lat", "lon", "1L AS rows"), 50, "rows"
    )
    assert to_tuples(neighbour_counts.groupBy("rows").count()) == [(size, size)]
    assert build_proximity_edges(cluster_df, cluster_df, 50, "id").count() < 30 * size


def test_min_distance_handles_skewed_keys(frame):
    left = with_hot_key(generate_points(150, 6), 40)
    right = with_hot_key(generate_points(210, 7), 40)
    pairs = [(a, b) for a in range(42) for b in range(42) if a * b % 11 == 0]

    def get_expected_distance(a: int, b: int) -> float | None:
        left_points = [point for key, *point in left if key == a]
        distances = (
            haversine(*point, *target)
            for key, *target in right
            if key == b
            for point in left_points
        )
        distance = min(distances, default=math.inf)
        return pytest.approx(distance, abs=0.002) if distance < math.inf else None

    join_args = frame(left, POINTS), "a", frame(right, TARGETS), "b"
    actual = with_min_distance(frame(pairs, "a int, b int"), *join_args)
    assert sorted(to_tuples(actual)) == [
        (a, b, get_expected_distance(a, b)) for a, b in pairs
    ]


def test_diameters_of_small_and_large_groups(frame):
    rng = random.Random(8)
    group_specs = {1: (1, 0), 2: (5, 0), 3: (7, 50), 4: (33, 1e-3), 5: (300, 60)}
    groups = {
        key: [
            (rng.uniform(-spread, spread), 180 + rng.uniform(-spread, spread))
            for _ in range(size)
        ]
        for key, (size, spread) in group_specs.items()
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    expected = [
        (
            key,
            max(
                haversine(*coords_a, *coords_b)
                for coords_a in points
                for coords_b in points
            ),
        )
        for key, points in groups.items()
    ]
    invalid_rows = [(1, None, 0.0), (6, math.nan, 0.0)]
    assert_same_rows(
        compute_diameters(frame(rows + invalid_rows, POINTS), "a"), expected
    )
