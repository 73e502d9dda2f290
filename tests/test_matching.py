"""Test matching queries that SQL cannot express against brute-force Python references."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from placeweave.queries import matching, reports
from tests.helpers import (
    assert_same_rows,
    greedy_match,
    haversine,
    jaro_winkler,
    read_rows,
)


def normalize_text(text: str | None) -> str:
    return " ".join((text or "").lower().split())


@cache
def edit_distance(left: str, right: str) -> int:
    costs = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def trigram_cosine(left: str, right: str) -> float:
    a, b = (
        Counter(text[i : i + 3] for i in range(len(text) - 2)) for text in (left, right)
    )
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        sum(a[trigram] * b[trigram] for trigram in a) / norm_product
        if norm_product
        else 0.0
    )


@pytest.fixture(scope="module")
def row_pairs(awkward_dir):
    """Return a function yielding (ids, distance, place, poi) within a radius, in POI order."""
    places = [
        row for row in read_rows(awkward_dir, "places") if row["gers_id"] is not None
    ]
    pois = [row for row in read_rows(awkward_dir, "pois") if row["osm_id"] is not None]

    def iter_pairs_within(radius_m: float):
        for poi in sorted(pois, key=lambda row: row["row_no"]):
            for place in places:
                distance = haversine(place["lat"], place["lon"], poi["lat"], poi["lon"])
                if distance <= radius_m:
                    yield (
                        place["gers_id"].strip().upper(),
                        poi["osm_id"],
                    ), distance, place, poi

    return iter_pairs_within


@pytest.fixture(scope="module")
def least_distances(row_pairs) -> dict[tuple, float]:
    farthest_first = sorted(row_pairs(50), key=lambda pair: -pair[1])
    return {ids: distance for ids, distance, _, _ in farthest_first}


def test_name_matches(spark, awkward_dir, row_pairs):
    similarity = cache(jaro_winkler)
    matches = defaultdict(list)
    for ids, distance, place, poi in row_pairs(500):
        score = similarity(normalize_text(place["name"]), normalize_text(poi["name"]))
        if round(score, 9) >= 0.75:
            matches[ids].append((score, distance))
    expected = [
        (*ids, max(score for score, _ in rows), min(distance for _, distance in rows))
        for ids, rows in matches.items()
    ]
    assert any(score < 1 for _, _, score, _ in expected)
    assert_same_rows(matching.name_matches(spark, awkward_dir), expected)


def test_name_similarity_scores(spark, awkward_dir, row_pairs):
    name_pairs = {
        (ids, (normalize_text(a["name"]), normalize_text(b["name"])))
        for ids, _, a, b in row_pairs(50)
    }
    expected = [
        (*ids, *names, edit_distance(*names), trigram_cosine(*names))
        for ids, names in name_pairs
        if all(names)
    ]
    assert_same_rows(matching.name_similarity_scores(spark, awkward_dir), expected)


def test_address_matches(spark, awkward_dir, row_pairs):
    best_scores = defaultdict(float)
    for ids, _, place, poi in row_pairs(500):
        number, _, street = (
            normalize_text(place["address"]).partition(",")[0].partition(" ")
        )
        tags = poi["osm_tags"] or {}
        score = jaro_winkler(street.strip(), normalize_text(tags.get("addr:street")))
        if (
            number
            and number == normalize_text(tags.get("addr:housenumber"))
            and round(score, 9) >= 0.75
        ):
            best_scores[*ids, number] = max(best_scores[*ids, number], score)
    assert best_scores
    expected = [(*key, score) for key, score in best_scores.items()]
    assert_same_rows(matching.address_matches(spark, awkward_dir), expected)


def test_one_to_one_matching(spark, awkward_dir, least_distances):
    pairs = [(*ids, distance) for ids, distance in least_distances.items()]
    expected = greedy_match(sorted(pairs, key=lambda pair: (round(pair[2], 3), pair)))
    assert_same_rows(matching.one_to_one_matching(spark, awkward_dir), expected)


def test_distance_quantiles_are_within_a_millimetre(
    spark, awkward_dir, row_pairs, least_distances
):
    amenities, distances = {}, defaultdict(list)
    for ids, _, _, poi in row_pairs(50):
        amenities.setdefault(ids, poi["amenity"] or "")
    for ids, distance in least_distances.items():
        distances[amenities[ids]].append(distance)
    actual = reports.approx_match_distance_quantiles(spark, awkward_dir).collect()
    assert len(actual) == len({row[:2] for row in actual}) == 3 * len(distances)
    for amenity, pct, count, estimate in actual:
        assert count == len(distances[amenity])
        exact = sorted(distances[amenity])[math.ceil(pct * count / 100) - 1]
        assert estimate == pytest.approx(exact, abs=0.001)
