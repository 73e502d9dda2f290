"""Test the shuffle size of one-to-one matching when every place has many candidates."""

from __future__ import annotations

import random

from placeweave.conflation.resolution import match_one_to_one
from tests.helpers import DEGREES_PER_METRE, assert_same_rows, shuffled


def test_place_ids_are_not_shuffled_with_candidate_pairs(spark, frame):
    rng = random.Random(0)
    rows = [
        (rng.randbytes(500).hex().upper(), n, n, n * 0.4 * DEGREES_PER_METRE, 0.0)
        for n in range(100)
    ]
    df = frame(rows, "gers_id string, osm_id long, row_no long, lat double, lon double")
    with shuffled(spark) as metrics:
        assert_same_rows(match_one_to_one(df, df), [(*row[:2], 0.0) for row in rows])
    assert 0 < metrics.bytes < 200 * len(rows) ** 2
