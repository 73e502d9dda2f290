"""Synthetic points for testing the spatial operators against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random

from tests.awkward_tables import EDGE_CASE_LOCATIONS
from tests.helpers import DEGREES_PER_METRE


def generate_points(count: int, seed: int) -> list[tuple]:
    """Return (id, lat, lon) rows: duplicates and clusters at edge-case locations, outliers and invalid points."""
    rng = random.Random(seed)

    def generate_point() -> tuple:
        lat, lon = rng.choice(EDGE_CASE_LOCATIONS)
        spread = rng.choice([0, 3, 150, 150, 5_000]) * DEGREES_PER_METRE
        lat += rng.uniform(-spread, spread)
        lon += rng.uniform(-180, 180) if abs(lat) > 89 else rng.uniform(-spread, spread)
        anomalies = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
            (lat, lon + 360),
            (None, lon),
            (lat, math.nan),
            (math.inf, lon),
        ]
        return rng.choice(anomalies) if rng.random() < 0.1 else (lat, lon)

    return [(point_id, *generate_point()) for point_id in range(count)]
