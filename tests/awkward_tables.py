"""Small synthetic versions of all input tables, covering many edge cases.

Names, IDs and the deliberately malformed JSON are synthetic. Rows cluster around edge-case
locations: the poles, the antimeridian, a tile corner, (0, 0) and the default bounding box's edge.
"""

from __future__ import annotations

import json
import math
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_LOCATIONS = [
    (37.5, -122.4),
    (37.2, -122.52),
    (45.0, -100.0),
    (0.0, 0.0),
    (-17.0, 180.0),
    (-17.0, -180.0),
    (89.9999, 10.0),
    (-90.0, 0.0),
]
NAMES = [
    *(
        "Blue Door",
        "blue  door ",
        "Blue Dor",
        "Bleu Door Café",
        "Corner Cup",
        "CORNER\xa0CUP",
    ),
    *(
        "Кафе 🐾",
        "кафе 🐾🐾",
        'Two "lines"\r\n\\here',
        "ab",
        "ba",
        " ",
        "",
        None,
        "long " * 300,
    ),
]
CATEGORIES = ["cafe", "cafe", "Cafe", "bar", "dog  park", "bench", "", None]
CITIES = ["Oakby", " Oakby\t", "oakby", "Élan", "　", "", None, None, None, None]
ADDRESSES = [
    "12 Alder Rd., Unit 3",
    "12  alder road",
    "12a Birch Way ,",
    "12",
    ", 1 A",
    None,
]
FLAGS = ["yes", " Yes\xa0", "Y", "1", "TRUE", "no", "leashed", " ", "", None]
RELEASES = ["2025-11-19.0", "2025-12-17.0", "2026-01-21.0"]
START = datetime(2026, 1, 21, tzinfo=UTC)

_TAGS_TYPE = pa.map_(pa.string(), pa.string())
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(["lat", "lon", "south", "west", "north", "east"], pa.float64()),
    **dict.fromkeys(["fetched_at", "edited_at", "received_at"], _TIMESTAMP_TYPE),
    **dict.fromkeys(["osm_version", "subspace", "token"], pa.int32()),
    **dict.fromkeys(["embedding", "centroid"], pa.list_(pa.float32())),
    "osm_tags": _TAGS_TYPE,
}


def write(output_dir: Path, seed: int = 7) -> str:
    """Write the tables as Parquet files in ``output_dir`` and return its path."""
    generator = _RowGenerator(seed)
    tables = {
        "places": generator.repeating(generator.place, 150),
        "pois": [
            generator.poi(3 * index + 1) for index in generator.sample(range(200), 200)
        ],
        "release_features": [
            row
            for feature_id in generator.feature_ids
            for row in generator.feature(feature_id)
        ],
        "map_responses": [generator.response(index) for index in range(60)],
        "poi_changes": generator.repeating(generator.change, 200),
        "bridge_links": generator.repeating(generator.link, 60),
        "match_labels": [generator.label(index) for index in range(600)],
        "extract_regions": _make_regions(),
        **_make_vector_tables(seed),
    }
    for name, rows in tables.items():
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


class _RowGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.feature_ids = [
            str(uuid.UUID(int=self.getrandbits(128))) for _ in range(160)
        ]

    def repeating(self, make_row, count: int) -> list[dict]:
        rows = [make_row(index) for index in range(count)]
        return rows + self.choices(rows, k=count // 8)

    def sound_point(self) -> dict:
        lat, lon = self.choice(EDGE_CASE_LOCATIONS)
        if self.random() < 0.8:
            lat = round(lat + self.uniform(-0.0008, 0.0008), 6)
            lon = round(
                lon + self.uniform(-1, 1) * (170 if abs(lat) > 89 else 0.0008), 6
            )
        return {"lat": lat, "lon": lon}

    def point(self) -> dict:
        lat, lon = self.sound_point().values()
        edge_case_points = [
            (None, lon),
            (lat, math.nan),
            (math.inf, lon),
            (lat, -math.inf),
            (lat, lon + 360),
            (lon, lat),
            (self.uniform(-90, 90), self.uniform(-180, 180)),
            (-0.000001, 0.000005),
        ]
        lat, lon = self.choice(edge_case_points) if self.random() < 0.2 else (lat, lon)
        return {"lat": lat, "lon": lon}

    def element(self) -> dict:
        base_id = self.randrange(130)
        osm_id = base_id if base_id % 10 else 2**62 + base_id
        return {"osm_type": self.choice(["node", "node", "way"]), "osm_id": osm_id}

    def tags(self) -> dict:
        choices = {
            "amenity": CATEGORIES,
            "shop": CATEGORIES,
            "name": NAMES,
            "dogs": FLAGS,
            "dog_friendly": FLAGS,
            "phone": ["555-0100", "555-0101", ""],
            "addr:housenumber": ["12", " 12", "12A", ""],
            "addr:street": ["Alder Road", "alder rd", "Birch Way", None],
            'odd "key" 🐾': ["x", "y"],
        }
        return {
            key: self.choice(values)
            for key, values in choices.items()
            if self.random() < 0.6
        }

    def place(self, _: int) -> dict:
        gers_id = self.choice(self.feature_ids[:110])
        malformed_ids = [f"\t{gers_id.upper()}\xa0", " café", "CAFÉ", " ", None]
        return {
            "gers_id": self.choice([gers_id] * 12 + malformed_ids),
            **self.point(),
            "name": self.choice(NAMES),
            "category": self.choice(CATEGORIES),
            "city": self.choice(CITIES),
            "theme": self.choice(["places", "base", " ", "", None]),
            "address": self.choice(ADDRESSES),
        }

    def poi(self, row_no: int) -> dict:
        element = self.element()
        raw = json.dumps({key: value or "" for key, value in self.tags().items()})
        return {
            "row_no": row_no,
            "osm_id": self.choice([element["osm_id"]] * 15 + [None]),
            "osm_type": self.choice([element["osm_type"]] * 15 + [None]),
            **self.point(),
            "amenity": self.choice(CATEGORIES),
            "name": self.choice(NAMES),
            "cuisine": self.choice(
                ["pizza;Thai", " thai ;;pizza", "a;b;c;d;e;é", "", None]
            ),
            "dog_friendly": self.choice(FLAGS),
            "osm_tags": self.choice([self.tags()] * 6 + [{}, None]),
            "raw_tags": self.choice(
                [raw, raw, raw[:-3], raw + " x", "{}", "[]", "null", "", None]
            ),
        }

    def box(self, half_width: float) -> dict | None:
        lat, lon = self.sound_point().values()
        xmin, xmax = (
            (bound + 180) % 360 - 180 for bound in (lon - half_width, lon + half_width)
        )
        if not half_width:
            xmin = xmax = lon
        bbox = {
            "xmin": xmin,
            "xmax": xmax,
            "ymin": lat - half_width,
            "ymax": lat + half_width,
        }
        invalid_bboxes = [
            None,
            dict.fromkeys(bbox),
            {**bbox, "xmin": None},
            {**bbox, "ymax": math.nan},
        ]
        return self.choice(invalid_bboxes) if self.random() < 0.1 else bbox

    def feature(self, feature_id: str) -> list[dict]:
        other_types = [
            "divisions/division",
            "divisions/division_area",
            "base/bathymetry",
            "base/place",
        ]
        theme, feature_type = self.choice(["places/place"] * 8 + other_types).split("/")
        half_width = (
            self.choice([0.0, 0.0005, 0.3, 60.0])
            if feature_type == "division_area"
            else 0.0
        )
        samplers = {
            "bbox": lambda: self.box(half_width),
            "name": lambda: self.choice(NAMES),
            "category": lambda: self.choice(CATEGORIES),
            "city": lambda: self.choice(CITIES) if self.random() < 0.3 else None,
        }
        state = {field: sample() for field, sample in samplers.items()}
        rows = []
        for release in RELEASES:
            state |= {
                field: sample()
                for field, sample in samplers.items()
                if self.random() < 0.1
            }
            if self.random() < 0.75:
                metadata = {
                    "id": feature_id,
                    "release_id": release,
                    "theme": theme,
                    "feature_type": feature_type,
                }
                rows.append(metadata | state)
        return rows

    def moment(self) -> datetime:
        step = self.choice([timedelta(minutes=30), timedelta(hours=6)])
        return (
            START
            + self.randrange(10) * step
            + timedelta(microseconds=self.choice([0, 0, 1]))
        )

    def response(self, index: int) -> dict:
        def make_element() -> dict:
            coords = self.sound_point()
            center = {"center": self.sound_point()}
            lat_only = {"lat": 1}
            position = self.choice(
                [coords, coords, center, coords | center, lat_only | center, lat_only]
            )
            tags = {"tags": {key: value or "" for key, value in self.tags().items()}}
            osm_type = self.choice(["node", "node", "way", "relation"])
            base_fields = {
                "type": osm_type,
                "id": self.element()["osm_id"],
                "nodes": [1, 2],
            }
            return base_fields | position | self.choice([tags] * 5 + [{}])

        body = json.dumps(
            {
                "version": 0.6,
                "elements": [make_element() for _ in range(self.randrange(9))],
            }
        )
        malformed_bodies = [
            None,
            "",
            body[:-2],
            body + "}",
            "<html>busy</html>",
            '{"version": 0.6}',
        ]
        (lat, lon), offset = self.choice(EDGE_CASE_LOCATIONS), self.choice(
            [0.0, 0.0005, 50.0]
        )
        bounds = {
            "south": lat - offset,
            "west": lon - offset,
            "north": lat + offset,
            "east": lon,
        }
        body = self.choice(malformed_bodies) if self.random() < 0.25 else body
        return {
            "response_id": 2**60 + index,
            "fetched_at": self.moment(),
            **bounds,
            "body": body,
        }

    def change(self, change_id: int) -> dict:
        edited_at = self.moment()
        delay = timedelta(
            seconds=self.choice([-0.5, 0, 61.7, 86_400, 86_400.000001, 250_000])
        )
        return {
            "change_id": change_id,
            **self.element(),
            "osm_version": self.choice([1, 2, 3, 70_000, 200_000]),
            "change_kind": self.choice(["create", "modify", "modify", "delete"]),
            "edited_at": edited_at,
            "received_at": edited_at + delay,
            **self.point(),
            "amenity": self.choice(CATEGORIES),
            "name": self.choice(NAMES),
            "dog_friendly": self.choice(FLAGS),
        }

    def link(self, _: int) -> dict:
        return {"gers_id": self.choice(self.feature_ids), **self.element()}

    def label(self, label_id: int) -> dict:
        return {
            "label_id": label_id,
            "gers_id": self.choice(self.feature_ids[:25]).upper(),
            "osm_id": self.randrange(25),
            "is_same": self.choice([True, False, False, None]),
        }


def _make_regions() -> list[dict]:
    bbox_texts = [
        *(
            "-90,-180,90,180",
            " 37.2\xa0,\t-122.52 , 37.82,-122.35\n",
            "+3.7e1,-123.,.38E2,-122",
        ),
        *("0,0,0,0", "-1e300,-1e300,1e300,1e300", "-18,179,-16,541", "38,-122,37,-123"),
        *(
            None,
            "",
            "1,2,3",
            "1,2,3,4,5",
            "1;2;3;4",
            "nan,0,inf,1",
            "1d,2,3,4",
            "1 2,3,4,5",
        ),
    ]
    return [
        {"region_id": index, "bbox_text": text} for index, text in enumerate(bbox_texts)
    ]


def _make_vector_tables(seed: int) -> dict[str, list[dict]]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.09, (6, 128))
    noise = rng.normal(0, 1, (70, 128)) * rng.choice([0.0, 0.01, 0.015, 0.05], (70, 1))
    valid_vectors = (centres[rng.integers(6, size=70)] + noise).tolist()
    truncated = valid_vectors[0][:-1]
    invalid_vectors = [
        None,
        [],
        truncated,
        [0.0] * 128,
        *([*truncated, last] for last in (None, math.nan, math.inf)),
    ]
    places = [
        {"gers_id": f"{'PÉ🐾Ｚ'[index % 4]}{index}", "embedding": embedding}
        for index, embedding in enumerate(valid_vectors + invalid_vectors)
    ]
    probes = [
        {
            "probe_id": index,
            "gers_id": place["gers_id"],
            "embedding": valid_vectors[index % 70],
        }
        for index, place in enumerate(places)
    ]
    centroids = rng.normal(0, 0.09, (64, 16, 2))
    centroids[:, 15] = centroids[:, 3]
    codebook = [
        {
            "subspace": subspace,
            "token": token,
            "centroid": centroids[subspace, token].tolist(),
        }
        for token in range(16)
        for subspace in range(64)
    ]
    return {
        "place_vectors": places,
        "search_probes": probes,
        "start_codebook": codebook,
    }
