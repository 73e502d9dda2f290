"""Schemas of the stored layers and feeds, and input column validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SILVER = (
    "gers_id string, lat double, lon double, name string, category string, city string, "
    "theme string, osm_ids array<bigint>, osm_amenities array<string>, "
    "has_dog_friendly boolean, osm_tags map<string,array<string>>"
)
GOLD = f"{SILVER}, gold_text string"

RELEASE_FEATURES = (
    "id string, release_id string, theme string, feature_type string, "
    "bbox struct<xmin:double,xmax:double,ymin:double,ymax:double>, "
    "name string, category string, city string"
)
PLACES = (
    "gers_id string, lat double, lon double, name string, category string, city string, "
    "theme string, address string"
)
MAP_RESPONSES = (
    "response_id bigint, fetched_at timestamp, "
    "south double, west double, north double, east double, body string"
)
POI_CHANGES = (
    "change_id bigint, osm_type string, osm_id bigint, osm_version int, change_kind string, "
    "edited_at timestamp, received_at timestamp, lat double, lon double, "
    "amenity string, name string, dog_friendly string"
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` naming the first required column that is missing from ``df``."""
    existing = set(df.columns)
    for column in columns:
        if column not in existing:
            raise ValueError(f"{dataset_name} lacks the required column '{column}'")


def with_optional_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add missing columns as typed nulls, so the output schema does not depend on the input."""
    existing = set(df.columns)
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df
