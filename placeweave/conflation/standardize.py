"""Standardise the place and POI schemas for matching. No rows are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    monotonically_increasing_id,
    raise_error,
    to_json,
)
from pyspark.sql.types import MapType, StructType

from placeweave.functions.text import is_truthy, normalize_id, null_to_empty
from placeweave.schemas import require_columns, with_optional_columns
from placeweave.sources.scratch import checkpoint

_TAGS = "map<string,string>"

FIRST_EDITED_ROW = 2**62
OPTIONAL_PLACE_COLUMNS = dict.fromkeys(["name", "category", "city", "theme"], "string")
OPTIONAL_POI_COLUMNS = {
    "amenity": "string",
    "dog_friendly": "string",
    "osm_tags": _TAGS,
}


def standardize_places(places: DataFrame) -> DataFrame:
    """Normalise ``gers_id``, cast coordinates to double, and fill null ``city`` and ``theme``."""
    require_columns(places, ["gers_id", "lat", "lon"], "the place input")
    return with_optional_columns(places, OPTIONAL_PLACE_COLUMNS).withColumns(
        {
            "gers_id": normalize_id(_cast_to_string("gers_id")),
            "name": _cast_to_string("name"),
            "category": _cast_to_string("category"),
            "city": null_to_empty(_cast_to_string("city")),
            "theme": null_to_empty(_cast_to_string("theme")),
            **_cast_coordinates(),
        }
    )


def with_row_order(pois: DataFrame) -> DataFrame:
    """Populate ``row_no``, the unique row id that also orders an OSM element's rows.

    If the column is missing, rows are numbered in Spark's read order. Rows from edits sort last,
    by ``change_id``. A row with neither value fails the job instead of being silently dropped.
    """
    if "row_no" not in pois.columns:
        return checkpoint(pois.withColumn("row_no", monotonically_increasing_id()))
    edit_fallback = (
        [col("change_id") + FIRST_EDITED_ROW] if "change_id" in pois.columns else []
    )
    missing_id_error = raise_error("a POI row has neither a row_no nor a change_id")
    return pois.withColumn(
        "row_no", coalesce("row_no", *edit_fallback, missing_id_error)
    )


def standardize_pois(pois: DataFrame) -> DataFrame:
    """Populate ``row_no`` and cast the POI columns to their standard types.

    Coordinates become doubles, ``osm_tags`` a map and ``dog_friendly`` a boolean.
    """
    require_columns(pois, ["osm_id", "lat", "lon"], "the POI input")
    pois = with_optional_columns(with_row_order(pois), OPTIONAL_POI_COLUMNS)
    return pois.withColumns(
        {
            "osm_id": col("osm_id").cast("bigint"),
            "amenity": _cast_to_string("amenity"),
            "dog_friendly": is_truthy(_cast_to_string("dog_friendly")),
            "osm_tags": _parse_tags(pois),
            **_cast_coordinates(),
        }
    )


def _cast_to_string(column: str) -> Column:
    return col(column).cast("string")


def _parse_tags(pois: DataFrame) -> Column:
    """Parse ``osm_tags`` from a map, a JSON string or a struct (how pandas writes dict columns)."""
    tags = col("osm_tags")
    data_type = pois.schema["osm_tags"].dataType
    if isinstance(data_type, MapType):
        return tags.cast(_TAGS)
    tags_json = (
        to_json(tags) if isinstance(data_type, StructType) else tags.cast("string")
    )
    return from_json(tags_json, _TAGS)


def _cast_coordinates() -> dict[str, Column]:
    return {axis: col(axis).try_cast("double") for axis in ("lat", "lon")}
