"""POI extraction: filter map elements to POIs and select the columns needed for conflation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, col, lit, map_keys, size

from placeweave.functions.box import BoundingBox
from placeweave.schemas import require_columns, with_optional_columns

# Tag keys that identify a map element as a POI, in order of precedence for its category.
POI_KEYS = ("amenity", "shop", "leisure", "tourism")
POI_TYPES = ("node", "way")

DEFAULT_TAG_COLUMNS = ("amenity", "cuisine", "dog_friendly")


def poi_keys() -> Column:
    """Return the POI keys present in ``osm_tags``, regardless of their values."""
    return array_intersect(lit(list(POI_KEYS)), map_keys("osm_tags"))


def select_pois(elements: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Filter to nodes and ways with a POI key inside the bounding box, as the map service does."""
    is_poi = col("osm_type").isin(*POI_TYPES) & (size(poi_keys()) > 0)
    return elements.filter(is_poi & bbox.contains_point())


def extract_pois(
    raw_df: DataFrame, tag_columns: Sequence[str] = DEFAULT_TAG_COLUMNS
) -> DataFrame:
    """Select the ID, coordinates and given tag columns, adding missing tag columns as null.

    ``row_no``, ``osm_tags`` and ``raw_tags`` are passed through if present in the source.
    """
    required_columns = ["osm_id", "lat", "lon"]
    require_columns(raw_df, required_columns, "the POI source")
    df = with_optional_columns(raw_df, dict.fromkeys(tag_columns, "string"))
    output_columns = dict.fromkeys(
        ["row_no", *required_columns, *tag_columns, "osm_tags", "raw_tags"]
    )
    return df.select(
        *(col(f"`{name}`") for name in output_columns if name in df.columns)
    )
