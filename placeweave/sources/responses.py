"""Parse saved JSON responses from the map query service into POI rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    isnull,
    map_filter,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from placeweave.functions.box import EDGES, BoundingBox
from placeweave.functions.strict_json import with_parsed_json
from placeweave.functions.text import lower, empty_to_null
from placeweave.functions.times import to_micros
from placeweave.operators.ranking import with_row_number
from placeweave.schemas import require_columns
from placeweave.sources import files
from placeweave.sources.layers import read_parquet
from placeweave.sources.pois import POI_KEYS

# Tags retained in the silver layer and the descriptions.
RETAINED_TAGS = """
    name amenity shop leisure tourism cuisine dog_friendly wheelchair wifi opening_hours website
    phone payment price_range capacity addr:street addr:housenumber addr:city addr:postcode
    addr:country description elevation height building level access surface lit parking toilets
    internet_access atm bank pharmacy hospital school fuel car_wash car_repair fast_food bar cafe
    restaurant
""".split()

# Tags that indicate whether dogs are allowed, and the values treated as true.
DOG_TAGS = ("dog_friendly", "dogs")
DOG_FRIENDLY_VALUES = ("yes", "true", "1")

# How long a cached response can be reused before it must be refetched.
CACHE_TTL = timedelta(hours=24)

_BODY_SCHEMA = """struct<elements: array<struct<
    type: string, id: bigint, lat: double, lon: double,
    center: struct<lat: double, lon: double>, tags: map<string, string>
>>>"""


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of responses, or ``.json`` files containing one response each.

    For JSON files, ``response_id`` is assigned in path order.
    """
    if not str(path).endswith(".json"):
        return read_parquet(spark, path, "map responses")
    if not files.exists(spark, path):
        raise FileNotFoundError(f"map responses not found: {path}")
    raw_df = spark.read.text(str(path), wholetext=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
    numbered_df = with_row_number(raw_df, [], ["file"])
    return numbered_df.select(col("rank_no").alias("response_id"), "fetched_at", "body")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``elements`` and ``is_readable``, retaining ``body`` only where parsing fails."""
    require_columns(responses, ["response_id", "body"], "the response table")
    is_readable = col("parsed").isNotNull()
    parsed_df = with_parsed_json(responses, "body", _BODY_SCHEMA, "parsed")
    return parsed_df.withColumns(
        {
            "elements": col("parsed.elements"),
            "is_readable": is_readable,
            "body": when(~is_readable, col("body")),
        }
    ).drop("parsed")


def unreadable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses whose body is null, truncated or invalid JSON."""
    return parsed_df.filter(~col("is_readable")).select("response_id", "body")


def has_located_element() -> Column:
    """Return whether a parsed response contains an element with coordinates."""
    return exists("elements", lambda element: _position(element).isNotNull())


def mask_elements_outside_box(parsed_df: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Set elements outside the bounding box to null, preserving the array indices of the rest."""

    def mask_element(element: Column) -> Column:
        position = _position(element)
        is_inside = position.lat.between(bbox.south, bbox.north) & position.lon.between(
            bbox.west, bbox.east
        )
        return when(is_inside, element)

    return parsed_df.withColumn("elements", transform("elements", mask_element))


def explode_located_elements(
    parsed_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per element with coordinates, using its ``center`` as a fallback."""
    element = col("element")
    position = _position(element)
    return (
        parsed_df.select("*", posexplode("elements").alias("element_no", "element"))
        .filter(position.isNotNull())
        .select(
            "response_id",
            "element_no",
            *passthrough_columns,
            element.id.alias("osm_id"),
            element.type.alias("osm_type"),
            position.lat.alias("lat"),
            position.lon.alias("lon"),
            element.tags.alias("osm_tags"),
        )
    )


def raw_pois(elements: DataFrame) -> DataFrame:
    """Add ``category``, ``dog_friendly`` and the main tag columns to elements with coordinates."""
    tags = col("osm_tags")
    category = coalesce(*(empty_to_null(tags[key]) for key in POI_KEYS))
    dog_tag_value = coalesce(*(empty_to_null(tags[key]) for key in DOG_TAGS))
    retained_tags = map_filter(
        tags, lambda key, value: key.isin(RETAINED_TAGS) & (value != "")
    )
    return elements.select(
        *elements.drop("osm_tags").columns,
        category.alias("category"),
        category.alias("amenity"),
        *(
            tags[key].alias(key)
            for key in ("shop", "leisure", "tourism", "name", "cuisine")
        ),
        lower(dog_tag_value).isin(*DOG_FRIENDLY_VALUES).alias("dog_friendly"),
        when(size(retained_tags) > 0, retained_tags).alias("osm_tags"),
    )


def in_response_order(pois: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``row_no``, ordered by response ID and element index."""
    sorted_df = pois.orderBy("response_id", "element_no")
    return sorted_df.withColumn("row_no", monotonically_increasing_id())


def build_refetch_plan(
    responses: DataFrame, cache_ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the latest valid response and cache status for each requested bounding box.

    A valid response is parseable and has elements. The status is ``missing`` if there is none,
    ``fresh`` if it is younger than ``cache_ttl``, and ``expired`` otherwise. Age is measured from
    the latest fetch across all responses.
    """
    parsed_df = with_parsed_json(
        responses, "body", "struct<elements:array<struct<id:bigint>>>", "doc"
    )
    valid_response = when(size("doc.elements") > 0, struct("fetched_at", "response_id"))
    bbox_summary = parsed_df.groupBy(*EDGES).agg(
        count("*").alias("response_count"), F.max(valid_response).alias("good")
    )
    last_fetch_micros = responses.select(unix_micros(F.max("fetched_at"))).scalar()
    age_micros = last_fetch_micros - unix_micros("good.fetched_at")
    return bbox_summary.select(
        *EDGES,
        "response_count",
        col("good.response_id").alias("good_response_id"),
        col("good.fetched_at").alias("good_fetched_at"),
        when(isnull("good"), "missing")
        .when(age_micros < to_micros(cache_ttl), "fresh")
        .otherwise("expired")
        .alias("status"),
    )


def _position(element: Column) -> Column:
    def to_point(source: Column) -> Column:
        has_coords = source.lat.isNotNull() & source.lon.isNotNull()
        return when(
            has_coords, struct(source.lat.alias("lat"), source.lon.alias("lon"))
        )

    return coalesce(to_point(element), to_point(element.center))
