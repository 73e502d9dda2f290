"""Silver layer: every place row, enriched with nearby POIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    when,
)

from placeweave.conflation.matches import (
    OSM_ID_KEY,
    MATCH_RADIUS_M,
    find_radius_matches,
    with_poi_columns,
)
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.operators.radius_join import filter_to_extent
from placeweave.operators.skew import lookup_join
from placeweave.session import is_small
from placeweave.sources.scratch import checkpoint

PLACE_COLUMNS = ["gers_id", "lat", "lon", "name", "category", "city", "theme"]
POI_COLUMNS = ["row_no", "osm_id", "lat", "lon", "amenity", "dog_friendly", "osm_tags"]


def build_silver(
    places: DataFrame,
    pois: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    *,
    poi_key: Sequence[str] = OSM_ID_KEY,
    pin_nearby: bool = False,
) -> DataFrame:
    """Conflate raw places with raw POIs into one silver row per place row.

    Rows with the same ``gers_id`` get the union of their matches. Rows with no id or no matches
    are kept, with empty arrays.

    Matching scans the POIs three times. If the places cover only part of a large extract, or it is
    expensive to read, set ``pin_nearby`` to filter and checkpoint the nearby POIs once.
    """
    places = standardize_places(places).select(*PLACE_COLUMNS)
    pois = standardize_pois(pois)
    if not is_small(pois):
        pois = filter_to_extent(pois, places, radius_m)
        if pin_nearby:
            pois = checkpoint(pois.select(*dict.fromkeys([*POI_COLUMNS, *poi_key])))
    return enrich_places(places, pois, radius_m, poi_key=poi_key)


def enrich_places(
    places: DataFrame,
    pois: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    *,
    key: str = "gers_id",
    poi_key: Sequence[str] = OSM_ID_KEY,
) -> DataFrame:
    """Add ``osm_ids``, ``osm_amenities``, ``has_dog_friendly`` and ``osm_tags`` to places.

    Both inputs must be standardised. Rows with the same ``key`` are treated as one place.
    """
    matches = find_radius_matches(places, pois, radius_m, key=key, poi_key=poi_key)
    return lookup_join(
        places, _aggregate_matches(matches, pois, key), [key]
    ).withColumns(
        {
            "osm_ids": coalesce("osm_ids", array()),
            "osm_amenities": coalesce("osm_amenities", array()),
            "has_dog_friendly": coalesce("has_dog_friendly", lit(False)),
        }
    )


def _aggregate_matches(matches: DataFrame, pois: DataFrame, key: str) -> DataFrame:
    """Aggregate each place's matches in POI row order, after a single shuffle.

    Each match is exploded into one row for itself and one per tag. Tags are deduplicated before
    collection, so a group's aggregation buffer is no larger than its output row.
    """
    tags = F.filter(map_entries("osm_tags"), lambda tag: tag.value.isNotNull())
    pois = pois.withColumn("tags", concat(array(lit(None)), coalesce(tags, array())))
    match = when(isnull("key"), struct("row_no", "osm_id", "amenity", "dog_friendly"))
    tag = when(
        isnotnull("key"), struct("row_no", struct("key", "values").alias("entry"))
    )
    return (
        with_poi_columns(matches, pois, "amenity", "dog_friendly", "tags")
        .repartition(key)
        .select("*", inline_outer("tags"))
        .groupBy(key, "key", "value", match.alias("match"))
        .agg(F.min("row_no").alias("row_no"), count("*").alias("rows"))
        .filter(
            "IF(match IS NULL OR rows = 1, true, raise_error('POI rows share a row_no'))"
        )
        .groupBy(key, "key")
        .agg(
            F.min("row_no").alias("row_no"),
            _collect_sorted(struct("row_no", "value")).value.alias("values"),
            _collect_sorted(col("match")).alias("matches"),
        )
        .groupBy(key)
        .agg(
            flatten(collect_list("matches")).alias("matches"),
            _collect_sorted(tag).alias("tags"),
        )
        .selectExpr(
            key,
            "matches.osm_id AS osm_ids",
            "array_compact(matches.amenity) AS osm_amenities",
            "array_max(matches.dog_friendly) AS has_dog_friendly",
            "IF(size(tags) > 0, map_from_entries(tags.entry), NULL) AS osm_tags",
        )
    )


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))
