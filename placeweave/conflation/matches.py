"""Radius matching between places and POIs. All inputs must already be standardised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.operators.radius_join import radius_join

MATCH_RADIUS_M = 50.0
NEIGHBOURHOOD_RADIUS_M = 500.0

# POIs are keyed by id alone unless a job opts into the composite (type, id) key.
OSM_ID_KEY = ("osm_id",)
OSM_ELEMENT_KEY = ("osm_type", "osm_id")


def first_of_copies(rows: DataFrame, order: str = "row_no") -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping its minimum if the column exists."""
    if order not in rows.columns:
        return rows.distinct()
    return rows.groupBy(*rows.drop(order).columns).agg(F.min(order).alias(order))


def drop_null_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))


def find_radius_matches(
    places: DataFrame,
    pois: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    *,
    key: str = "gers_id",
    poi_key: Sequence[str] = OSM_ID_KEY,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return one row per place-POI pair with rows within ``radius_m`` and equal ``on`` join keys.

    ``row_no`` identifies the POI's first matching row, which supplies the match's attributes, and
    ``distance_m`` is the minimum distance. The spatial join carries only keys and coordinates.
    """
    pairs = radius_join(
        drop_null_keys(places, key).select(key, "lat", "lon", *on),
        drop_null_keys(pois, *poi_key).select(*poi_key, "row_no", "lat", "lon", *on),
        radius_m,
        on=on,
        collapse=first_of_copies,
    )
    return pairs.groupBy(key, *poi_key).agg(
        F.min("row_no").alias("row_no"), F.min("distance_m").alias("distance_m")
    )


def with_poi_columns(matches: DataFrame, pois: DataFrame, *columns: str) -> DataFrame:
    """Join the given POI columns to each match on ``row_no``.

    Both sides are shuffled only for this join, so Spark can split skewed partitions automatically.
    """
    return matches.join(pois.select("row_no", *columns), "row_no")
