"""Assign points to regions, divisions and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from placeweave.functions.box import DEFAULT_BBOX, EDGES, parse_bbox
from placeweave.functions.geo import POINT_COLUMNS, has_position, midpoint
from placeweave.functions.text import empty_to_null, strip
from placeweave.operators.box_join import box_join
from placeweave.operators.neighbours import least_nearby
from placeweave.operators.skew import lookup_join
from placeweave.operators.spreading import propagate_labels
from placeweave.sources.scratch import checkpoint
from placeweave.spatial.tiles import count_by_source, union_sources

CITY_LINK_M = 100.0


def count_by_region(
    regions: DataFrame, places: DataFrame, pois: DataFrame
) -> DataFrame:
    """Validate each region's ``bbox_text`` and count the rows its bounding box would ingest.

    Malformed text falls back to the ``default`` box. An inverted box is ``invalid`` and not counted.
    """
    status = (
        when(isnull("box"), "default")
        .when(expr("box.south > box.north OR box.west > box.east"), "invalid")
        .otherwise("ok")
    )
    edges = (
        coalesce(f"box.{edge}", lit(getattr(DEFAULT_BBOX, edge))).alias(edge)
        for edge in EDGES
    )
    parsed = regions.withColumn("box", parse_bbox("bbox_text"))
    regions = checkpoint(parsed.select("region_id", status.alias("status"), *edges))
    points_in_bbox = box_join(
        union_sources(places, pois), regions.select(*EDGES).distinct()
    )
    region_counts = lookup_join(
        regions, points_in_bbox.groupBy(*EDGES).agg(*count_by_source()), EDGES
    )
    is_valid = col("status") != "invalid"
    return region_counts.withColumns(
        {
            name: when(is_valid, coalesce(name, lit(0)))
            for name in ("place_rows", "poi_rows")
        }
    )


def assign_divisions(places: DataFrame, areas: DataFrame) -> DataFrame:
    """Assign each released place to the smallest division area whose ``bbox`` contains it."""
    # Split areas that cross the antimeridian into two longitude ranges for the join.
    lon_ranges = """IF(bbox.xmin <= bbox.xmax,
        array(struct(bbox.xmin AS west, bbox.xmax AS east)),
        array(struct(bbox.xmin AS west, double('inf') AS east),
              struct(double('-inf') AS west, bbox.xmax AS east)))"""
    width = "bbox.xmax - bbox.xmin + IF(bbox.xmin > bbox.xmax, 360, 0)"
    boxes = (
        areas.withColumns(midpoint())
        .filter(has_position())
        .selectExpr(
            f"struct(({width}) * (bbox.ymax - bbox.ymin) AS size, id, name) AS area",
            "bbox.ymin AS south",
            "bbox.ymax AS north",
            f"inline({lon_ranges})",
        )
        .groupBy(*EDGES)
        .agg(count("*").alias("areas"), F.min("area").alias("area"))
    )
    smallest_areas = (
        box_join(
            places.filter(has_position()).select("id", *POINT_COLUMNS),
            checkpoint(boxes),
        )
        .groupBy("id")
        .agg(F.sum("areas").alias("area_count"), F.min("area").alias("area"))
    )
    return places.join(smallest_areas, "id", "left").select(
        "id",
        coalesce("area_count", lit(0)).alias("area_count"),
        col("area.id").alias("division_id"),
        col("area.name").alias("division_name"),
    )


def fill_cities(places: DataFrame, link_m: float = CITY_LINK_M) -> DataFrame:
    """Fill missing cities of released places by label propagation from nearby places.

    ``hops`` is the number of links, each at most ``link_m`` long, to a place with a known city.
    Ties go to the city name that sorts first. The many places that already have a city take part
    only in the first hop.
    """
    places = places.select(
        "id", *POINT_COLUMNS, empty_to_null(strip("city")).alias("city")
    )
    with_city = places.filter("city IS NOT NULL")
    missing_city = places.filter("city IS NULL").drop("city")
    locations = missing_city.filter(has_position()).select(*POINT_COLUMNS).distinct()
    seed_labels = with_city.groupBy(*POINT_COLUMNS).agg(F.min("city").alias("label"))
    first_hop = least_nearby(locations, seed_labels, link_m, "label").withColumn(
        "hops", lit(1)
    )
    propagated = propagate_labels(
        locations.join(first_hop, POINT_COLUMNS, "left"), link_m
    )
    filled = lookup_join(missing_city, propagated, POINT_COLUMNS).select(
        "id", "label", "hops"
    )
    return with_city.select("id", "city", lit(0).alias("hops")).union(filled)
