"""Validate place coordinates against POIs to detect coordinate errors and regional offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    expr,
    lit,
    median,
    radians,
    sin,
    struct,
    when,
)

from placeweave.conflation.matches import NEIGHBOURHOOD_RADIUS_M
from placeweave.conflation.standardize import with_row_order
from placeweave.functions.geo import (
    EARTH_RADIUS_M,
    POINT_COLUMNS,
    TILE_COLUMNS,
    has_position,
    to_millimetres,
    is_in_world_bounds,
    tile_of_point,
)
from placeweave.functions.text import normalize_name
from placeweave.operators.nearest import nearest
from placeweave.operators.neighbours import sum_nearby
from placeweave.operators.ranking import top_n_per_group
from placeweave.operators.skew import lookup_join
from placeweave.sources.scratch import checkpoint


def propose_repairs(
    places: DataFrame, pois: DataFrame, radius_m: float = NEIGHBOURHOOD_RADIUS_M
) -> DataFrame:
    """Return place rows whose coordinates were ``swapped`` or should be ``wrapped`` from 0..360.

    Both axis orders are evaluated. The in-bounds candidate with more nearby POI rows is selected,
    with ties going to the original order. This also detects swapped coordinates that are still in
    range, which row-level validation cannot. ``nearby_pois`` is the selected candidate's count.
    """
    axis_orders_expr = """inline(array(
        struct(true AS in_order, given_lat AS lat, given_lon AS lon),
        struct(false AS in_order, given_lon AS lat, given_lat AS lon)))"""
    original_points = (
        places.filter(has_position())
        .select(*POINT_COLUMNS)
        .distinct()
        .toDF("given_lat", "given_lon")
    )
    candidates = checkpoint(
        original_points.selectExpr("*", axis_orders_expr)
        .withColumn("lon", expr("IF(lon > 180, lon - 360, lon)"))
        .filter(is_in_world_bounds())
    )
    poi_counts = (
        pois.filter(is_in_world_bounds())
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("nearby_pois"))
    )
    best_candidates = (
        sum_nearby(candidates, poi_counts, radius_m, "nearby_pois")
        .union(candidates.withColumn("nearby_pois", lit(0)))
        .groupBy("given_lat", "given_lon")
        .agg(F.max(struct("nearby_pois", "in_order", *POINT_COLUMNS)).alias("best"))
    )
    repairs = best_candidates.filter(
        "best.lat != given_lat OR best.lon != given_lon"
    ).selectExpr(
        "given_lat AS lat",
        "given_lon AS lon",
        "IF(best.in_order, 'wrapped', 'swapped') AS repair",
        "best.lat AS new_lat",
        "best.lon AS new_lon",
        "best.nearby_pois",
    )
    return lookup_join(
        places.select("gers_id", *POINT_COLUMNS),
        checkpoint(repairs),
        POINT_COLUMNS,
        "inner",
    )


def offsets_by_tile(places: DataFrame, pois: DataFrame) -> DataFrame:
    """Compute the median north and east offsets from released places to their POIs, per tile.

    Each place is paired with the nearest POI of the same name at any distance, unless another place
    is closer to that POI. An offset near ``median_distance_m`` indicates a systematic shift in one
    source, which makes radius matching miss pairs. Tiles with places but no pairs get null medians.
    """
    places, pois = (
        df.filter(is_in_world_bounds()).select(
            key, *POINT_COLUMNS, normalize_name("name").alias("name")
        )
        for df, key in ((places, "id"), (with_row_order(pois), "row_no"))
    )
    named_dfs = (df.filter("name != ''") for df in (places, pois))
    nearest_matches = nearest(*named_dfs, "row_no", 1, on="name")
    pairs = top_n_per_group(
        nearest_matches, ["row_no"], [to_millimetres("distance_m"), "id"], 1
    ).join(pois.selectExpr("row_no", "lat AS near_lat", "lon AS near_lon"), "row_no")
    north_offset = radians(col("near_lat") - col("lat"))
    east_offset = sin(radians(col("near_lon") - col("lon"))) * cos(radians("near_lat"))
    return (
        pairs.unionByName(places, allowMissingColumns=True)
        .withColumns(tile_of_point())
        .groupBy(*TILE_COLUMNS)
        .agg(
            count("row_no").alias("pair_count"),
            _quantized_median(north_offset * EARTH_RADIUS_M).alias("north_m"),
            _quantized_median(east_offset * EARTH_RADIUS_M).alias("east_m"),
            _quantized_median(col("distance_m")).alias("median_distance_m"),
        )
    )


def _quantized_median(metres: Column) -> Column:
    """Return the median after rounding to 0.1 m, or to whole kilometres from 1 km up.

    Rounding limits the number of distinct values the aggregation buffers per tile.
    """
    return median(
        when(F.abs(metres) < 1000, F.round(metres, 1)).otherwise(F.round(metres, -3))
    )
