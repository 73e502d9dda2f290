"""Reports on POI tags and categories, both in the source data and as matched to places."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    instr,
    isnotnull,
    left,
    lit,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from placeweave.conflation.matches import MATCH_RADIUS_M, drop_null_keys
from placeweave.conflation.sites import find_sites
from placeweave.conflation.standardize import standardize_pois
from placeweave.functions.geo import POINT_COLUMNS
from placeweave.functions.strict_json import with_parsed_json
from placeweave.functions.text import lower, empty_to_null, strip
from placeweave.operators.match_counts import (
    distinct_matches,
    distinct_positions,
    count_matches,
)
from placeweave.operators.ranking import top_n_per_group, most_frequent
from placeweave.operators.skew import lookup_join
from placeweave.sources.scratch import checkpoint

# The error of a frequent-items sketch with m counters is less than this factor times total / m.
_SKETCH_ERROR_FACTOR = 4
_SKETCH_MERGE_GROUPS = 64


def merge_tags(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Return the distinct values (in POI order) and the POI count for each place and tag key."""
    sites = find_sites(places)
    matches = sites.matches(pois, radius_m, "osm_tags").repartition("site")
    ordered_values = sort_array(collect_list(struct("row_no", "tag_value"))).tag_value
    merged = (
        _explode_tags(matches, "site", "row_no")
        .filter("tag_value IS NOT NULL")
        .groupBy("site", "tag_key", "tag_value")
        .agg(F.min("row_no").alias("row_no"), count("*").alias("pois"))
        .groupBy("site", "tag_key")
        .agg(ordered_values.alias("tag_values"), F.sum("pois").alias("poi_count"))
    )
    return lookup_join(sites.ids(), merged, ["site"], "inner").drop("site")


def tag_conflicts(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """For each tag key, count the places whose matched POIs have conflicting values."""
    sites = find_sites(places)
    matches = sites.matches(pois, radius_m, "osm_tags").repartition("site")
    conflict_count = F.sum(when(col("values") > 1, col("weight")).otherwise(0))
    return (
        _explode_tags(matches, "site")
        .filter("tag_value != ''")
        .groupBy("site", "tag_key")
        .agg(count_distinct("tag_value").alias("values"))
        .join(sites.id_weights(), "site")
        .groupBy("tag_key")
        .agg(
            F.sum("weight").alias("place_count"),
            conflict_count.alias("conflict_count"),
            (conflict_count / F.sum("weight")).alias("conflict_rate"),
            F.max("values").alias("max_values"),
        )
    )


def tag_key_usage(pois: DataFrame) -> DataFrame:
    """Compute the frequency, fill rate, cardinality and top value of each original tag key.

    Original tags are parsed from ``raw_tags``, or taken from ``osm_tags`` if it is null or invalid.
    """
    parsed = with_parsed_json(pois, "raw_tags", "map<string,string>", "original")
    tags = _explode_tags(
        parsed.withColumn("osm_tags", coalesce("original", "osm_tags"))
    )
    filled_count = F.sum(when(isnotnull("value"), col("count")).otherwise(0))
    usage = (
        tags.groupBy("tag_key", empty_to_null("tag_value").alias("value"))
        .count()
        .groupBy("tag_key")
        .agg(
            F.sum("count").alias("row_count"),
            filled_count.alias("filled_count"),
            count("value").alias("distinct_values"),
            most_frequent("value", "count").alias("top_value"),
        )
    )
    return usage.withColumn(
        "fill_rate", col("filled_count") / pois.select(count("*")).scalar()
    )


def frequent_tags(pois: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find tags with a relative frequency of at least ``min_support`` without shuffling tag rows.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    The frequency error is at most ``min_support / 4``, so no tag below ``min_support / 2`` is
    reported.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / (min_support / 4))
    items = _explode_tags(pois).filter("tag_value != ''")
    items = items.selectExpr(
        "spark_partition_id() AS task",
        "concat(length(tag_key), ' ', tag_key, tag_value) AS item",
    )
    merge_aggs = (
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total_items").alias("total_items"),
    )
    merged = (
        items.groupBy("task")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
            count("*").alias("total_items"),
        )
        .groupBy(col("task") % _SKETCH_MERGE_GROUPS)
        .agg(*merge_aggs)
        # Group by a constant, since a global aggregate fails on tasks with no sketch to return.
        .groupBy(lit(True))
        .agg(*merge_aggs)
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))"
    key_length = substring_index("item", " ", 1).cast("int")
    key_and_value = substr("item", instr("item", " ") + 1)
    return (
        merged.selectExpr("total_items", top_k_expr)
        .filter(col("count") >= col("total_items") * min_support * 0.75)
        .select(
            left(key_and_value, key_length).alias("tag_key"),
            substr(key_and_value, key_length + 1).alias("tag_value"),
            col("count").alias("approx_count"),
            "total_items",
        )
    )


def category_crosswalk(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Compute the co-occurrence count, share and lift of each place category and POI amenity."""
    places = drop_null_keys(places, "gers_id").filter("category != ''")
    sites = find_sites(places, ["gers_id", "category"])
    pois = drop_null_keys(standardize_pois(pois), "osm_id").filter("amenity != ''")
    amenity_points = distinct_positions(
        pois.withColumn("offer", struct("osm_id", "amenity")), "offer", ["amenity"]
    )
    by_site_category = sites.places.groupBy("site", "category")
    weights = by_site_category.agg(count_distinct("gers_id").alias("weight"))
    counts = checkpoint(
        count_matches(sites.spots(), amenity_points, [radius_m], ["amenity"])
        .join(weights, "site")
        .groupBy("category", "amenity")
        .agg(F.sum(col("count") * col("weight")).alias("pair_count"))
    )
    total = F.sum("pair_count")
    shares = counts.select(
        "*",
        (col("pair_count") / total.over(Window.partitionBy("category"))).alias(
            "category_share"
        ),
        total.over(Window.partitionBy("amenity")).alias("of_amenity"),
    )
    lift = col("category_share") / (col("of_amenity") / counts.select(total).scalar())
    return shares.withColumn("lift", lift).drop("of_amenity")


def top_cuisines(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M, top_n: int = 5
) -> DataFrame:
    """Return the top cuisines in each city, ranked by the number of POIs near its places."""
    cuisine_pois = drop_null_keys(pois, "osm_id").filter("cuisine != ''")
    cuisine_pois = cuisine_pois.select(
        struct("osm_id", "cuisine").alias("menu"), *POINT_COLUMNS
    )
    city_points = places.select(strip("city").alias("city"), *POINT_COLUMNS).filter(
        "city != ''"
    )
    matches = distinct_matches(
        checkpoint(cuisine_pois.distinct()),
        checkpoint(city_points.distinct()),
        [radius_m],
        ["city"],
    )
    cuisine_counts = (
        matches.select(
            "city", "menu.osm_id", explode(split("menu.cuisine", ";")).alias("cuisine")
        )
        .withColumn("cuisine", lower(strip("cuisine")))
        .filter("cuisine != ''")
        .groupBy("city", "cuisine")
        .agg(count_distinct("osm_id").alias("poi_count"))
    )
    ranked = top_n_per_group(
        cuisine_counts, ["city"], [desc("poi_count"), "cuisine"], top_n
    )
    return ranked.select("city", "rank_no", "cuisine", "poi_count")


def _explode_tags(df: DataFrame, *keep_columns: str) -> DataFrame:
    return df.select(*keep_columns, explode("osm_tags").alias("tag_key", "tag_value"))
