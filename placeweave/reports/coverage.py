"""Reports on conflation match coverage and the POI attributes matched to places."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    percentile,
    try_divide,
    when,
)

from placeweave.conflation.matches import (
    MATCH_RADIUS_M,
    NEIGHBOURHOOD_RADIUS_M,
    drop_null_keys,
)
from placeweave.conflation.sites import Sites, find_sites
from placeweave.conflation.standardize import (
    standardize_places,
    standardize_pois,
    with_row_order,
)
from placeweave.functions.geo import POINT_COLUMNS
from placeweave.functions.text import empty_to_null, null_to_empty, strip
from placeweave.operators.match_counts import (
    distinct_matches,
    distinct_positions,
    count_matches,
)
from placeweave.operators.ranking import top_n_per_group, most_frequent
from placeweave.operators.skew import lookup_join
from placeweave.session import run_concurrently
from placeweave.sources.scratch import checkpoint

CANDIDATE_RADII_M = (10, 25, 50, 100, 500)
TOP_AMENITIES = 10

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def coverage(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Return a one-row summary of the match rate, matches per place row and matched POIs."""
    sites, counts, matched_pois = _count_matches_by_radius(places, pois, [radius_m])
    per_site = (
        counts.unionByName(
            sites.places.selectExpr("site", "1 AS weight"), allowMissingColumns=True
        )
        .groupBy("site")
        .agg(F.sum("count").alias("matches"), F.sum("weight").alias("weight"))
    )
    return _summarize_coverage(
        per_site.unionByName(matched_pois, allowMissingColumns=True)
    )


def silver_coverage(silver: DataFrame) -> DataFrame:
    """Compute the :func:`coverage` summary from an existing silver table."""
    by_match_count = silver.groupBy(array_size("osm_ids").alias("matches"))
    matched_pois = silver.select(explode("osm_ids").alias("osm_id")).distinct()
    counts = by_match_count.agg(count("*").alias("weight"))
    return _summarize_coverage(
        counts.unionByName(matched_pois, allowMissingColumns=True)
    )


def top_amenities(
    places: DataFrame,
    pois: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    top_n: int = TOP_AMENITIES,
) -> DataFrame:
    """Return the amenities most often matched to place rows."""
    sites = find_sites(places)
    per_site = sites.counts(pois, radius_m, "amenity").join(sites.row_weights(), "site")
    return _rank_amenities(per_site, col("count") * col("weight"), top_n)


def silver_top_amenities(silver: DataFrame, top_n: int = TOP_AMENITIES) -> DataFrame:
    """Compute the :func:`top_amenities` ranking from an existing silver table."""
    amenities = silver.select(explode("osm_amenities").alias("amenity"))
    return _rank_amenities(amenities, lit(1), top_n)


def coverage_by_city_and_category(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Count matched and dog-friendly place rows by city and category, by city, and overall."""
    sites = find_sites(places)
    by_site = sites.counts(pois, radius_m, "dog_friendly").groupBy("site")
    site_flags = by_site.agg(bool_or("dog_friendly").alias("dog_friendly"))
    place_rows = sites.places.select(
        "site", strip("city").alias("city"), null_to_empty("category").alias("category")
    )
    metrics = {
        "place_rows": count("*"),
        "matched_rows": count("dog_friendly"),
        "dog_friendly_rows": count_if("dog_friendly"),
    }
    base_counts = (
        lookup_join(place_rows, site_flags, ["site"])
        .groupBy("city", "category")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    # A rollup of empty input has no grand total, so add a zero-count row and filter it out below.
    placeholder_row = places.sparkSession.range(1).selectExpr(
        "''", "''", "0L", "0L", "0L"
    )
    level = grouping_id()
    grain = when(level == 0, "city_category").when(level == 1, "city").otherwise("all")
    return (
        base_counts.union(placeholder_row)
        .rollup("city", "category")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metrics))
        .filter("place_rows > 0 OR grain = 'all'")
        .select("grain", "city", "category", *metrics, _matched_pct())
    )


def radius_sweep(
    places: DataFrame, pois: DataFrame, radii_m: Sequence[int] = CANDIDATE_RADII_M
) -> DataFrame:
    """Count pairs, matched places, ambiguous places and matched POIs for each radius."""
    radii = sorted(set(radii_m))
    sites, counts, matched_pois = _count_matches_by_radius(places, pois, radii)
    per_site = (
        counts.groupBy("site", "radius_m")
        .agg(F.sum("count").alias("matches"))
        .join(sites.id_weights(), "site")
    )
    all_radii = places.sparkSession.range(1).select(
        explode(lit(radii)).alias("radius_m")
    )
    matches = col("matches")
    weight = col("weight")
    return (
        per_site.unionByName(matched_pois, allowMissingColumns=True)
        .unionByName(all_radii, allowMissingColumns=True)
        .groupBy(col("radius_m").cast("int").alias("radius_m"))
        .agg(
            _sum_or_zero(matches * weight).alias("pair_count"),
            _sum_or_zero(weight).alias("matched_places"),
            _sum_or_zero(when(matches >= 2, weight)).alias("ambiguous_places"),
            count("osm_id").alias("matched_pois"),
        )
    )


def unmatched_pois(
    places: DataFrame, pois: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Return the first row of each unmatched POI. These venues may be missing from the places."""
    pois = with_row_order(drop_null_keys(pois, "osm_id"))
    place_points = checkpoint(
        drop_null_keys(standardize_places(places), "gers_id")
        .select(*POINT_COLUMNS)
        .distinct()
    )
    poi_points = checkpoint(
        standardize_pois(pois).select("osm_id", *POINT_COLUMNS).distinct()
    )
    matched = distinct_matches(poi_points, place_points, [radius_m])
    first_rows = pois.groupBy("osm_id").agg(F.min("row_no").alias("row_no"))
    unmatched = first_rows.join(matched, "osm_id", "left_anti")
    return pois.join(unmatched, "row_no", "left_semi").select(
        "osm_id", "row_no", "lat", "lon", "amenity", "name"
    )


def neighbourhood_profile(
    places: DataFrame, pois: DataFrame, radius_m: float = NEIGHBOURHOOD_RADIUS_M
) -> DataFrame:
    """Summarise the POIs near each place: total count, dog-friendly count and amenity types."""
    sites = find_sites(places)
    # Each site has a count per nearby amenity. Repartition so both aggregations share one shuffle.
    profiles = (
        sites.counts(pois, radius_m, "amenity", "dog_friendly", in_place=True)
        .repartition("site")
        .groupBy("site", empty_to_null("amenity").alias("amenity"))
        .agg(
            F.expr("sum(count) AS pois"),
            F.expr("sum(count * int(dog_friendly)) AS dog_friendly"),
        )
        .groupBy("site")
        .agg(
            F.sum("pois").alias("poi_count"),
            F.sum("dog_friendly").alias("dog_friendly_count"),
            count("amenity").alias("amenity_kinds"),
            most_frequent("amenity", "pois").alias("top_amenity"),
        )
    )
    return lookup_join(sites.ids(), profiles, ["site"]).drop("site").fillna(0)


def _count_matches_by_radius(
    places: DataFrame, pois: DataFrame, radii_m: Sequence[float]
) -> tuple[Sites, DataFrame, DataFrame]:
    """Return the sites, their match counts per radius, and the matched POIs per radius."""
    spark = places.sparkSession
    sites, poi_points = run_concurrently(
        spark,
        lambda: find_sites(places),
        lambda: distinct_positions(standardize_pois(pois), "osm_id"),
    )
    site_points = checkpoint(sites.spots())
    return sites, *run_concurrently(
        spark,
        lambda: count_matches(site_points, poi_points, radii_m),
        lambda: distinct_matches(poi_points, site_points, radii_m),
    )


def _summarize_coverage(counts: DataFrame) -> DataFrame:
    """Aggregate rows holding either ``matches`` for ``weight`` places or a matched ``osm_id``.

    The exact percentile buffers one entry per distinct match count, not one per row.
    """
    weight = coalesce("weight", lit(0))
    matches = when(weight > 0, coalesce("matches", lit(0))).cast("bigint")
    totals = counts.agg(
        _sum_or_zero(weight).alias("place_rows"),
        _sum_or_zero(when(matches > 0, weight)).alias("matched_rows"),
        try_divide(F.sum(matches * weight), F.sum(weight)).alias("mean_matches"),
        percentile(matches, list(_QUANTILES.values()), weight).alias("quantiles"),
        F.max(matches).alias("max_matches"),
        count("osm_id").alias("matched_pois"),
    )
    return totals.select(
        "place_rows",
        "matched_rows",
        _matched_pct(),
        "mean_matches",
        *(get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)),
        "max_matches",
        "matched_pois",
    )


def _rank_amenities(df: DataFrame, mentions: Column, top_n: int) -> DataFrame:
    totals = (
        df.filter("amenity != ''")
        .groupBy("amenity")
        .agg(F.sum(mentions).alias("mentions"))
    )
    ranked = top_n_per_group(totals, [], [desc("mentions"), "amenity"], top_n)
    return ranked.select("rank_no", "amenity", "mentions")


def _matched_pct() -> Column:
    pct = try_divide(100.0 * col("matched_rows"), col("place_rows"))
    return coalesce(pct, lit(0.0)).alias("matched_pct")


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
