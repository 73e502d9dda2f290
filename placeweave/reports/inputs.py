"""Data quality reports on the conflation inputs: counts, invalid rows and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    lit,
    nanvl,
    struct,
    when,
)

from placeweave.conflation.matches import drop_null_keys
from placeweave.functions.geo import has_position
from placeweave.functions.text import normalize_id, null_to_empty, strip
from placeweave.operators.diameter import compute_diameters
from placeweave.operators.skew import semi_join
from placeweave.schemas import require_columns
from placeweave.sources.scratch import checkpoint

POI_STATE_COLUMNS = ["lat", "lon", "amenity", "name", "dog_friendly"]


def input_profile(places: DataFrame, pois: DataFrame) -> DataFrame:
    """Return one row with the exact row counts and distinct id counts of both inputs."""

    def count_ids(ids: DataFrame, total_alias: str, distinct_alias: str) -> DataFrame:
        return ids.toDF("id").agg(
            count("*").alias(total_alias), count_distinct("id").alias(distinct_alias)
        )

    place_ids = places.select(normalize_id(col("gers_id").cast("string")))
    counts = count_ids(place_ids, "place_rows", "distinct_gers_ids").unionByName(
        count_ids(pois.select("osm_id"), "poi_rows", "distinct_osm_ids"),
        allowMissingColumns=True,
    )
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns))


def with_validation_errors(df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``reasons`` array of the failed id and coordinate checks, empty for valid rows."""
    require_columns(df, [id_column, "lat", "lon"], "the input")
    lat, lon = (
        nanvl(col(axis).try_cast("double"), lit(None)) for axis in ("lat", "lon")
    )
    error_conditions = {
        "missing_id": null_to_empty(strip(col(id_column).cast("string"))) == "",
        "missing_coordinate": lat.isNull() | lon.isNull(),
        "out_of_range": (F.abs(lat) > 90) | (F.abs(lon) > 180),
        "zero_point": (lat == 0) & (lon == 0),
    }
    errors = array(
        *(when(condition, reason) for reason, condition in error_conditions.items())
    )
    return df.withColumn("reasons", array_compact(errors))


def duplicate_place_ids(places: DataFrame) -> DataFrame:
    """Report duplicate place ids and how much their rows differ, since those rows share matches."""
    normalized = places.select(
        normalize_id("gers_id").alias("gers_id"),
        col("gers_id").alias("spelling"),
        "name",
        "lat",
        "lon",
    )
    duplicates = checkpoint(_filter_to_duplicate_keys(normalized, "gers_id"))
    counts = duplicates.groupBy("gers_id").agg(
        count("*").alias("row_count"),
        count_distinct("spelling").alias("spellings"),
        count_distinct("name").alias("name_count"),
        count_distinct(when(has_position(), col("lat")), "lon").alias("position_count"),
    )
    spreads = compute_diameters(duplicates, "gers_id").withColumnRenamed(
        "diameter_m", "spread_m"
    )
    return counts.join(spreads, "gers_id", "left")


def poi_id_conflicts(pois: DataFrame) -> DataFrame:
    """Classify each duplicate POI id as a ``copy``, a ``conflict`` or a ``type_clash``."""
    types_differ = col("least_type") != col("greatest_type")
    verdict = (
        when(types_differ, "type_clash")
        .when(col("state_count") > 1, "conflict")
        .otherwise("copy")
    )
    return (
        _filter_to_duplicate_keys(pois, "osm_id")
        .groupBy("osm_id")
        .agg(
            count("*").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            _count_distinct_with_nulls(*POI_STATE_COLUMNS).alias("state_count"),
            F.min("osm_type").alias("least_type"),
            F.max("osm_type").alias("greatest_type"),
        )
        .select(
            "osm_id",
            "row_count",
            "first_row_no",
            "state_count",
            verdict.alias("verdict"),
        )
    )


def _filter_to_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows with a duplicate key. Finding the keys first avoids shuffling the wide columns."""
    duplicate_keys = checkpoint(
        drop_null_keys(df, key).groupBy(key).count().filter("count > 1").select(key)
    )
    return semi_join(df, duplicate_keys, [key])


def _count_distinct_with_nulls(*columns: str) -> Column:
    """Count distinct combinations, including those with nulls, which ``count_distinct`` skips."""
    return count_distinct(struct(*columns))
