"""Incrementally update stored POIs and matches from the OSM change feed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    isnull,
    lit,
    sort_array,
    struct,
)

from placeweave.conflation.matches import (
    OSM_ELEMENT_KEY,
    MATCH_RADIUS_M,
    first_of_copies,
    drop_null_keys,
)
from placeweave.conflation.standardize import standardize_places, with_row_order
from placeweave.functions.geo import (
    POINT_COLUMNS,
    TILE_COLUMNS,
    has_position,
    is_in_world_bounds,
    tile_of_point,
)
from placeweave.functions.text import is_truthy
from placeweave.operators.neighbours import sum_nearby
from placeweave.operators.radius_join import radius_join
from placeweave.operators.skew import anti_join, semi_join
from placeweave.schemas import require_columns, with_optional_columns
from placeweave.session import run_concurrently
from placeweave.sources import files
from placeweave.sources.point_table import PointTable
from placeweave.sources.scratch import checkpoint, checkpoint_and_count
from placeweave.sources.tables import KeyedTable

ELEMENT = list(OSM_ELEMENT_KEY)

_FIRST_STEP = "extract"
_COLUMNS_NOTE = "_columns.json"
_VERSION = ["osm_version", "change_id"]
_POI_TYPES = {
    "osm_type": "string",
    "osm_id": "bigint",
    "lat": "double",
    "lon": "double",
    "amenity": "string",
    "name": "string",
    "dog_friendly": "string",
    "row_no": "bigint",
    "change_id": "bigint",
    "osm_version": "int",
    "is_deleted": "boolean",
}
_PLACE = "gers_id string, lat double, lon double"
_POI = "osm_type string, osm_id bigint, lat double, lon double, dog_friendly string"
_MATCHES = "gers_id string, osm_ids array<bigint>, has_dog_friendly boolean"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per element by version, breaking ties by highest ``change_id``."""
    typed_changes = _cast_to_stored_schema(
        changes.withColumn("is_deleted", col("change_kind") == "delete")
    )
    latest = F.max(struct(*_VERSION, *typed_changes.drop(*ELEMENT, *_VERSION).columns))
    return (
        typed_changes.groupBy(*ELEMENT)
        .agg(latest.alias("new"))
        .select(*ELEMENT, "new.*")
    )


def find_stale_tiles(
    places: DataFrame,
    pois: DataFrame,
    changes: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    *,
    reduced: bool = False,
) -> DataFrame:
    """Return the silver tiles that a tiled run must rebuild after a batch of changes.

    A place in the release is affected if it is near a changed element's old or new position, which
    may be in a neighbouring tile. Set ``reduced`` if the changes come from :func:`latest_changes`
    and the POIs are already filtered to the changed elements.
    """
    if not reduced:
        changes = checkpoint(latest_changes(changes))
        pois = semi_join(pois, changes, ELEMENT)
    changed_points = (
        pois.select(*POINT_COLUMNS)
        .union(_drop_deleted(changes).select(*POINT_COLUMNS))
        .groupBy(*POINT_COLUMNS)
        .count()
    )
    place_points = checkpoint(
        places.filter(is_in_world_bounds())
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("places"))
    )
    affected_points = sum_nearby(place_points, changed_points, radius_m, "count")
    return (
        place_points.withColumn("affected", lit(0))
        .union(affected_points.select(*POINT_COLUMNS, lit(0), "places"))
        .withColumns(tile_of_point())
        .groupBy(*TILE_COLUMNS)
        .agg(
            F.sum("places").alias("place_count"),
            F.sum("affected").alias("affected_places"),
        )
        .filter("affected_places > 0")
    )


class IncrementalPoiStore:
    """A stored POI extract that is kept up to date by upserting changes.

    Versions and tombstones are retained, so late, duplicate or out-of-order changes cannot
    overwrite a newer change or restore a deleted element.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        metadata = files.read_metadata(spark, files.join(path, _COLUMNS_NOTE))
        self._open(dict(metadata["further"]) if metadata else {})

    def is_loaded(self) -> bool:
        """Return whether the initial extract has been loaded."""
        has_metadata = files.exists(self._spark, files.join(self._path, _COLUMNS_NOTE))
        return has_metadata and _FIRST_STEP in self._table.labels()

    def load(self, pois: DataFrame) -> None:
        """Load the initial extract with all its columns, unless one is already loaded."""
        require_columns(pois, [*ELEMENT, "lat", "lon"], "the POI extract")
        if not self.is_loaded():
            extra_types = pois.drop(*_POI_TYPES).dtypes
            metadata_path = files.join(self._path, _COLUMNS_NOTE)
            files.write_note(self._spark, metadata_path, {"further": extra_types})
            self._open(dict(extra_types))
            numbered_pois = pois if "row_no" in pois.columns else with_row_order(pois)
            self._table.replace(
                _cast_to_stored_schema(numbered_pois, self._types), _FIRST_STEP
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes atomically. Skip the write if none of them are new."""
        new_changes, change_count = checkpoint_and_count(self.news(changes))
        if change_count:
            self.store(new_changes)

    def news(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per element, if it is newer than the stored version."""
        applied_changes = self._table.read(only=changes).filter("change_id IS NOT NULL")
        stored_versions = applied_changes.select(
            *ELEMENT, struct(*_VERSION).alias("known")
        )
        is_newer = isnull("known") | (struct(*_VERSION) > col("known"))
        return (
            latest_changes(changes)
            .join(stored_versions, ELEMENT, "left")
            .filter(is_newer)
            .drop("known")
        )

    def store(self, new_changes: DataFrame) -> None:
        """Upsert the changes returned by :meth:`news`."""
        self._table.upsert(_cast_to_stored_schema(new_changes, self._types))

    def read(self, *, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the elements in ``only``.

        An updated row has a ``change_id`` instead of a ``row_no`` and contains only the values
        from that change. Other rows are returned as loaded.
        """
        return _drop_deleted(self._table.read(only=only))

    def _open(self, extra_types: Mapping[str, str]) -> None:
        self._types = _POI_TYPES | extra_types
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in self._types.items())
        self._table = KeyedTable(
            self._spark, self._path, schema, ELEMENT, bucket_by=ELEMENT
        )


class IncrementalMatchStore:
    """Place-to-POI matches, updated incrementally with the same result as a full rebuild.

    Places and POIs are stored both by ID and by area, so a batch reads only the data it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, radius_m: float = MATCH_RADIUS_M
    ) -> None:
        table_path = partial(files.join, path)
        key_cols = ["gers_id"]
        self._radius_m = radius_m
        self._pois = IncrementalPoiStore(spark, table_path("pois"))
        self._poi_map = PointTable(
            spark, table_path("poi_map"), _POI, ELEMENT, radius_m
        )
        self._places = KeyedTable(
            spark, table_path("places"), _PLACE, key_cols, bucket_by=key_cols
        )
        self._place_map = PointTable(
            spark, table_path("place_map"), _PLACE, key_cols, radius_m
        )
        self._matches = KeyedTable(
            spark, table_path("matches"), _MATCHES, key_cols, bucket_by=key_cols
        )

    def load(self, places: DataFrame, pois: DataFrame) -> None:
        """Load the initial places, POIs and their matches, unless they are already loaded."""
        derived_tables = self._place_map, self._poi_map, self._matches
        if all(_FIRST_STEP in table.labels() for table in derived_tables):
            return
        pois = pois.select(*(name for name in pois.columns if name in _POI_TYPES))
        places = drop_null_keys(standardize_places(places), "gers_id")
        run_concurrently(
            places.sparkSession,
            lambda: self._pois.load(pois),
            lambda: self._places.replace(places, _FIRST_STEP),
        )
        places, pois = self._places.read(), self._pois.read()
        run_concurrently(
            places.sparkSession,
            lambda: self._place_map.replace(places, _FIRST_STEP),
            lambda: self._poi_map.replace(pois, _FIRST_STEP),
            lambda: self._matches.replace(self._match(places, pois), _FIRST_STEP),
        )

    def apply(self, changes: DataFrame, *, report: bool = True) -> DataFrame | None:
        """Recompute matches for places near a changed element's old or new position.

        If ``report`` is set, return the places whose ``osm_ids`` changed, with their ``gained_ids``
        and ``lost_ids``. The POI store is written last, so a partially failed batch can be retried
        safely.
        """
        new_changes, change_count = checkpoint_and_count(self._pois.news(changes))
        if not change_count:
            return (
                _diff_matches(self.read().limit(0), self.read().limit(0))
                if report
                else None
            )
        spark = changes.sparkSession
        # Only these need removing from the spatial index; the upsert replaces the other elements' rows.
        removals = new_changes.filter(
            col("is_deleted") | ~has_position().eqNullSafe(True)
        )
        affected_places, _ = run_concurrently(
            spark,
            lambda: self._affected_by(new_changes),
            lambda: self._poi_map.upsert(_drop_deleted(new_changes), remove=removals),
        )
        new_matches = self._match(
            affected_places, checkpoint(self._poi_map.around(affected_places))
        )
        match_diff = None
        if report:
            new_matches = checkpoint(new_matches)
            match_diff = _diff_matches(
                self._matches.read(only=affected_places), new_matches
            )
        self._matches.upsert(new_matches)
        self._pois.store(new_changes)
        return match_diff

    def read(self) -> DataFrame:
        """Return each place's ``osm_ids`` in ascending order and whether any match is dog-friendly."""
        return self._matches.read()

    def _affected_by(self, new_changes: DataFrame) -> DataFrame:
        """Return all rows for places near a changed element's old or new position."""
        changed_points = checkpoint(
            self._pois.read(only=new_changes)
            .unionByName(_drop_deleted(new_changes))
            .select(*POINT_COLUMNS)
        )
        nearby_places = radius_join(
            checkpoint(self._place_map.around(changed_points)),
            changed_points,
            self._radius_m,
            collapse=first_of_copies,
        )
        return checkpoint(
            self._places.read(
                only=checkpoint(nearby_places.select("gers_id").distinct())
            )
        )

    def _match(self, places: DataFrame, pois: DataFrame) -> DataFrame:
        pois = drop_null_keys(pois, "osm_id").select(
            "osm_id", "lat", "lon", is_truthy("dog_friendly").alias("dog_friendly")
        )
        matched_pairs = radius_join(
            places, pois, self._radius_m, collapse=first_of_copies
        )
        place_defaults = places.selectExpr(
            "gers_id", "NULL AS osm_id", "false AS dog_friendly"
        )
        return (
            matched_pairs.select(*place_defaults.columns)
            .union(place_defaults)
            .groupBy("gers_id")
            .agg(
                sort_array(collect_set("osm_id")).alias("osm_ids"),
                bool_or("dog_friendly").alias("has_dog_friendly"),
            )
        )


def _cast_to_stored_schema(
    rows: DataFrame, column_types: Mapping[str, str] = _POI_TYPES
) -> DataFrame:
    aligned_df = with_optional_columns(rows, column_types)
    return aligned_df.selectExpr(
        *(f"CAST(`{name}` AS {dtype})" for name, dtype in column_types.items())
    )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter("is_deleted IS NOT TRUE").drop("osm_version", "is_deleted")


def _diff_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        after.join(before.selectExpr("gers_id", "osm_ids AS old_ids"), "gers_id")
        .filter("osm_ids != old_ids")
        .select(
            "gers_id",
            "osm_ids",
            array_except("osm_ids", "old_ids").alias("gained_ids"),
            array_except("old_ids", "osm_ids").alias("lost_ids"),
        )
    )
