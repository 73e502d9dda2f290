"""Tables that are updated incrementally with each release, writing only the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, to_json, when

from placeweave import schemas
from placeweave.conflation.gold import build_gold
from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.conflation.silver import PLACE_COLUMNS, POI_COLUMNS, enrich_places
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.functions.geo import midpoint
from placeweave.operators.radius_join import in_vicinity
from placeweave.reports.release_changes import bbox_corners
from placeweave.sources import files, releases
from placeweave.sources.layers import write_parquet
from placeweave.sources.scratch import checkpoint, temporary_pins
from placeweave.sources.tables import KeyedTable


class FeatureHistory:
    """SCD Type 2 history of each feature's bounding box, name, category and city."""

    _SCHEMA = (
        "id string, valid_from string, valid_to string, state struct<name:string,category:string,"
        "city:string,bbox:struct<xmin:double,xmax:double,ymin:double,ymax:double>>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, ["id", "valid_from"])

    def merge_all(self, features: DataFrame) -> None:
        """Merge every release of a feature table, oldest first."""
        for release in releases.list_releases(features):
            self.merge(features, release)

    def merge(self, features: DataFrame, release: str) -> None:
        """Merge a release, closing outdated versions and inserting new or changed ones."""
        if not _is_release_pending(self._table, release):
            return
        state = struct(*releases.LABELS, bbox_corners().alias("bbox"))
        incoming = features.filter(col("release_id") == release).select(
            "id", state.alias("new")
        )
        versions = array(
            struct("valid_from", lit(release).alias("valid_to"), "state"),
            struct(
                lit(release).alias("valid_from"),
                lit(None).alias("valid_to"),
                col("new").alias("state"),
            ),
        )
        changed = (
            self._table.read()
            .filter("valid_to IS NULL")
            .join(incoming, "id", "full")
            .filter("NOT state <=> new")
            .select("id", inline(versions))
            .filter("state IS NOT NULL")
        )
        write = self._table.upsert if self._table.labels() else self._table.replace
        write(changed, release)

    def read(self) -> DataFrame:
        """Return one row per version. ``valid_to`` is exclusive, and null for current versions."""
        versions = self._table.read().select("id", "valid_from", "valid_to", "state.*")
        return versions.withColumns(midpoint()).drop("bbox")


class ReleaseGold:
    """Gold table of the latest release's places, conflated against a single POI extract."""

    def __init__(
        self, spark: SparkSession, path: str, radius_m: float = MATCH_RADIUS_M
    ) -> None:
        self._path, self._radius_m = path, radius_m
        schema = f"id string, {schemas.GOLD}"
        self._table = KeyedTable(spark, files.join(path, "gold"), schema, ["id"])

    def apply(self, features: DataFrame, release: str, pois: DataFrame) -> DataFrame:
        """Apply a release to the gold table, conflating only new or changed places.

        Returns each id's ``outcome``: ``added``, ``removed``, ``rewritten`` or ``same``. The added
        and rewritten ids are written to :meth:`to_embed_path`. Idempotent: reapplying a release
        leaves the table unchanged and returns the same outcomes.
        """
        release = releases.release_id(release)
        if _is_release_pending(self._table, release):
            places = releases.get_release_places(features, release).withColumn(
                "gers_id", col("id")
            )
            with temporary_pins(features.sparkSession):
                self._update(
                    standardize_places(places), standardize_pois(pois), release
                )
        outcomes = self._outcomes(release)
        to_embed = outcomes.filter("outcome IN ('added', 'rewritten')").select("id")
        write_parquet(to_embed, self.to_embed_path(release))
        return outcomes

    def read(self) -> DataFrame:
        """Read the gold table, including each feature's original ``id``."""
        return self._table.read()

    def to_embed_path(self, release: str) -> str:
        """Return the output path for ids whose description the release added or changed."""
        return files.join(self._path, "to_embed", releases.release_id(release))

    def _update(self, places: DataFrame, pois: DataFrame, release: str) -> None:
        places = places.select("id", *PLACE_COLUMNS)
        if not self._table.labels():
            self._table.replace(
                build_gold(enrich_places(places, pois, self._radius_m, key="id")),
                release,
            )
            return
        # Comparing as JSON is null-safe and preserves signed zeros, which appear in descriptions.
        inputs_json = to_json(struct(*PLACE_COLUMNS))
        existing = self._table.read().select("id", inputs_json.alias("inputs"))
        incoming = places.withColumn("inputs", inputs_json)
        changed = checkpoint(incoming.join(existing, ["id", "inputs"], "left_anti"))
        nearby_pois = checkpoint(
            in_vicinity(pois.select(*POI_COLUMNS), changed, self._radius_m)
        )
        self._table.upsert(
            build_gold(enrich_places(changed, nearby_pois, self._radius_m, key="id")),
            release,
            remove=existing.join(places, "id", "left_anti"),
        )

    def _outcomes(self, release: str) -> DataFrame:
        next_release = next(
            (label for label in self._table.labels() if label > release), None
        )
        old = self._table.read(before=release).selectExpr("id", "gold_text AS old_text")
        new = self._table.read(before=next_release).select("id", "gold_text")
        outcome = (
            when(isnull("old_text"), "added")
            .when(isnull("gold_text"), "removed")
            .when(col("old_text") != col("gold_text"), "rewritten")
            .otherwise("same")
        )
        return old.join(new, "id", "full").select(
            "id", outcome.alias("outcome"), "gold_text"
        )


def _is_release_pending(table: KeyedTable, release: str) -> bool:
    """Return whether the release is not yet applied. Raise ValueError if it is out of order."""
    applied = table.labels()
    if applied and release not in applied and release < applied[-1]:
        raise ValueError(f"release {release} is older than the stored {applied[-1]}")
    return release not in applied
