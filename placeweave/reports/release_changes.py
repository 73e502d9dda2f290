"""Change detection between releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    expr,
    get,
    isnull,
    lit,
    struct,
    when,
)

from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.functions.geo import BBOX_FIELDS, distance_or_null, midpoint
from placeweave.functions.text import normalize_name
from placeweave.operators.radius_join import radius_join
from placeweave.sources.releases import (
    list_releases,
    filter_by_release,
    get_release_places,
)
from placeweave.sources.scratch import checkpoint

COMPARED_FIELDS = ["theme", "feature_type", "bbox", "name", "category", "city"]


def bbox_corners() -> Column:
    """Normalise ``bbox`` for comparison, so that a null box becomes a struct of four nulls."""
    return struct(*(col(f"bbox.{field}").alias(field) for field in BBOX_FIELDS))


def diff_releases(features: DataFrame, old_release: str, new_release: str) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` ids with changed fields and distance moved."""

    def get_snapshot(release: str, alias: str) -> DataFrame:
        snapshot = filter_by_release(features, release).withColumns(
            {**midpoint(), "bbox": bbox_corners()}
        )
        return snapshot.select(
            "id", struct(*COMPARED_FIELDS, "lat", "lon").alias(alias)
        )

    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_fields = (
        when(
            expr(f"change_kind = 'changed' AND NOT old.{field} <=> new.{field}"), field
        )
        for field in COMPARED_FIELDS
    )
    return (
        get_snapshot(old_release, "old")
        .join(get_snapshot(new_release, "new"), "id", "full")
        .filter("NOT old <=> new")
        .withColumn("change_kind", change_kind)
        .select(
            "id",
            "change_kind",
            array_compact(array(*changed_fields)).alias("changed_fields"),
            distance_or_null("old.lat", "old.lon", "new.lat", "new.lon").alias(
                "moved_m"
            ),
        )
    )


def id_churn(features: DataFrame, radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """Detect id changes, where a release removes a place and adds a nearby one of the same name."""
    release_ids = lit(list_releases(features)).cast("array<string>")
    release_no = array_position(release_ids, col("release_id")).cast("int")
    places = get_release_places(features, None).select(
        "id", "release_id", "name", "lat", "lon"
    )
    current = places.filter(release_no > 1)
    previous = places.withColumn("release_id", get(release_ids, release_no)).dropna(
        subset="release_id"
    )

    def anti_join_places(left: DataFrame, right: DataFrame, id_alias: str) -> DataFrame:
        left_only = left.join(right, ["id", "release_id"], "left_anti").withColumn(
            "name", normalize_name("name")
        )
        return checkpoint(left_only.withColumnRenamed("id", id_alias)).filter(
            "name != ''"
        )

    removed = anti_join_places(previous, current, "old_id")
    added = anti_join_places(current, previous, "new_id")
    pairs = radius_join(removed, added, radius_m, on=["release_id", "name"])
    return pairs.select("release_id", "old_id", "new_id", "distance_m")
