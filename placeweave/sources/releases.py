"""Read published releases and user-supplied place files as points within a bounding box."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from placeweave import schemas
from placeweave.functions.box import BoundingBox
from placeweave.functions.geo import midpoint, tile_of_point
from placeweave.operators.ranking import smallest_n_per_group
from placeweave.sources import files

# Themes supported for conflation, mapped to their default feature types.
THEME_TYPES = {"places": "place", "divisions": "division", "base": "bathymetry"}
THEMES = tuple(THEME_TYPES)

LABELS = ["name", "category", "city"]
_PARTITION_COLUMNS = ["release_id", "theme", "feature_type"]


def release_id(release: str | None) -> str:
    """Return the full release ID. A date without a version suffix defaults to ``.0``."""
    release = (release or "").strip()
    if not release:
        raise ValueError("a release is required, such as '2026-01-21'")
    return release if "." in release else f"{release}.0"


def check_themes(themes: Iterable[str]) -> None:
    """Raise ``ValueError`` if any theme is not supported for conflation."""
    unknown = [theme for theme in themes if theme not in THEME_TYPES]
    if unknown:
        raise ValueError(f"unknown theme {unknown[0]!r}; choose from {list(THEMES)}")


def release_folder(
    root: str, release: str, theme: str, feature_type: str | None = None
) -> str:
    """Return the path to one feature type of a release in the publisher's directory layout."""
    check_themes([theme])
    resolved_type = feature_type or THEME_TYPES[theme]
    return files.join(
        root, "release", release_id(release), f"theme={theme}", f"type={resolved_type}"
    )


def store_releases(features: DataFrame, root: str) -> None:
    """Write features partitioned by release, theme and type to enable partition pruning.

    Each partition is sorted by tile, so bounding box filters can skip most files using their
    statistics.
    """
    sorted_df = features.withColumns(midpoint()).orderBy(
        *_PARTITION_COLUMNS, *tile_of_point().values(), "id"
    )
    writer = sorted_df.select(*features.columns).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(str(root))


def check_release(spark: SparkSession, source: str, release: str) -> None:
    """Raise ``FileNotFoundError`` if the source is missing or contains only other releases."""
    if _has_release_folders(spark, source):
        is_missing = not files.exists(
            spark, files.join(source, "release", release_id(release))
        )
    else:
        features = _read_feature_table(spark, source)
        is_missing = (
            filter_by_release(features, release).isEmpty() and not features.isEmpty()
        )
    if is_missing:
        raise FileNotFoundError(f"release {release_id(release)} not found in {source}")


def read_theme(
    spark: SparkSession,
    source: str,
    release: str,
    theme: str,
    feature_type: str | None = None,
) -> DataFrame:
    """Read one feature type of a release from the publisher's directory layout or a table."""
    path = release_folder(source, release, theme, feature_type)
    if _has_release_folders(spark, source):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"release folder not found: {path}")
        return spark.read.parquet(path)
    check_release(spark, source, release)
    return filter_by_release(_read_feature_table(spark, source), release).filter(
        _matches_feature_type(theme, feature_type)
    )


def list_feature_types(
    spark: SparkSession, source: str, release: str
) -> list[tuple[str, str]]:
    """List a release's (theme, feature type) pairs for supported themes. The result is small."""
    check_release(spark, source, release)
    if _has_release_folders(spark, source):
        return sorted(
            (theme, unquote(path.rpartition("/type=")[2]))
            for theme in THEMES
            for path in files.matching(
                spark, release_folder(source, release, theme, "*")
            )
        )
    types_df = filter_by_release(_read_feature_table(spark, source), release).select(
        "theme", "feature_type"
    )
    return sorted(
        map(
            tuple,
            types_df.filter(types_df.theme.isin(*THEMES)).dropna().distinct().collect(),
        )
    )


def list_releases(features: DataFrame) -> list[str]:
    """List release IDs, oldest first. With about one release a month, they are safe to collect."""
    return sorted(
        row.release_id for row in features.select("release_id").distinct().collect()
    )


def filter_by_release(features: DataFrame, release: str) -> DataFrame:
    """Filter features to a single release."""
    return features.filter(col("release_id") == release_id(release))


def select_themes(
    features: DataFrame, release: str | None, themes: Sequence[str]
) -> DataFrame:
    """Filter features by theme and release. If ``release`` is ``None``, include all releases."""
    check_themes(themes)
    if release is not None:
        features = filter_by_release(features, release)
    return features.filter(reduce(or_, map(_matches_feature_type, themes), lit(False)))


def get_release_places(features: DataFrame, release: str | None) -> DataFrame:
    """Return a release's places, with ``lat`` and ``lon`` set to the bounding box midpoint."""
    return select_themes(features, release, ["places"]).withColumns(midpoint())


def get_division_areas(features: DataFrame, release: str) -> DataFrame:
    """Return a release's administrative division areas."""
    return filter_by_release(features, release).filter(
        "theme = 'divisions' AND feature_type = 'division_area'"
    )


def sample_places(
    source: DataFrame, bbox: BoundingBox, theme: str, limit: int | None = None
) -> DataFrame:
    """Filter a place source to the bounding box and add a ``theme`` column.

    A source with a ``bbox`` column is projected to IDs, midpoints and labels; one with ``lat`` and
    ``lon`` keeps all its columns. ``id`` is used if the ``gers_id`` column is missing. ``limit``
    keeps the smallest IDs, so the sample is deterministic.
    """
    check_themes([theme])
    if "gers_id" not in source.columns:
        source = source.withColumnRenamed("id", "gers_id")
    if "bbox" in source.columns:
        schemas.require_columns(source, ["gers_id"], "the place source")
        label_columns = [label for label in LABELS if label in source.columns]
        places = source.filter(bbox.contains_midpoint()).withColumns(midpoint())
        places = places.select("gers_id", "lat", "lon", *label_columns)
    else:
        schemas.require_columns(source, ["gers_id", "lat", "lon"], "the place source")
        places = source.filter(bbox.contains_point())
    if limit is not None:
        places = smallest_n_per_group(
            places, [], [isnull("gers_id"), "gers_id", "lat", "lon"], limit
        )
    return places.withColumn("theme", lit(theme))


def _has_release_folders(spark: SparkSession, source: str) -> bool:
    if not files.exists(spark, source):
        raise FileNotFoundError(f"release source not found: {source}")
    return files.exists(spark, files.join(source, "release"))


def _read_feature_table(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(schemas.RELEASE_FEATURES).parquet(str(source))


def _matches_feature_type(theme: str, feature_type: str | None = None) -> Column:
    resolved_type = feature_type or THEME_TYPES[theme]
    return (col("theme") == theme) & (col("feature_type") == resolved_type)
