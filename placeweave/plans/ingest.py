"""Raw layer ingestion: theme samples, POIs from map responses, the POI extract and quarantine."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import timedelta
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from placeweave.functions.box import DEFAULT_BBOX, BoundingBox
from placeweave.reports.inputs import with_validation_errors
from placeweave.sources import files, releases, responses
from placeweave.sources.layers import read_parquet, write_and_count, write_parquet
from placeweave.sources.pois import DEFAULT_TAG_COLUMNS, extract_pois, select_pois
from placeweave.sources.scratch import checkpoint

log = logging.getLogger(__name__)

SAMPLE_REUSE_PERIOD = timedelta(hours=24)
_SAMPLE_METADATA_FILE = "_sample.json"
_CATALOG_SCHEMA = (
    "theme string, feature_type string, is_default boolean, feature_count bigint, "
    "sample_count bigint, south double, west double, north double, east double"
)


@dataclass(frozen=True)
class Sample:
    """A stored theme sample, with its row counts and whether it was reused."""

    rows: DataFrame
    rows_read: int
    rows_kept: int
    reused: bool


def sample_folder(samples: str, theme: str, feature_type: str | None = None) -> str:
    """Return a sample's directory under ``samples``. Default feature types use just the theme name."""
    if not feature_type or feature_type == releases.THEME_TYPES[theme]:
        return files.join(samples, theme)
    return files.join(samples, f"{theme}.{quote(feature_type, safe='')}")


def ingest_theme(
    spark: SparkSession,
    samples: str,
    theme: str = "places",
    *,
    release_source: str | None = None,
    release: str | None = None,
    feature_type: str | None = None,
    source: str | None = None,
    box: BoundingBox = DEFAULT_BBOX,
    limit: int | None = None,
    reuse_period: timedelta = SAMPLE_REUSE_PERIOD,
) -> Sample:
    """Write one theme's places within the bounding box, leaving other samples untouched.

    An explicit ``source`` file overrides the release and is always read. Releases are immutable,
    so a cached sample for the same request is reused within ``reuse_period``.
    """
    releases.check_themes([theme])
    if not source and not release_source:
        raise ValueError(
            f"theme {theme!r} needs a release source or a source file of its own"
        )
    folder = sample_folder(samples, theme, feature_type)
    metadata_path = files.join(folder, _SAMPLE_METADATA_FILE)
    origin = (
        [str(source)] if source else [str(release_source), releases.release_id(release)]
    )
    request = {"origin": origin, "box": list(astuple(box)), "limit": limit}

    metadata = None if source else files.read_metadata(spark, metadata_path)
    expiry_cutoff = time.time() - reuse_period.total_seconds()
    if (
        metadata
        and metadata["request"] == request
        and metadata["written_at"] > expiry_cutoff
    ):
        sample = Sample(
            spark.read.parquet(folder),
            metadata["rows_read"],
            metadata["rows_kept"],
            True,
        )
    else:
        if source:
            source_df = read_parquet(spark, source, "place source")
        else:
            source_df = releases.read_theme(
                spark, release_source, release, theme, feature_type
            )
        sample_df, sample_count = write_and_count(
            releases.sample_places(source_df, box, theme, limit), folder
        )
        sample = Sample(sample_df, source_df.count(), sample_count, False)
        stats = {
            "rows_read": sample.rows_read,
            "rows_kept": sample_count,
            "written_at": time.time(),
        }
        files.write_note(spark, metadata_path, {"request": request, **stats})
    log.info("%s: kept %d of %d rows", theme, sample.rows_kept, sample.rows_read)
    return sample


def catalog_feature_types(
    spark: SparkSession,
    samples: str,
    release_source: str,
    release: str,
    box: BoundingBox = DEFAULT_BBOX,
) -> DataFrame:
    """Write a sample of every feature type in a release and return the row counts and extents."""
    catalog = spark.createDataFrame([], _CATALOG_SCHEMA).limit(0)
    for theme, feature_type in releases.list_feature_types(
        spark, release_source, release
    ):
        source_options = {
            "release_source": release_source,
            "release": release,
            "feature_type": feature_type,
        }
        sample = ingest_theme(spark, samples, theme, box=box, **source_options)
        metadata_cols = map(
            lit,
            (
                theme,
                feature_type,
                feature_type == releases.THEME_TYPES[theme],
                sample.rows_read,
            ),
        )
        extent = F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon")
        catalog = catalog.union(sample.rows.select(*metadata_cols, count("*"), *extent))
    return catalog


def combine_samples(
    spark: SparkSession,
    samples: str,
    themes: Sequence[str] = releases.THEMES,
    feature_types: Mapping[str, str] | None = None,
) -> DataFrame | None:
    """Union the stored samples by column name, or return ``None`` if there are none."""
    type_by_theme = feature_types or {}
    folders = {
        theme: sample_folder(samples, theme, type_by_theme.get(theme))
        for theme in themes
    }
    sample_dfs = [
        spark.read.parquet(folder).withColumn("theme", lit(theme))
        for theme, folder in folders.items()
        if files.exists(spark, folder)
    ]
    if not sample_dfs:
        return None
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sample_dfs
    )


def ingest_responses(
    responses_df: DataFrame,
    output: str,
    unreadable_output: str,
    box: BoundingBox | None = None,
) -> DataFrame:
    """Write the raw POI table from saved responses, and write unreadable responses separately.

    If ``box`` is given, keep only the elements the map service would return for it. If no element
    has a position, raise ``ValueError`` without writing anything.
    """
    parsed = responses.parse_responses(responses_df).withColumn(
        "is_located", responses.has_located_element()
    )
    parsed = checkpoint(
        parsed if box is None else responses.mask_elements_outside_box(parsed, box)
    )
    if parsed.filter("is_located").isEmpty():
        raise ValueError(
            "no elements with a position in the map responses; check the box"
        )
    elements = responses.explode_located_elements(parsed)
    if box is not None:
        elements = select_pois(elements, box)
    _, unreadable_count = write_and_count(
        responses.unreadable_responses(parsed), unreadable_output
    )
    log.info(
        "set %d unreadable responses aside in %s", unreadable_count, unreadable_output
    )
    return write_parquet(responses.raw_pois(elements), output)


def store_extract(
    spark: SparkSession,
    source: str,
    output: str,
    tag_columns: Sequence[str] = DEFAULT_TAG_COLUMNS,
) -> DataFrame:
    """Build and write the POI extract used for conflation from a raw POI file."""
    raw_df = read_parquet(spark, source, "POI source")
    if "row_no" not in raw_df.columns and {"response_id", "element_no"} <= set(
        raw_df.columns
    ):
        raw_df = responses.in_response_order(raw_df)
    return write_parquet(extract_pois(raw_df, tag_columns), output)


def quarantine_invalid_rows(df: DataFrame, id_column: str, output: str) -> DataFrame:
    """Write valid rows to ``clean`` and invalid rows to ``quarantined``; return the invalid rows."""
    validated_df = with_validation_errors(df, id_column)
    is_valid = size("reasons") == 0
    write_parquet(
        validated_df.filter(is_valid).drop("reasons"), files.join(output, "clean")
    )
    return write_parquet(
        validated_df.filter(~is_valid), files.join(output, "quarantined")
    )
