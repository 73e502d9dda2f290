"""Build and publish the silver and gold layers from stored upstream layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, struct

from placeweave.conflation.gold import build_gold
from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.conflation.silver import build_silver
from placeweave.plans.ingest import combine_samples
from placeweave.reports.coverage import silver_coverage, silver_top_amenities
from placeweave.reports.inputs import input_profile
from placeweave.sources import layers
from placeweave.sources.releases import THEMES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConflationReport:
    """Input counts, match coverage and the most frequently matched amenities for a conflation run."""

    inputs: dict[str, int]
    coverage: dict[str, Any]
    top_amenities: dict[str, int]


@dataclass(frozen=True)
class PublishedSilver:
    """The published silver rows and, if requested, the conflation report."""

    rows: DataFrame
    report: ConflationReport | None


def publish_silver(
    spark: SparkSession,
    places_path: str,
    pois_path: str,
    output: str,
    radius_m: float = MATCH_RADIUS_M,
    output_format: str = "parquet",
    *,
    report: bool = True,
) -> PublishedSilver:
    """Conflate a place file with a POI file, write silver, and optionally log match statistics."""
    layers.check_format(output_format)
    places = layers.read_parquet(spark, places_path, "place input")
    pois = layers.read_parquet(spark, pois_path, "POI input")
    silver = layers.write_silver(
        build_silver(places, pois, radius_m), output, output_format
    )
    return PublishedSilver(
        silver, report_conflation(places, pois, silver) if report else None
    )


def publish_silver_of_samples(
    spark: SparkSession,
    samples: str,
    pois_path: str,
    combined_output: str,
    output: str,
    radius_m: float = MATCH_RADIUS_M,
    output_format: str = "parquet",
    *,
    themes: Sequence[str] = THEMES,
    feature_types: Mapping[str, str] | None = None,
    report: bool = True,
) -> PublishedSilver | None:
    """Union and conflate the available theme samples, or return ``None`` if there are none."""
    combined = combine_samples(spark, samples, themes, feature_types)
    if combined is None:
        log.warning("no theme sample under %s; skipping conflation", samples)
        return None
    layers.write_parquet(combined, combined_output)
    return publish_silver(
        spark,
        combined_output,
        pois_path,
        output,
        radius_m,
        output_format,
        report=report,
    )


def publish_gold(
    spark: SparkSession, silver_path: str, output: str, output_format: str = "parquet"
) -> DataFrame:
    """Read silver (Parquet or JSON Lines), generate a description for each row, and write gold."""
    layers.check_format(output_format)
    gold = build_gold(layers.read_silver(spark, silver_path))
    return layers.write_gold(gold, output, output_format)


def report_conflation(
    places: DataFrame, pois: DataFrame, silver: DataFrame
) -> ConflationReport:
    """Compute and log the conflation report. Its three sections run concurrently in one query."""
    sections = (
        input_profile(places, pois),
        silver_coverage(silver),
        silver_top_amenities(silver),
    )
    subqueries = (
        section.select(collect_list(struct("*"))).scalar() for section in sections
    )
    (inputs,), (coverage,), amenities = (
        silver.sparkSession.range(1).select(*subqueries).first()
    )
    top_amenities = {row.amenity: row.mentions for row in sorted(amenities)}
    report = ConflationReport(inputs.asDict(), coverage.asDict(), top_amenities)
    log.info("inputs: %s", report.inputs)
    log.info("coverage: %s", report.coverage)
    log.info("top amenities: %s", report.top_amenities)
    return report
