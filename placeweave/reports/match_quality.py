"""Match distance distributions, and evaluation of distance-only matching against manual labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_divide,
)

from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.conflation.sites import find_sites
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.conflation.verdicts import build_labeled_pairs
from placeweave.functions.text import null_to_empty
from placeweave.reports.coverage import CANDIDATE_RADII_M

HISTOGRAM_BINS = 100_000


def quality_by_radius(
    labels: DataFrame,
    places: DataFrame,
    pois: DataFrame,
    radii_m: Sequence[int] = CANDIDATE_RADII_M,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall with each radius as match threshold."""
    pairs = build_labeled_pairs(
        labels, standardize_places(places), standardize_pois(pois)
    )
    label = col("label")

    def confusion_matrix(radius_m: int) -> Column:
        predicted = coalesce(col("distance_m") <= radius_m, lit(False))
        return struct(
            lit(radius_m).alias("radius_m"),
            count_if(predicted & label).alias("true_pos"),
            count_if(predicted & ~label).alias("false_pos"),
            count_if(~predicted & label).alias("false_neg"),
            count_if(~predicted & ~label).alias("true_neg"),
        )

    counts = pairs.agg(array(*map(confusion_matrix, radii_m)).alias("counts"))
    return counts.select(inline("counts")).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS match_precision",
        "try_divide(true_pos, true_pos + false_neg) AS match_recall",
    )


def distance_quantiles(
    places: DataFrame,
    pois: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute match distance quantiles for each amenity.

    Quantiles come from a histogram with a fixed number of bins. This bounds the work per amenity
    and, unlike an unweighted sketch, lets a site with many places be counted once with a weight.
    Each quantile is the minimum distance in its bin, so the error is at most 0.5 mm at 50 m.
    """
    sites = find_sites(places)
    matches = sites.matches(pois, radius_m, "amenity")
    bin_no = floor(try_divide("distance_m", lit(radius_m / HISTOGRAM_BINS)))
    histogram = (
        matches.join(sites.id_weights(), "site")
        .groupBy(null_to_empty("amenity").alias("amenity"), bin_no.alias("bin_no"))
        .agg(F.sum("weight").alias("pairs"), F.min("distance_m").alias("distance_m"))
    )
    amenity_window = Window.partitionBy("amenity")
    cumulative = histogram.withColumns(
        {
            "pair_count": F.sum("pairs").over(amenity_window),
            "so_far": F.sum("pairs").over(amenity_window.orderBy("bin_no")),
        }
    )
    return (
        cumulative.withColumn("pct", explode(lit(list(percentiles))))
        .filter(
            "100 * (so_far - pairs) < pct * pair_count AND pct * pair_count <= 100 * so_far"
        )
        .select("amenity", "pct", "pair_count", "distance_m")
    )
