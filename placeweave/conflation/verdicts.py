"""Manual labels for whether a place and a POI are the same venue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from placeweave.operators.least_distance import with_min_distance
from placeweave.sources.scratch import checkpoint

PAIR_KEY = ["gers_id", "osm_id"]


def build_labeled_pairs(
    labels: DataFrame, places: DataFrame, pois: DataFrame
) -> DataFrame:
    """Assign each pair a ``label`` by majority vote, dropping ties.

    ``distance_m`` is the minimum distance between the pair's standardised place and POI rows.
    """
    margin = count_if("is_same") - count_if(~col("is_same"))
    votes = labels.groupBy(*PAIR_KEY).agg(margin.alias("margin")).filter("margin != 0")
    pairs = checkpoint(votes.select(*PAIR_KEY, (col("margin") > 0).alias("label")))
    return with_min_distance(pairs, places, "gers_id", pois, "osm_id")
