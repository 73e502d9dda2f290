"""Queries that train a model, save it, and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeweave.learning.categories import predict_categories
from placeweave.learning.dog_friendly import estimate_dog_friendliness
from placeweave.learning.same_venue import classify_matches
from placeweave.queries.data import read_current_places, read_places_and_pois, table
from placeweave.sources.scratch import scratch_folder


def match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each labeled place-POI pair refers to the same venue."""
    inputs = table(spark, data_dir, "match_labels"), *read_places_and_pois(
        spark, data_dir
    )
    return classify_matches(*inputs, scratch_folder(spark, "match-model")).rows


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each current place from its name and matched POIs."""
    inputs = read_current_places(spark, data_dir), table(spark, data_dir, "pois")
    return predict_categories(*inputs, scratch_folder(spark, "category-model")).rows


def dog_friendly_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being dog-friendly for each POI row."""
    pois = table(spark, data_dir, "pois")
    return estimate_dog_friendliness(pois, scratch_folder(spark, "dog-model")).rows
