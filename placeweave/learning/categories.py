"""Predict missing place categories so that descriptions are not left blank."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, concat, lit, right

from placeweave.conflation.matches import MATCH_RADIUS_M
from placeweave.functions.geo import POINT_COLUMNS
from placeweave.functions.text import normalize_name, lower, null_to_empty
from placeweave.learning.binary import (
    NUM_HASH_FEATURES,
    Predictions,
    save_metrics,
    words,
)
from placeweave.operators.nearest import nearest
from placeweave.sources import files
from placeweave.sources.scratch import checkpoint

# Places whose id ends in one of these hex digits (3 in 16) are held out from training.
HELD_OUT_SUFFIXES = ("0", "1", "2")
# Cap on the total weights across all categories, since the model is sent to every task.
MAX_WEIGHTS = 2**23
# Additive smoothing: the total pseudocount per category, spread evenly over the features.
PRIOR_TERMS = 30


def predict_categories(
    places: DataFrame,
    pois: DataFrame,
    output_path: str,
    radius_m: float = MATCH_RADIUS_M,
) -> Predictions:
    """Compute ``predicted_category`` for every released place; save the model and its accuracy.

    Uses naive Bayes, which trains in one pass. The features are the words of the name and the
    amenities of the nearest POI and of the nearest POI with the same name.
    """
    has_category = null_to_empty("category") != ""
    held_out = has_category & right("id", lit(1)).isin(*HELD_OUT_SUFFIXES)
    terms = concat(words("name", "name "), coalesce("poi_terms", array()))
    examples = checkpoint(
        places.join(_poi_terms(places, pois, radius_m), "id", "left").select(
            "id", "category", held_out.alias("held_out"), terms.alias("terms")
        )
    )
    train_df = examples.filter(has_category & ~col("held_out"))
    num_categories = train_df.select("category").distinct().count()
    if num_categories:
        model = _train(train_df, num_categories)
        model.write().overwrite().save(files.join(output_path, "model"))
        predictions = model.transform(examples)
    else:
        predictions = examples.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    result = predictions.select("id", "category", "held_out", "predicted_category")
    metrics = result.filter("held_out").selectExpr(
        "count(*) AS held_out", "avg(int(category <=> predicted_category)) AS accuracy"
    )
    return Predictions(result, save_metrics(metrics, output_path))


def _poi_terms(places: DataFrame, pois: DataFrame, radius_m: float) -> DataFrame:
    """Return amenity terms for each place's nearest POI and nearest same-name POI in the radius."""
    places = places.select("id", *POINT_COLUMNS, normalize_name("name").alias("name"))
    pois = pois.filter("amenity != ''")
    pois = pois.withColumns(
        {"amenity": lower("amenity"), "name": normalize_name("name")}
    )

    def build_terms(prefix: str, neighbors: DataFrame) -> DataFrame:
        within_radius = neighbors.filter(col("distance_m") <= radius_m)
        return within_radius.select("id", concat(lit(prefix), "amenity").alias("term"))

    nearest_poi = nearest(places.drop("name"), pois, "amenity", 1)
    named_dfs = (df.filter("name != ''") for df in (places, pois))
    same_name_poi = nearest(*named_dfs, "amenity", 1, on="name")
    terms = build_terms("nearest ", nearest_poi).union(
        build_terms("namesake ", same_name_poi)
    )
    return terms.groupBy("id").agg(collect_list("term").alias("poi_terms"))


def _train(train_df: DataFrame, num_categories: int) -> PipelineModel:
    """Fit a model from ``terms`` to ``predicted_category``. Terms are hashed, so none is dropped."""
    num_features = max(min(NUM_HASH_FEATURES, MAX_WEIGHTS // num_categories), 1)
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(smoothing=PRIOR_TERMS / num_features),
    ]
    indexer, hasher, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return PipelineModel([hasher, classifier, label_converter])
