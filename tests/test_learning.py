"""Test model accuracy on held-out rows and check that their labels do not leak into training."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, map_filter, when

from placeweave.learning.categories import HELD_OUT_SUFFIXES, predict_categories
from placeweave.learning.dog_friendly import estimate_dog_friendliness
from placeweave.learning.same_venue import classify_matches
from placeweave.queries import matching
from placeweave.queries.data import read_current_places, read_places_and_pois, table
from tests.helpers import assert_same_rows


def roc_auc(df) -> float:
    held_out = df.filter("held_out").collect()
    positives, negatives = (
        [row.score for row in held_out if row.label is label] for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def assert_same_scores(left, right, *key_columns: str) -> None:
    scores = [
        [row.score for row in df.orderBy(*key_columns).collect()]
        for df in (left, right)
    ]
    assert all(0 <= score <= 1 for score in scores[0])
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_match_classifier_is_accurate_and_scores_all_matches(spark, data_dir, tmp_path):
    labels = table(spark, data_dir, "match_labels")
    result = classify_matches(
        labels, *read_places_and_pois(spark, data_dir), str(tmp_path)
    )
    assert roc_auc(result.rows) >= 0.9
    assert result.metrics["roc_auc"] == pytest.approx(roc_auc(result.rows), abs=0.01)
    assert min(result.metrics["precision"], result.metrics["recall"]) >= 0.8
    scored_pairs = spark.read.parquet(f"{tmp_path}/scores").select("gers_id", "osm_id")
    assert_same_rows(
        scored_pairs, matching.radius_pairs(spark, data_dir).select("gers_id", "osm_id")
    )


def test_held_out_labels_do_not_affect_match_scores(spark, awkward_dir, tmp_path):
    labels = table(spark, awkward_dir, "match_labels")
    flipped_labels = labels.withColumn("is_same", expr("is_same != (osm_id % 5 = 0)"))
    results = (
        classify_matches(
            labels_df, *read_places_and_pois(spark, awkward_dir), str(tmp_path)
        ).rows
        for labels_df in (labels, flipped_labels)
    )
    assert_same_scores(*results, "gers_id", "osm_id")


def test_dog_friendliness_model_beats_random_baseline(spark, data_dir, tmp_path):
    result = estimate_dog_friendliness(table(spark, data_dir, "pois"), str(tmp_path))
    assert roc_auc(result.rows) >= 0.75
    assert result.metrics["roc_auc"] == pytest.approx(roc_auc(result.rows), abs=0.01)


def test_held_out_labels_and_dog_tags_do_not_affect_scores(
    spark, awkward_dir, tmp_path
):
    pois = table(spark, awkward_dir, "pois")
    modified_pois = pois.withColumns(
        {
            "dog_friendly": expr("IF(osm_id % 5 = 0, 'yes', dog_friendly)"),
            "osm_tags": map_filter("osm_tags", lambda key, _: ~key.startswith("dog")),
            "raw_tags": lit("{}"),
        }
    )
    results = (
        estimate_dog_friendliness(df, str(tmp_path)).rows
        for df in (pois, modified_pois)
    )
    assert_same_scores(*results, "row_no")


def test_category_model_beats_majority_class_baseline(spark, data_dir, tmp_path):
    inputs = read_current_places(spark, data_dir), table(spark, data_dir, "pois")
    result = predict_categories(*inputs, str(tmp_path))
    held_out = result.rows.filter("held_out").collect()
    accuracy = np.mean([row.category == row.predicted_category for row in held_out])
    baseline = max(Counter(row.category for row in held_out).values()) / len(held_out)
    assert accuracy >= baseline + 0.3
    assert result.metrics["accuracy"] == pytest.approx(accuracy)
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_held_out_categories_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    places = read_current_places(spark, awkward_dir)
    pois = table(spark, awkward_dir, "pois")
    is_held_out = F.right("id", lit(1)).isin(*HELD_OUT_SUFFIXES)
    modified_places = places.withColumn(
        "category", when(is_held_out, "new").otherwise(places.category)
    )
    original_predictions, modified_predictions = (
        predict_categories(df, pois, str(tmp_path)).rows.select(
            "id", "predicted_category"
        )
        for df in (places, modified_places)
    )
    assert original_predictions.dropna().count() == places.count()
    assert_same_rows(original_predictions, modified_predictions)
