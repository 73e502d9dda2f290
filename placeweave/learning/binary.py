"""Binary classifier shared by the venue match and dog-friendliness models."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    lit,
    regexp_extract_all,
    transform,
)

from placeweave.functions.text import lower
from placeweave.sources import files

log = logging.getLogger(__name__)

DECISION_THRESHOLD = 0.5
NUM_HASH_FEATURES = 2**15
MAX_ITERATIONS = 40
# Number of score bins used to compute the ROC curve, regardless of the row count.
ROC_STEPS = 10_000


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its evaluation metrics on the held-out set."""

    rows: DataFrame
    metrics: dict[str, float | None]


def words(text: Column | str, prefix: str) -> Column:
    """Return the distinct lowercase words of a text, each prefixed. Null gives an empty array."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    prefixed = transform(array_distinct(tokens), lambda word: concat(lit(prefix), word))
    return coalesce(prefixed, array())


def is_held_out() -> Column:
    """Return a predicate that holds out one in five POIs, with all their rows, for evaluation."""
    return coalesce(col("osm_id") % 5 == 0, lit(False))


def train(
    examples: DataFrame,
    hasher: FeatureHasher | HashingTF,
    path: str,
    penalty: float = 1e-3,
) -> PipelineModel:
    """Fit and save a logistic regression on the hashed features of the examples.

    Only the rows with a ``label`` that are not ``held_out`` are used.
    """
    spark = examples.sparkSession
    hasher = hasher.setOutputCol("features").setNumFeatures(NUM_HASH_FEATURES)
    train_df = hasher.transform(examples.filter("label IS NOT NULL AND NOT held_out"))
    # Add one all-zero example per class as a weak prior, so fitting works even without labels.
    zero_vector = array_to_vector(array_repeat("zero", NUM_HASH_FEATURES))
    prior = (
        spark.range(0, 2, 1, 1)
        .withColumn("zero", col("id") * 0.0)
        .select("id", zero_vector)
    )
    regression = LogisticRegression(
        family="binomial",
        regParam=penalty,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = regression.fit(
        train_df.selectExpr("double(label) AS label", "features").union(prior)
    )
    model_path = files.join(path, "model")
    PipelineModel([hasher, model]).write().overwrite().save(model_path)
    # Reload the model: a freshly fitted one references its session, which is not always serializable.
    return PipelineModel.read().session(spark).load(model_path)


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    score = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, score.alias("score"))


def evaluate(scored: DataFrame, path: str) -> dict[str, float | None]:
    """Compute, log and save precision, recall and ROC AUC on the held-out rows."""
    predicted_positive = col("score") >= DECISION_THRESHOLD
    score_bins = (
        scored.filter("held_out")
        .groupBy(
            floor(col("score") * ROC_STEPS).alias("step"),
            predicted_positive.alias("accepted"),
        )
        .agg(count_if("label").alias("yes"), count_if(~col("label")).alias("no"))
        .withColumn("no_so_far", F.sum("no").over(Window.orderBy("step")))
    )
    metrics = score_bins.selectExpr(
        "coalesce(sum(yes + no), 0) AS held_out",
        "try_divide(sum(IF(accepted, yes, 0)), sum(IF(accepted, yes + no, 0))) AS precision",
        "try_divide(sum(IF(accepted, yes, 0)), sum(yes)) AS recall",
        "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS roc_auc",
    )
    return save_metrics(metrics, path)


def save_metrics(metrics: DataFrame, path: str) -> dict[str, float | None]:
    """Log a single row of metrics and save it alongside the model."""
    values = metrics.first().asDict()
    log.info("held-out results of %s: %s", path, values)
    files.write_note(metrics.sparkSession, files.join(path, "metrics.json"), values)
    return values
