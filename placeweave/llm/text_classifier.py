"""Language-agnostic logistic regression for text quality, using byte and repetition features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from placeweave.llm.batches import (
    to_list_array,
    to_byte_buffer,
    sliced_udf,
    split_on_whitespace,
    sanitized_text,
)
from placeweave.llm.frames import broadcast_if_small
from placeweave.operators.ranking import smallest_n_per_group
from placeweave.schemas import require_columns
from placeweave.session import register_pickle_by_value
from placeweave.sources.scratch import checkpoint

register_pickle_by_value(__name__)

FEATURES = 256 + 6
PENALTY = 0.02


@dataclass(frozen=True)
class TextClassifier:
    """Model weights for :func:`text_features` and the positive class rate of the training set."""

    weights: np.ndarray
    base_rate: float

    def log_odds(self) -> Column:
        """Return the log odds that ``text`` is high quality, with ``base_rate`` as the prior."""
        return sliced_udf(self._weigh, "double")(sanitized_text())

    def _weigh(self, texts: pa.Array) -> pa.Array:
        return pa.array((text_features(texts) * self.weights).sum(axis=1))


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TextClassifier:
    """Fit on at most ``max_examples`` documents with a ``quality`` of 0 or 1, sampled by hash.

    Null labels and labels with no matching document are ignored, and multiple labels for one id are
    averaged. With no training examples, the model predicts 0.5 for every text.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(labels, ["doc_id", "quality"], "labels")
    valid_labels = checkpoint(
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = smallest_n_per_group(
        valid_labels, [], [xxhash64("doc_id")], max_examples
    )
    features = sliced_udf(_to_feature_lists, "array<float>")(sanitized_text())
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    # Deduplicate to one training example per document id.
    examples = labelled.withColumn("features", features).groupBy("doc_id", "label")
    train_table = (
        checkpoint(examples.agg(F.max("features").alias("features")))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(train_table["features"]).to_numpy().reshape(-1, FEATURES)
    )
    targets = train_table["label"].to_numpy()
    return TextClassifier(
        _fit(feature_matrix, targets), float(targets.sum() + 1) / (len(targets) + 2)
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text.

    The features are byte frequencies, four repetition ratios, inverse word count and an intercept.
    A square root transform stabilises the variance across rare and common features.
    """
    n_texts = len(texts)
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(n_texts, dtype=np.int32) * 256, sizes) + data
    byte_counts = np.bincount(flat_indices, minlength=n_texts * 256).reshape(
        n_texts, 256
    )

    words, row_ids = split_on_whitespace(texts)
    vocab_size = max(len(words.dictionary), 1)
    row_word_keys = row_ids * vocab_size + words.indices.to_numpy()
    unique_keys, term_counts = np.unique(row_word_keys, return_counts=True)
    n_words = np.maximum(np.bincount(row_ids, minlength=n_texts), 1)
    word_counts = np.column_stack(
        [
            np.bincount(
                row_ids[1:][row_word_keys[1:] == row_word_keys[:-1]], minlength=n_texts
            ),
            np.bincount(
                row_ids[2:][row_word_keys[2:] == row_word_keys[:-2]], minlength=n_texts
            ),
            np.bincount(unique_keys // vocab_size, term_counts - 1, n_texts),
            np.bincount(
                unique_keys // vocab_size, term_counts * (term_counts - 1), n_texts
            )
            / n_words,
            np.ones(n_texts),
            n_words,
        ]
    )
    ratios = byte_counts / np.maximum(sizes, 1)[:, None], word_counts / n_words[:, None]
    return np.sqrt(np.hstack(ratios))


def _to_feature_lists(texts: pa.Array) -> pa.Array:
    values = text_features(texts).astype(np.float32).ravel()
    return to_list_array(values, np.arange(len(texts) + 1) * FEATURES)


def _fit(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised log loss using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, log_odds).sum() - targets @ log_odds
        return log_loss + PENALTY / 2 * weights @ weights

    features, weights = features.astype(float), np.zeros(FEATURES)
    while True:
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (probs - targets) @ features + PENALTY * weights
        hessian = (features.T * (probs * (1 - probs))) @ features + PENALTY * np.eye(
            FEATURES
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
