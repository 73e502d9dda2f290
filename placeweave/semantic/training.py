"""Quantizer training on all embeddings. Each iteration is one scan returning fixed-size sums."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from placeweave.operators.matrices import as_lists, sum_over_batches
from placeweave.semantic.quantizer import (
    CENTROIDS,
    DIMENSIONS,
    ROWS_AT_ONCE,
    SUBSPACES,
    TOKENS,
    WIDTH,
    Quantizer,
    from_model,
    store_ids,
    to_model,
    usable_embeddings,
)
from placeweave.session import register_pickle_by_value, ensure_min_parallelism
from placeweave.sources import files
from placeweave.sources.layers import write_parquet

register_pickle_by_value(__name__)

TOLERANCE = 1e-4


def train_codebook(
    vectors: DataFrame, initial_model: Quantizer, num_iterations: int = 10
) -> DataFrame:
    """Run k-means in all subspaces simultaneously, starting from the given centroids.

    Returns a codebook with each centroid's ``member_count`` from the last iteration.
    """
    centroids = initial_model.centroids
    counts = np.zeros((SUBSPACES, TOKENS))
    with _training_set(vectors) as embeddings:
        for _ in range(num_iterations):
            aggregate_batch = partial(_subvector_sums, Quantizer(centroids))
            totals = sum_over_batches(
                embeddings, aggregate_batch, (SUBSPACES, TOKENS, WIDTH + 1)
            )
            counts = totals[..., WIDTH]
            centroids = _compute_centroids(totals[..., :WIDTH], counts, centroids)
    subspace, token = np.divmod(np.arange(CENTROIDS, dtype=np.int32), TOKENS)
    codebook = {
        "subspace": subspace,
        "token": token,
        "centroid": as_lists(centroids, CENTROIDS),
        "member_count": counts.ravel().astype(np.int64),
    }
    return vectors.sparkSession.createDataFrame(pa.table(codebook))


def train_rotation(
    vectors: DataFrame,
    initial_model: Quantizer,
    max_iterations: int = 50,
    tolerance: float = TOLERANCE,
) -> tuple[Quantizer, list[float]]:
    """Fit a rotation and centroids; return the model and the distortion before each iteration.

    Each iteration updates the centroids to their cluster means, then solves the orthogonal
    Procrustes problem for the best-fitting rotation. Both steps use the per-cluster sums of the
    unrotated embeddings, so they share one scan. Training stops when the relative decrease in
    distortion is at most ``tolerance``.
    See Ge, He, Ke and Sun, "Optimized Product Quantization" (2013).
    """
    model = Quantizer(initial_model.centroids, np.eye(DIMENSIONS))
    distortions = []
    with _training_set(vectors) as embeddings:
        for _ in range(max_iterations):
            aggregate_batch = partial(_member_sums, model)
            totals = sum_over_batches(
                embeddings, aggregate_batch, (SUBSPACES, TOKENS, DIMENSIONS + 2)
            )
            sums, counts, errors = totals[..., :-2], totals[..., -2], totals[..., -1]
            if not counts.any():
                break
            distortions.append(float(errors.sum() / counts[0].sum()))
            if len(distortions) > 1 and distortions[-1] >= distortions[-2] * (
                1 - tolerance
            ):
                break
            rotation_blocks = model.rotation.reshape(DIMENSIONS, SUBSPACES, WIDTH)
            centroids = _compute_centroids(
                np.einsum("std,dsw->stw", sums, rotation_blocks),
                counts,
                model.centroids,
            )
            cross_covariance = np.einsum("std,stw->dsw", sums, centroids).reshape(
                DIMENSIONS, DIMENSIONS
            )
            u, _, vt = np.linalg.svd(cross_covariance)
            model = Quantizer(centroids, u @ vt)
    return model, distortions


def store_rotation(
    vectors: DataFrame,
    initial_model: Quantizer,
    output: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Train a rotation, write the ``model`` and its distortion history, and return the model."""
    spark = vectors.sparkSession
    quantizer, distortions = train_rotation(vectors, initial_model, tolerance=tolerance)
    model = write_parquet(to_model(spark, quantizer), files.join(output, "model"))
    files.write_note(
        spark, files.join(output, "training.json"), {"distortions": distortions}
    )
    return model


def publish_rotation(
    vectors: DataFrame, initial_model: Quantizer, output: str
) -> DataFrame:
    """Run :func:`store_rotation`, then write all ``ids`` encoded with the new model."""
    model = store_rotation(vectors, initial_model, output)
    store_ids(vectors, from_model(model), files.join(output, "ids"))
    return model


@contextmanager
def _training_set(vectors: DataFrame) -> Iterator[DataFrame]:
    """Cache the valid embeddings across iterations. Lost blocks are recomputed from the source."""
    embeddings = ensure_min_parallelism(
        usable_embeddings(vectors).select("embedding")
    ).persist()
    try:
        yield embeddings
    finally:
        embeddings.unpersist()


def _compute_centroids(
    sums: np.ndarray, counts: np.ndarray, previous_centroids: np.ndarray
) -> np.ndarray:
    counts = counts[..., None]
    return np.where(counts > 0, sums / np.maximum(counts, 1), previous_centroids)


def _centroid_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens + TOKENS * np.arange(SUBSPACES)


def _subvector_sums(model: Quantizer, embeddings: np.ndarray) -> np.ndarray:
    """Return the sum and count of the subvectors assigned to each centroid."""
    indices = _centroid_indices(model.assign(embeddings)[0]).ravel()
    weights = [*(embeddings[:, axis::WIDTH].ravel() for axis in range(WIDTH)), None]
    return np.column_stack(
        [np.bincount(indices, weight, CENTROIDS) for weight in weights]
    )


def _member_sums(model: Quantizer, embeddings: np.ndarray) -> np.ndarray:
    """Return the sum, count and total error of the full embeddings assigned to each centroid."""
    tokens, errors = model.assign(embeddings)
    indices = _centroid_indices(tokens)
    sums = np.zeros((CENTROIDS, DIMENSIONS))
    for start in range(0, len(embeddings), ROWS_AT_ONCE):
        chunk = slice(start, start + ROWS_AT_ONCE)
        membership = np.zeros((len(indices[chunk]), CENTROIDS), dtype=embeddings.dtype)
        np.put_along_axis(membership, indices[chunk], 1, axis=1)
        sums += membership.T @ embeddings[chunk]
    counts_and_errors = (
        np.bincount(indices.ravel(), weight, CENTROIDS)
        for weight in (None, errors.ravel())
    )
    return np.column_stack([sums, *counts_and_errors])
