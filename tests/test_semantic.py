"""Tests for training, search, decoding and embedding against a single-node NumPy reference."""

from __future__ import annotations
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from placeweave.queries.data import table
from placeweave.semantic import crowds, embedding, graph
from placeweave.sources.tables import AppendTable
from tests.helpers import (
    Interruption,
    assert_same_rows,
    connected_components,
    inject_failure,
    get_physical_plan,
    read_rows,
    snapshot_mtimes,
)


def read_vectors(
    data_dir: str, table_name: str = "place_vectors"
) -> tuple[list[str], np.ndarray]:
    rows = (
        (row, np.array(row["embedding"] or [], float))
        for row in read_rows(data_dir, table_name)
    )
    valid_rows = [
        (row, x)
        for row, x in rows
        if len(x) == 128 and np.isfinite(x).all() and x.any()
    ]
    return [row["gers_id"] for row, _ in valid_rows], np.array(
        [x for _, x in valid_rows]
    )


def read_centroids(data_dir: str) -> np.ndarray:
    centroids = np.empty((64, 16, 2))
    for row in read_rows(data_dir, "start_codebook"):
        centroids[row["subspace"], row["token"]] = row["centroid"]
    return centroids


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors.reshape(-1, 64, 1, 2) - centroids) ** 2).sum(axis=3)


def update_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Update the centroids in place with one k-means iteration and return the assigned tokens."""
    tokens = squared_distances(vectors, centroids).argmin(axis=2)
    for subspace, subvectors in enumerate(np.hsplit(vectors, 64)):
        for token in np.unique(tokens[:, subspace]):
            centroids[subspace, token] = subvectors[tokens[:, subspace] == token].mean(
                axis=0
            )
    return tokens


def count_shared_tokens(
    data_dir: str, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    a, b = (
        squared_distances(x, read_centroids(data_dir)).argmin(axis=2)
        for x in (left, right)
    )
    return np.array([(tokens == b).sum(axis=1) for tokens in a], dtype=float)


def cosine_similarities(
    _data_dir: str, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def test_graph_components_and_degrees_are_exact_for_dense_clusters(frame, monkeypatch):
    monkeypatch.setattr(crowds, "MIN_BUCKET", 20)
    rng = np.random.default_rng(3)
    # Two overlapping clusters and a distant one, each with duplicates, border points and outliers.
    tokens = np.repeat([[0] * 64, [0] * 44 + [1] * 20, [2] * 64], 100, axis=0)
    for row, num_changed in zip(tokens, rng.integers(26, size=len(tokens))):
        row[rng.permutation(64)[:num_changed]] = rng.integers(3, 16, size=num_changed)
    ids = [f"{i:03d}" for i in range(len(tokens))]
    adjacency = (tokens[:, None] == tokens).sum(axis=2) >= 43
    components = connected_components(
        (ids[src], ids[dst]) for src, dst in np.argwhere(adjacency)
    )
    node_components = (
        next((component for component in components if key in component), {key})
        for key in ids
    )
    expected = [
        (key, edge_count - 1, min(component), len(component))
        for key, edge_count, component in zip(
            ids, adjacency.sum(axis=1).tolist(), node_components
        )
    ]
    df = frame(zip(ids, tokens.tolist()), "gers_id string, tokens array<int>")
    assert_same_rows(graph.graph_components(df), expected)


def embed(frame, texts: list[str]) -> np.ndarray:
    vectors = frame(zip(texts), "text string").select(
        embedding.embed_words(col("text"))
    )
    assert "Python" not in get_physical_plan(vectors)
    return np.array([vector for (vector,) in vectors.collect()])


def test_embeddings_reflect_word_overlap_without_truncation(frame):
    long_text = " ".join(f"word{i}" for i in range(2_000))
    texts = ["Cup is a cafe in Oakby.", "Mug is a cafe in Oakby.", "Den is a park.", ""]
    vectors = embed(frame, [*texts, f"a in {long_text}", f"a in {long_text} ending"])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert vectors[0] @ vectors[1] > vectors[0] @ vectors[2] + 0.3
    assert not np.allclose(vectors[-1], vectors[-2])


def test_embeddings_weight_name_and_category_above_location(frame):
    texts = [
        "Cup is a cafe in Oakby. It is located at (37.12345, -122.54321).",
        "Cup is a cafe in Port St. Elm. It is located at (45.98765, -70.11111).",
        "Lift is a gym in Oakby. It is located at (37.12345, -122.54321).",
    ]
    cafe, distant_cafe, nearby_gym = embed(frame, texts)
    assert 1 > cafe @ distant_cafe > 0.75 and cafe @ nearby_gym < 0.35


def test_embedding_supports_custom_model_encoder(frame, tmp_path):
    encoder = embedding.model_encoder(
        lambda texts: np.array([[len(text), 1] for text in texts])
    )
    gold_df = frame([("abc",)], "gold_text string")
    embedded_df = embedding.embed_descriptions(
        gold_df, str(tmp_path), encoder, batches=1
    )
    assert_same_rows(embedded_df, [("abc", [3, 1])])


def test_embedding_resumes_and_encodes_each_distinct_text_once(
    spark, frame, tmp_path, monkeypatch
):
    texts = [f"Place {i % 30} is a cafe." for i in range(60)]
    gold_df = frame([(text,) for text in [*texts, None]], "gold_text string")
    inject_failure(monkeypatch, AppendTable, "append", call_no=2)
    with pytest.raises(Interruption):
        embedding.embed_descriptions(gold_df, str(tmp_path), batches=2)
    embedded_df = embedding.embed_descriptions(gold_df, str(tmp_path), batches=2)
    assert_same_rows(
        embedded_df, [*zip(texts, embed(frame, texts).tolist()), (None, None)]
    )
    assert spark.read.parquet(f"{tmp_path}/*").count() == 30

    mtimes_before = snapshot_mtimes(tmp_path)
    embedding.embed_descriptions(gold_df, str(tmp_path))
    assert snapshot_mtimes(tmp_path) == mtimes_before
