"""Test the default encoder against a reference sum of per-term sign vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col

from placeweave.semantic import embedding


def test_embedding_matches_reference_for_packed_and_overflow_terms(frame):
    max_packed = embedding._PACKED_TERMS - 2
    words = [f"w{n}" for n in range(300)]
    lengths = [0, 1, max_packed - 1, max_packed, max_packed + 1, 300]
    terms = frame(zip([" in Oakby", "(1.0, 2.0).", *words]), "term string")
    hashes = np.array(
        terms.selectExpr("xxhash64(term, 0)", "xxhash64(term, 1)").collect()
    )
    signs = (hashes[..., None] >> np.arange(64) & 1).reshape(-1, 128) * 2.0 - 1
    signs[:2] *= [[embedding.CITY_WEIGHT], [embedding.POSITION_WEIGHT]]
    sums = signs.cumsum(axis=0)[np.add(lengths, 1)]

    texts = [
        f"{' '.join(words[:n])} in Oakby. It is located at (1.0, 2.0)." for n in lengths
    ]
    actual = frame(zip(texts), "text string").select(embedding.embed_words(col("text")))
    expected = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)
    assert [vector for (vector,) in actual.collect()] == expected.tolist()
