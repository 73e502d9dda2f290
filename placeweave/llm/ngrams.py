"""64-bit token and n-gram hashing for batches of texts.

Each text is split on ASCII whitespace, with A-Z lower-cased, and followed by one end token. The
end token also serves as the context for the first word of each text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from placeweave.llm.batches import split_on_whitespace
from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

END_TOKEN = 1


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and each text's offsets into it."""
    words, rows = split_on_whitespace(texts)
    hashes = pd.util.hash_array(
        words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    tokens = np.full(len(rows) + len(texts), END_TOKEN, np.uint64)
    tokens[np.arange(len(rows)) + rows] = hashes[words.indices.to_numpy()]
    return tokens, np.append(0, np.cumsum(np.bincount(rows, minlength=len(texts)) + 1))


def ngram_hashes(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return one row per token with hashes of the n-grams of length 1 to ``order`` ending at it."""
    ngrams = [tokens]
    for length in range(1, order):
        context = lag_values(ngrams[-1], offsets, END_TOKEN if length == 1 else 0)
        ngrams.append(splitmix64_mix(splitmix64_mix(context + length) + tokens))
    return np.column_stack(ngrams)


def lag_values(
    values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Lag values by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the bijective mixing function of the SplitMix64 generator."""
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
