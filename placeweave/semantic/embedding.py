"""Batch embedding of gold descriptions, with a persistent cache so each text is embedded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_repeat,
    arrow_udf,
    call_function,
    col,
    concat,
    expr,
    flatten,
    getbit,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from placeweave.functions.text import lower
from placeweave.operators.matrices import as_lists
from placeweave.operators.skew import lookup_join
from placeweave.semantic.quantizer import DIMENSIONS
from placeweave.session import register_pickle_by_value, ensure_min_parallelism
from placeweave.sources.scratch import checkpoint_and_count
from placeweave.sources.tables import AppendTable

register_pickle_by_value(__name__)

Encoder = Callable[[Column], Column]

# Stop words: these appear in every description, so they carry no information about a place.
TEMPLATE_WORDS = "is a in it features and located at".split()
# Location terms are weighted lower than any single descriptive word.
CITY_WEIGHT = 0.5
POSITION_WEIGHT = 0.25

_WORD = r"[\p{L}\p{M}\p{N}]+"
_CITY = r" in (?:(?! in | is a |\. It ).)*+(?=\. It )"
_POSITION = r"\([^()]*\)\.$"

# Weights are multiples of _UNIT. A one-byte counter sums _PACKED_TERMS terms without overflow.
_UNIT = POSITION_WEIGHT
_PACKED_TERMS = int(127 * _UNIT)
# Lookup table that expands each bit of a byte into its own byte of a 64-bit integer.
_BITS_AS_BYTES = [
    sum((byte >> bit & 1) << 8 * bit for bit in range(8)) for byte in range(256)
]


def embed_words(text: Column) -> Column:
    """Embed a description as a random projection of its distinct terms, without a model.

    Each term is hashed to a fixed sign vector, so the cosine similarity of two texts estimates
    their term overlap. The city and the coordinates are one down-weighted term each, and all other
    terms are words. Synonyms are not recognised.

    The leading terms, which cover most texts entirely, are summed eight dimensions at a time.
    """

    def hash_term(value: Column, weight: float = 1.0) -> Column:
        signs = (xxhash64(value, lit(chunk)) for chunk in range(DIMENSIONS // 64))
        return struct(array(*signs).alias("signs"), lit(weight).alias("weight"))

    def add_term(sums: Column, term: Column) -> Column:
        def get_sign(dim: Column) -> Column:
            return getbit(term.signs[shiftright(dim, 6)], dim % 64) * 2 - 1

        return transform(sums, lambda total, dim: total + term.weight * get_sign(dim))

    def l2_normalize(sums: Column) -> Column:
        norm = sqrt(aggregate(sums, lit(0.0), lambda acc, value: acc + value * value))
        norms = array_repeat(norm, DIMENSIONS)
        return zip_with(sums, norms, lambda value, norm: (value / norm).cast("float"))

    def project(terms: Column) -> Column:
        sums = _packed_sums(F.slice(terms, 1, _PACKED_TERMS))
        return aggregate(
            F.slice(terms, _PACKED_TERMS + 1, size(terms)), sums, add_term, l2_normalize
        )

    description = lower(regexp_replace(text, f"{_CITY}|{_POSITION}", ""))
    words = array_except(
        regexp_extract_all(description, lit(_WORD), 0), lit(TEMPLATE_WORDS)
    )
    location_terms = array(
        hash_term(regexp_extract(text, _CITY, 0), CITY_WEIGHT),
        hash_term(regexp_extract(text, _POSITION, 0), POSITION_WEIGHT),
    )
    terms = concat(location_terms, transform(words, lambda word: hash_term(word)))
    # Wrap the terms in a single-element array so they are evaluated once, not once per reference.
    return transform(array(terms), project)[0]


def _packed_sums(terms: Column) -> Column:
    """Sum the weighted sign vectors of up to ``_PACKED_TERMS`` terms, one byte per dimension."""
    bit_lookup = expr(f"array({', '.join(f'{value}L' for value in _BITS_AS_BYTES)})")

    def add_term(counters: Column, term: Column) -> Column:
        def expand_sign_bits(index: Column) -> Column:
            signs = call_function(
                "shiftright", term.signs[shiftright(index, 3)], index % 8 * 8
            )
            return bit_lookup[signs.bitwiseAND(255)]

        units = (term.weight / _UNIT).cast("bigint")
        return transform(
            counters, lambda counter, index: counter + units * expand_sign_bits(index)
        )

    def unpack(counter: Column, total_weight: Column) -> Column:
        units = (shiftright(counter, 8 * dim).bitwiseAND(255) for dim in range(8))
        return array(
            *(positive_units * (2 * _UNIT) - total_weight for positive_units in units)
        )

    counters = aggregate(
        terms, array_repeat(lit(0).cast("bigint"), DIMENSIONS // 8), add_term
    )
    total_weight = aggregate(terms, lit(0.0), lambda acc, term: acc + term.weight)
    return flatten(
        zip_with(counters, array_repeat(total_weight, DIMENSIONS // 8), unpack)
    )


def model_encoder(model: Callable[[list[str]], np.ndarray]) -> Encoder:
    """Wrap a custom model in an Arrow UDF that embeds batches of texts on the executors."""

    @arrow_udf("array<float>")
    def embedding(texts: pa.Array) -> pa.Array:
        return as_lists(model(texts.to_pylist()).astype(np.float32), len(texts))

    return embedding


def embed_descriptions(
    gold: DataFrame, cache_path: str, encoder: Encoder = embed_words, batches: int = 4
) -> DataFrame:
    """Add an ``embedding`` of ``gold_text`` to each row of a stored gold table.

    Embeddings are cached under ``cache_path``, keyed by text digest and written one batch at a
    time. A resumed run, or a run on a new release, embeds only the texts that are not yet cached.
    Use a separate cache path for each encoder.
    """
    cache = AppendTable(
        gold.sparkSession, cache_path, "digest binary, embedding array<float>"
    )
    gold = gold.withColumn("digest", unhex(sha2("gold_text", 256)))
    uncached = (
        gold.select("digest", "gold_text")
        .dropna()
        .join(cache.read(), "digest", "left_anti")
    )
    batched = uncached.distinct().selectExpr(
        "*", f"pmod(xxhash64(digest), {batches}) AS batch_no"
    )
    pending, pending_count = checkpoint_and_count(
        batched.sortWithinPartitions("batch_no")
    )
    for batch_no in range(batches if pending_count else 0):
        batch = ensure_min_parallelism(pending.filter(col("batch_no") == batch_no))
        cache.append(batch.withColumn("embedding", encoder(col("gold_text"))))
    return lookup_join(gold, cache.read(), ["digest"]).drop("digest")
