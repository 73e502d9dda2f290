"""Near-duplicate detection with SimHash: fingerprinting, clustering and deduplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnull,
    size,
    struct,
    when,
    xxhash64,
)

from placeweave.llm.batches import sliced_udf
from placeweave.llm.frames import (
    broadcast_if_small,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from placeweave.llm.gray_index import RUN_SIZE, find_spanning_edges
from placeweave.llm.words import (
    NON_WHITESPACE_PATTERN,
    bind,
    extract_lowercase_words,
    map_windows,
    text_or_empty,
)
from placeweave.operators.components import connected_components, with_component
from placeweave.operators.skew import lookup_join
from placeweave.schemas import require_columns
from placeweave.session import register_pickle_by_value
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are consecutive ASCII-lowercased words, and duplicates are counted. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_shingles(words: Column) -> Column:
        full_text_hash = when(size(words) > 0, array(xxhash64(concat_ws(" ", words))))
        window_hashes = map_windows(words, shingle_words, xxhash64)
        return when(size(words) >= shingle_words, window_hashes).otherwise(
            full_text_hash.otherwise(array())
        )

    hashes = bind(
        extract_lowercase_words(text_or_empty(), NON_WHITESPACE_PATTERN), hash_shingles
    )
    hashed = with_struct_fields(docs, struct(hashes.alias("fingerprint")))
    majority_bits_udf = sliced_udf(_majority_bits, "long", 2**17)
    return hashed.withColumn("fingerprint", majority_bits_udf(col("fingerprint")))


def duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents share an edge if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint zero and are matched normally. Null ids sort last, so ``component_id`` is null only
    if every id in the component is null. Fingerprints are deduplicated before the search, so exact
    duplicates add no search cost.
    """
    members, representatives = _classes(docs, shingle_words, max_distance)
    component_ids = checkpoint(
        representatives.selectExpr("component", "key.doc_id AS component_id")
    )
    labelled = lookup_join(members, component_ids, ["component"])
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest id, nulls last.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    _, representatives = _classes(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    representative_keys = broadcast_if_small(
        representatives.select(col("key").alias(key_col))
    )
    # Deduplicate and join on the same key so texts are shuffled once, after map-side deduplication.
    deduplicated = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduplicated.join(representative_keys, key_col, "left_semi").drop(key_col)


def with_components(
    df: DataFrame, max_distance: int, run_size: int = RUN_SIZE
) -> DataFrame:
    """Add ``component``, the connected component of ``fingerprint`` in the near-duplicate graph."""
    fingerprints, count = checkpoint_and_count(df.select("fingerprint").distinct())
    edges = checkpoint(find_spanning_edges(fingerprints, count, max_distance, run_size))
    return with_component(df, connected_components(edges), "fingerprint")


def _classes(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and ``component``, and each component's representative key."""
    require_columns(docs, ["doc_id", "text"], "documents")
    fingerprints = with_fingerprint(docs, shingle_words)
    fingerprints = checkpoint(
        fingerprints.select(document_key().alias("key"), "fingerprint")
    )
    members = checkpoint(with_components(fingerprints, max_distance))
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    return members, members.groupBy("component").agg(min_key.alias("key"))


def _majority_bits(hash_lists: pa.ListArray) -> pa.Array:
    hashes = hash_lists.flatten().to_numpy()
    offsets = hash_lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    non_empty_rows = np.flatnonzero(sizes)
    starts = offsets[non_empty_rows] - offsets[0]
    fingerprints = np.zeros(len(sizes), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[non_empty_rows] |= (2 * bit_counts > sizes[non_empty_rows]).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)
