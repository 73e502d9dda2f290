"""Helpers for processing Arrow batches of text in slices to bound task memory."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_SIZE = 2**21

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of a few slices, unless the session already sets a limit.

    Both the JVM and the Python worker retain the memory of the largest batch they have processed.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_SIZE)


def slice_batches(
    batches: Iterable[pa.Array], slice_size: int = SLICE_SIZE
) -> Iterator[pa.Array]:
    """Split string or list batches on row boundaries, about every ``slice_size`` bytes or items."""
    for batch in batches:
        length_func = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        slice_ids = np.cumsum(length_func(batch).fill_null(0).to_numpy()) // slice_size
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in itertools.pairwise([*slice_starts, len(batch)]):
            yield batch[start:end]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create a single-argument Arrow UDF that applies ``func`` to each slice of its input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, slice_batches(batches, slice_size))
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)


def sanitized_text() -> Column:
    """Sanitize ``text`` for Arrow: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and their row indices."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_word).dictionary_encode(),
        row_indices.filter(is_word).to_numpy(),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array in which each row holds the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
