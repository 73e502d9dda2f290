"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram of every training text is counted, without pruning. The filter uses about two bytes
per n-gram and is partitioned by hash into pages that are built by separate tasks. A filter within
the size limit is broadcast, so scoring needs no shuffle. For a larger filter, the n-grams are
shuffled to their pages instead, which produces the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from placeweave.llm.batches import (
    SLICE_SIZE,
    to_list_array,
    slice_batches,
    sliced_udf,
    sanitized_text,
)
from placeweave.llm.frames import with_lookup_columns, broadcast_if_small, document_key
from placeweave.llm.frequency_filter import (
    build_page,
    expected_counts,
    concat_pages,
    get_page_index,
    read_levels,
)
from placeweave.llm.ngrams import ngram_hashes, lag_values, token_hashes
from placeweave.schemas import require_columns
from placeweave.session import register_pickle_by_value
from placeweave.sources.scratch import checkpoint

register_pickle_by_value(__name__)

MAX_BROADCAST_BYTES = 256 * 2**20
TEXT_BYTES_PER_PAGE = 2**23
COUNT_BATCH_SIZE = 2**21
# Interpolation weight of a very frequent context against the next lower order. A context seen
# HALF_WEIGHT_COUNT times gets half this weight.
CONTEXT_WEIGHT = 0.5
HALF_WEIGHT_COUNT = 10


@dataclass(frozen=True)
class LanguageModel:
    """The Bloom filter, as rows of ``page`` and ``bits``, and the metadata needed to query it."""

    pages: DataFrame
    page_count: int
    size_bytes: int
    order: int
    texts: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, order: int = 2, text_bytes_per_page: int = TEXT_BYTES_PER_PAGE
) -> LanguageModel:
    """Build a filter of n-gram counts up to ``order`` from all rows, including duplicates.

    Counts are pre-aggregated before the shuffle, so frequent n-grams do not become hot keys.
    """
    require_columns(docs, ["text"], "documents")
    if order < 1:
        raise ValueError(f"the order must be 1 or more: {order}")
    texts = docs.select(sanitized_text().alias("text"))
    text_count, text_bytes = _estimate_corpus_size(texts)
    page_count = math.ceil(text_bytes * max(order - 1, 1) / text_bytes_per_page)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for text_slice in slice_batches(batch["text"] for batch in batches):
            buffer.append(ngram_hashes(*token_hashes(text_slice), order))
            if sum(map(len, buffer)) >= COUNT_BATCH_SIZE:
                yield from _counts_by_page(buffer, page_count)
                buffer = []
        yield from _counts_by_page(buffer, page_count)

    counts = texts.mapInArrow(
        count_ngrams, "page long, n long, grams array<long>, counts array<int>"
    )
    page_schema = "page long, bits binary, size long, tokens long, distinct_tokens long"
    pages = checkpoint(
        counts.groupBy("page").applyInArrow(_build_page_from_counts, page_schema)
    )
    size, *token_counts = (
        pages.groupBy().sum("size", "tokens", "distinct_tokens").fillna(0).first()
    )
    return LanguageModel(
        pages.select("page", "bits"), page_count, size, order, text_count, *token_counts
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text including its end token.

    Each order is interpolated with the next lower one, down to add-one smoothed unigrams. Rarer
    contexts give more weight to the lower order. Every score is therefore finite and at most 0,
    even for out-of-vocabulary words. A null or empty text is scored as just its end token, and
    identical texts get identical scores. A model trained on an empty corpus has only one possible
    outcome and always scores 0.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    if model.size_bytes > max_broadcast_bytes:
        return _score_with_shuffle(docs, model)
    pages = concat_pages(model.pages.toLocalIterator(), model.page_count)
    broadcast_pages = docs.sparkSession.sparkContext.broadcast(pages)
    scorer = _Scorer.of(model)

    def score(texts: pa.Array) -> pa.Array:
        return scorer.score(
            texts, lambda ngrams: read_levels(broadcast_pages.value, ngrams)
        )

    return docs.withColumn("score", sliced_udf(score, "double")(sanitized_text()))


@dataclass(frozen=True)
class _Scorer:
    order: int
    texts: int
    unigram_total: int

    @classmethod
    def of(cls, model: LanguageModel) -> _Scorer:
        return cls(model.order, model.texts, model.tokens + model.distinct_tokens + 1)

    def score(
        self, texts: pa.Array, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return each text's log probability. ``get_levels`` receives sorted distinct n-grams."""
        tokens, offsets = token_hashes(texts)
        ngrams, inverse = np.unique(
            ngram_hashes(tokens, offsets, self.order), return_inverse=True
        )
        count, *higher_order_counts = expected_counts(get_levels(ngrams))[inverse].T
        probability = np.minimum((count + 1) / self.unigram_total, 1)
        for n, estimated_count in enumerate(higher_order_counts):
            context_count = lag_values(count, offsets, 0 if n else self.texts)
            # An n-gram is never more frequent than its parts; this cap catches many false positives.
            count = np.minimum(estimated_count, np.minimum(context_count, count))
            weight = CONTEXT_WEIGHT / (context_count + HALF_WEIGHT_COUNT)
            probability = weight * count + (1 - weight * context_count) * probability
        return pa.array(np.add.reduceat(np.log10(probability), offsets[:-1]))


def _score_with_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts in hash buckets, cogrouping each bucket's distinct n-grams with filter pages."""
    scorer = _Scorer.of(model)
    page_count = model.page_count

    def build_requests(bucket: pa.Table) -> pa.Table:
        ngrams = ngram_hashes(
            *token_hashes(bucket["text"].combine_chunks()), scorer.order
        )
        ngrams, _ = np.unique(ngrams, return_counts=True)
        pages, offsets = _split_by_page(ngrams, page_count)
        bucket_ids = pa.repeat(bucket["bundle"][0], len(pages))
        ngrams_by_page = to_list_array(ngrams.view(np.int64), offsets)
        return pa.table({"bundle": bucket_ids, "page": pages, "grams": ngrams_by_page})

    def lookup_levels(requests: pa.Table, page: pa.Table) -> pa.Table:
        ngrams = requests["grams"].combine_chunks()
        page_filter = concat_pages(enumerate(page["bits"].to_pylist()), 1)
        levels = read_levels(page_filter, ngrams.flatten().to_numpy().view(np.uint64))
        offsets = np.append(0, np.cumsum(ngrams.value_lengths()))
        return requests.drop_columns("grams").append_column(
            "levels", to_list_array(levels, offsets)
        )

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        levels = (
            responses.sort_by("page")["levels"].combine_chunks().flatten().to_numpy()
        )
        scores = scorer.score(bucket["text"].combine_chunks(), lambda _: levels)
        return pa.table({"key": bucket["key"], "score": scores})

    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    bucket_count = math.ceil(_estimate_corpus_size(texts)[1] / SLICE_SIZE)
    texts = _deduplicate_texts(texts).withColumn(
        "bundle", pmod(xxhash64("key"), lit(bucket_count))
    )
    buckets = texts.groupBy("bundle")
    requests = buckets.applyInArrow(
        build_requests, "bundle long, page long, grams array<long>"
    )
    # When lookups far exceed a page's training data, salt them and replicate the page across tasks.
    salt_count = math.ceil(
        bucket_count * SLICE_SIZE / (4 * TEXT_BYTES_PER_PAGE * page_count)
    )
    requests = requests.selectExpr("*", f"bundle % {salt_count} AS share").groupBy(
        "page", "share"
    )
    pages = model.pages.selectExpr(
        "*", f"explode(sequence(0L, {salt_count - 1})) AS share"
    )
    responses = requests.cogroup(pages.groupBy("page", "share")).applyInArrow(
        lookup_levels, "bundle long, page long, share long, levels array<byte>"
    )
    cogrouped = buckets.cogroup(responses.groupBy("bundle"))
    scores = cogrouped.applyInArrow(
        score_bucket, texts.selectExpr("key", "0d AS score").schema
    )
    return with_lookup_columns(
        docs, document_key(), checkpoint(scores), lambda match: {"score": match.score}
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate by ``key``. Keys are counted first so that only duplicate texts are shuffled."""
    duplicate_keys = broadcast_if_small(
        texts.groupBy("key").count().filter("count > 1").select("key")
    )
    unique, duplicates = (
        texts.join(duplicate_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicates.distinct())


def _estimate_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts and their approximate size in bytes, which is at least 1."""
    return texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text) + 1), 1)"
    ).first()


def _split_by_page(
    ngrams: np.ndarray, page_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition sorted hashes by page, returning the page indices and each page's offsets."""
    pages = get_page_index(ngrams, page_count)
    starts = np.flatnonzero(np.diff(pages, prepend=-1))
    return pages[starts], np.append(starts, len(ngrams))


def _counts_by_page(
    ngram_batches: list[np.ndarray], page_count: int
) -> Iterator[pa.RecordBatch]:
    for n, columns in enumerate(zip(*(ngrams.T for ngrams in ngram_batches)), 1):
        ngrams, counts = np.unique(np.concatenate(columns), return_counts=True)
        pages, offsets = _split_by_page(ngrams, page_count)
        yield pa.record_batch(
            {
                "page": pages,
                "n": np.full(len(pages), n),
                "grams": to_list_array(ngrams.view(np.int64), offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
        )


def _build_page_from_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one page, aggregating counts incrementally to keep only distinct n-grams in memory."""
    ngrams, counts, unigram_counts = np.zeros((3, 0), np.int64)
    for batch in batches:
        batch_counts = batch["counts"].flatten().to_numpy()
        is_unigram = np.repeat(
            batch["n"].to_numpy() == 1, batch["grams"].value_lengths()
        )
        ngrams, inverse = np.unique(
            np.append(ngrams, batch["grams"].flatten()), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, batch_counts))
        unigram_counts = np.bincount(
            inverse, np.append(unigram_counts, batch_counts * is_unigram)
        )
    bits = build_page(ngrams.view(np.uint64), counts)
    page = {
        "page": batch["page"][0].as_py(),
        "bits": bits,
        "size": len(bits),
        "tokens": int(unigram_counts.sum()),
        "distinct_tokens": int(np.count_nonzero(unigram_counts)),
    }
    yield pa.RecordBatch.from_pylist([page])
