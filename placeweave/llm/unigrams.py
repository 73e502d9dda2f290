"""Exact token counts and an add-one smoothed unigram baseline for language model scoring."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from placeweave.llm.batches import (
    to_list_array,
    slice_batches,
    sliced_udf,
    sanitized_text,
)
from placeweave.llm.frames import with_lookup_columns, document_key
from placeweave.llm.ngrams import token_hashes
from placeweave.operators.skew import lookup_join
from placeweave.schemas import require_columns
from placeweave.session import register_pickle_by_value
from placeweave.sources.scratch import checkpoint

register_pickle_by_value(__name__)

MAX_COMMON_TOKENS = 500_000

_LOOKUP_RESULT_SCHEMA = "struct<tokens: long, logs: double, rare: array<long>>"


@dataclass(frozen=True)
class TokenCounts:
    """A checkpointed ``token``/``count`` table, its total count and a log2 histogram of counts."""

    table: DataFrame
    total: int
    by_magnitude: dict[int, int]

    def distinct(self, min_magnitude: int = 0) -> int:
        """Return the number of distinct tokens that occur at least ``2 ** min_magnitude`` times."""
        return sum(
            n
            for magnitude, n in self.by_magnitude.items()
            if magnitude >= min_magnitude
        )

    def most_common(self, most: int) -> DataFrame:
        """Return up to ``most`` rows with the highest counts."""
        magnitude = next(n for n in itertools.count() if self.distinct(n) <= most)
        return self.table.where(col("count") >= 2**magnitude)


def count_tokens(docs: DataFrame) -> TokenCounts:
    """Count tokens across all rows. A null or empty text contributes only its end token."""
    require_columns(docs, ["text"], "documents")
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        _count_batch_tokens, "token long, uses long"
    )
    counts = checkpoint(
        partial_counts.groupBy("token").agg(F.sum("uses").alias("count"))
    )
    by_magnitude = counts.groupBy(expr("length(bin(count)) - 1 AS magnitude"))
    histogram = by_magnitude.agg(
        count("*").alias("tokens"), F.sum("count").alias("uses")
    ).collect()
    return TokenCounts(
        counts, sum(row.uses for row in histogram), dict(row[:2] for row in histogram)
    )


def score_unigrams(
    docs: DataFrame, counts: TokenCounts, max_common: int = MAX_COMMON_TOKENS
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``base_score``, the add-one smoothed log10 probability.

    Rows are keyed by id and text, and duplicate rows get the same score.
    """
    scores = unigram_scores(docs, counts, max_common)
    score_columns = scores.drop("key").columns
    return with_lookup_columns(
        docs,
        document_key(),
        scores,
        lambda match: {name: match[name] for name in score_columns},
    )


def unigram_scores(
    docs: DataFrame, counts: TokenCounts, max_common: int = MAX_COMMON_TOKENS
) -> DataFrame:
    """Return a checkpointed table of the :func:`score_unigrams` columns by document ``key``.

    Up to ``max_common`` of the most frequent tokens are broadcast for a map-side lookup. Only the
    remaining tokens are shuffled to join with the counts table, regardless of its size.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    common_tokens = counts.most_common(max_common).toArrow()
    log_counts = pd.Series(
        np.log10(common_tokens["count"].to_numpy() + 1),
        common_tokens["token"].to_numpy(),
    )
    broadcast_log_counts = docs.sparkSession.sparkContext.broadcast(log_counts)
    lookup_udf = sliced_udf(
        lambda texts: _look_up_common_tokens(texts, broadcast_log_counts.value),
        _LOOKUP_RESULT_SCHEMA,
    )
    partial_scores = docs.select(
        document_key().alias("key"), lookup_udf(sanitized_text()).alias("found")
    )
    partial_scores = checkpoint(partial_scores).select("key", "found.*")

    rare_counts = lookup_join(
        partial_scores.selectExpr("key", "explode(rare) AS token"),
        counts.table,
        ["token"],
    )
    doc_totals = (
        partial_scores.selectExpr(
            "key", "1 AS copies", "tokens", "tokens - size(rare) AS known", "logs"
        )
        .union(
            rare_counts.where("count > 0").selectExpr(
                "key", "0", "0", "1", "log10(count + 1)"
            )
        )
        .groupBy("key")
        .agg(
            expr("sum(tokens) DIV sum(copies) AS n_tokens"),
            expr("sum(known) DIV sum(copies) AS n_known"),
            expr("sum(logs) / sum(copies) AS logs"),
        )
    )
    log_total = math.log10(counts.total + counts.distinct() + 1)
    base_score = col("logs") - col("n_tokens") * log_total
    return checkpoint(doc_totals.withColumn("base_score", base_score).drop("logs"))


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in slice_batches(batch["text"] for batch in batches):
        tokens, counts = np.unique(token_hashes(texts)[0], return_counts=True)
        yield pa.record_batch({"token": tokens.view(np.int64), "uses": counts})


def _look_up_common_tokens(texts: pa.Array, common_log_counts: pd.Series) -> pa.Array:
    """Return each text's token count, summed log counts of common tokens, and rare token list."""
    tokens, offsets = token_hashes(texts)
    tokens = tokens.view(np.int64)
    log_counts = common_log_counts.reindex(tokens).to_numpy()
    rare_indices = np.flatnonzero(np.isnan(log_counts))
    fields = {
        "tokens": np.diff(offsets),
        "logs": np.add.reduceat(np.nan_to_num(log_counts), offsets[:-1]),
        "rare": to_list_array(
            tokens[rare_indices], np.searchsorted(rare_indices, offsets)
        ),
    }
    return pa.record_batch(fields).to_struct_array()
