"""Quality filters based on length, repetition and a likelihood ratio against trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets. The trusted documents and the raw
corpus each define a multinomial over the buckets, and a document's score is the mean log ratio of
the two over its n-grams. See Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023); this implementation uses a threshold instead of resampling.

Fitting shuffles one row per bucket per task. Scoring needs no shuffle. Neither uses Python UDFs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from placeweave.llm.frames import (
    with_lookup_columns,
    broadcast_if_small,
    with_struct_fields,
)
from placeweave.llm.words import (
    NON_WHITESPACE_PATTERN,
    bind,
    text_or_empty,
    extract_words,
)
from placeweave.schemas import require_columns

MIN_WORDS = 10
REPEAT_WIDTH = 5
MAX_REPEAT_PERCENT = 20

# Punctuation runs are tokens and case is preserved, since both help separate noise from prose.
_TOKEN_PATTERN = r"\p{Punct}+|[^\s\p{Punct}]+"


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, num_buckets: int = 2**14
) -> list[float]:
    """Return ln(frequency in ``trusted`` documents / frequency in all documents) per bucket.

    ``trusted`` contains ``doc_id`` values; null, unknown and duplicate ids have no effect. Every
    row of ``docs`` is counted. Frequencies are relative, and the trusted distribution is smoothed
    toward the raw one, so all log ratios are zero when there is no trusted text.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    trusted_ids = trusted.select(
        col("doc_id").alias("key"), lit(True).alias("trusted")
    ).distinct()
    flagged_docs = with_lookup_columns(
        docs.select("doc_id", "text"),
        col("doc_id"),
        broadcast_if_small(trusted_ids),
        lambda match: {"trusted": match.isNotNull()},
    )
    tokens = flagged_docs.withColumn(
        "tokens", extract_words(text_or_empty(), _TOKEN_PATTERN)
    )
    tokens = tokens.selectExpr(
        "trusted", "tokens", "posexplode_outer(tokens) AS (at, token)"
    )
    bucket_ids = array(
        *_ngram_buckets(col("token"), expr("get(tokens, at + 1)"), num_buckets)
    )
    occurrences = tokens.filter("token IS NOT NULL").select(
        "trusted", explode(bucket_ids).alias("bucket")
    )
    counts = occurrences.groupBy("bucket").agg(count("*"), count_if("trusted"))

    raw_counts = [1] * num_buckets
    trusted_counts = [0] * num_buckets
    for bucket, raw_count, trusted_count in counts.collect():
        raw_counts[bucket] += raw_count
        trusted_counts[bucket] = trusted_count
    raw_total = sum(raw_counts)
    trusted_total = sum(trusted_counts)
    return [
        math.log(
            (trusted_count * raw_total / raw_count + num_buckets)
            / (trusted_total + num_buckets)
        )
        for raw_count, trusted_count in zip(raw_counts, trusted_counts)
    ]


def apply_rules(
    docs: DataFrame, log_ratios: Sequence[float], min_log_ratio: float = -0.25
) -> DataFrame:
    """Evaluate each document independently, so identical texts get the same result. Added columns:

    - ``n_words`` and ``word_chars``: count and total length of words split on ASCII whitespace.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by five-word windows that occur more than once.
    - ``base_failed``: whether there are fewer than ten words, or over 20% are in repeated windows.
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams.
    - ``kept``: whether the base rules pass and ``log_ratio`` is at least ``min_log_ratio``.

    Null and empty texts get zero for every metric and fail. Long texts are not truncated.
    """
    require_columns(docs, ["text"], "documents")
    text = text_or_empty()
    metrics = bind(
        extract_words(text, NON_WHITESPACE_PATTERN),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            regexp_count(text, lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            _mean_log_ratio(text, log_ratios).alias("log_ratio"),
        ),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    passes_filters = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": passes_filters}
    )


def _ngram_buckets(token: Column, next_token: Column, num_buckets: int) -> list[Column]:
    """Return the unigram and bigram hash buckets. ``next_token`` is null for the last token."""
    hashes = F.hash(token), F.hash(token, coalesce(next_token, lit("")))
    return [pmod(ngram_hash, lit(num_buckets)) for ngram_hash in hashes]


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # Pass a single JSON literal, which the optimiser constant-folds into an array.
    ratio_lookup = from_json(lit(json.dumps(list(log_ratios))), "array<double>")

    def score_ngrams(token: Column, next_token: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, next_token, len(log_ratios))
        return get(ratio_lookup, unigram) + get(ratio_lookup, bigram)

    def compute_mean(tokens: Column) -> Column:
        ratios = _zip_with_lead(tokens, 1, score_ngrams)
        total = aggregate(ratios, lit(0.0), lambda acc, ratio: acc + ratio)
        return total / greatest(2 * size(tokens), lit(1))

    return bind(extract_words(text, _TOKEN_PATTERN), compute_mean)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    return bind(lines, lambda values: size(values) - size(array_distinct(values)))


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        gaps = _zip_with_lead(starts, 1, lambda start, next_start: next_start - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WIDTH))
        )

    def extract_window(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**32 - 1).cast("int")
        window = concat_ws(" ", F.slice(words, pos + 1, REPEAT_WIDTH))
        return struct(window.alias("words"), pos.alias("at"))

    def count_from_hashes(hashes: Column) -> Column:
        packed_entries = transform(
            hashes, lambda hash_value, pos: shiftleft(hash_value, 32).bitwiseOR(pos)
        )
        candidates = _filter_duplicate_prefixes(
            packed_entries, lambda entry: shiftright(entry, 32)
        )
        duplicates = _filter_duplicate_prefixes(
            transform(candidates, extract_window), lambda window: window.words
        )
        has_duplicate_hashes = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicate_hashes,
            bind(sort_array(duplicates["at"]), count_covered_words),
        ).otherwise(0)

    # Only build and compare the strings of windows whose first four words share a hash.
    bigram_hashes = _zip_with_lead(words, 1, xxhash64)
    return bind(
        bind(bigram_hashes, lambda hashes: _zip_with_lead(hashes, 2, xxhash64)),
        count_from_hashes,
    )


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values whose prefix occurs more than once. Sorting makes them adjacent."""

    def filter_sorted(sorted_values: Column) -> Column:
        def matches_adjacent(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return get_prefix(value).isin(prev_prefix, next_prefix)

        return F.filter(sorted_values, matches_adjacent)

    return bind(sort_array(values), filter_sorted)


def _zip_with_lead(
    values: Column, offset: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Map ``func(values[i], values[i + offset])`` over a bound array, using null past the end."""
    lead_values = F.slice(values, offset + 1, size(values))
    return zip_with(
        values, lead_values, lambda value, lead_value: func(value, lead_value)
    )
