"""Detect benchmark contamination in training text and remove the affected spans or documents.

Texts are compared as word sequences with A-Z lowercased, so matching ignores case, punctuation and
spacing. A benchmark item's windows are its n-grams of ``width`` words; a shorter item is a single
window, and a null or empty item has none. The window hashes are broadcast, so every document window
is looked up in the scan stage, and only hash matches are shuffled and verified word for word.
No Python UDFs are used.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from placeweave.llm.frames import (
    MAX_BROADCAST_ROWS,
    with_lookup_columns,
    document_key,
    filter_by_keys,
)
from placeweave.llm.words import (
    WORD_CHAR_PATTERN,
    WORD_PATTERN,
    bind,
    pattern_windows,
    sliding_windows,
    text_or_empty,
)
from placeweave.schemas import require_columns
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    hashes_per_scan: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return one finding per contaminated document, with its ``item_ids`` and ``spans``.

    A span is a maximal run of matched words, given as a zero-based ``[start, end)`` range.
    Documents are identified by ``key``, so duplicate rows share a finding, but different texts with
    the same id do not. Items with the same id count as one; an item with a null id still matches
    but is not listed.

    At most about ``hashes_per_scan`` hashes are broadcast at a time. A benchmark with more windows
    requires multiple scans of the documents, with the same result.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    by_window = pattern_windows(benchmark, col("item_id"), width).groupBy("window")
    benchmark_windows, num_windows = checkpoint_and_count(
        by_window.agg(collect_set("key").alias("item_ids"))
    )
    widths = benchmark_windows.select(collect_set(size("window"))).first()[0]

    hashes = benchmark_windows.select(xxhash64("window").alias("hash"))
    doc_windows = sliding_windows(docs, document_key(), widths).withColumn(
        "hash", xxhash64("window")
    )
    num_scans = max(math.ceil(num_windows / hashes_per_scan), 1)
    shards = (
        hashes.filter(pmod("hash", lit(num_scans)) == scan) for scan in range(num_scans)
    )
    candidates = (
        checkpoint(doc_windows.join(broadcast(shard), "hash", "left_semi"))
        for shard in shards
    )
    verified = functools.reduce(DataFrame.union, candidates).join(
        benchmark_windows, "window"
    )

    word_indices = expr("sequence(start, start + size(window) - 1)")
    findings = verified.groupBy("key").agg(
        _sorted_union(col("item_ids")).alias("item_ids"),
        _sorted_union(word_indices).alias("words"),
    )
    return checkpoint(
        findings.select(
            "key", "item_ids", bind(col("words"), _to_contiguous_ranges).alias("spans")
        )
    )


def mark_contamination(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

    Uncontaminated documents, including null and empty ones, get zero hits and empty arrays.
    """

    def build_columns(finding: Column) -> dict[str, Column]:
        spans = coalesce(finding.spans, array())
        n_hit = aggregate(
            spans, lit(0), lambda total, span: total + span.end - span.start
        )
        return {
            "n_hit": n_hit.cast("long"),
            "item_ids": coalesce(finding.item_ids, array()),
            "spans": spans,
            "contaminated": finding.isNotNull(),
        }

    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return with_lookup_columns(
        docs.withColumn("n_words", n_words), document_key(), findings, build_columns
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents that have a finding, leaving the other rows unchanged."""
    return filter_by_keys(docs, document_key(), findings.select("key"), "left_anti")


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping every row.

    The words around a removed span become adjacent and may form a new matching window. Run the
    search again if that matters.
    """

    def build_columns(finding: Column) -> dict[str, Column]:
        def concat_unmatched(segments: Column) -> Column:
            starts = concat(array(lit(-1)), finding.spans.end)
            ends = concat(finding.spans.start, array(size(segments)))
            gaps = zip_with(
                starts,
                ends,
                lambda start, end: F.slice(segments, start + 2, end - start),
            )
            return substr(concat_ws("", flatten(gaps)), lit(2))

        # Prepend a space so that the first segment is always the text before the first word.
        word_start = f"(?<!{WORD_CHAR_PATTERN})(?={WORD_CHAR_PATTERN})"
        cleaned_text = bind(
            split(concat(lit(" "), "text"), word_start), concat_unmatched
        )
        return {"text": when(finding.isNull(), col("text")).otherwise(cleaned_text)}

    return with_lookup_columns(docs, document_key(), findings, build_columns)


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _to_contiguous_ranges(indices: Column) -> Column:
    """Collapse sorted, distinct indices into contiguous ``[start, end)`` ranges."""
    run_starts = F.filter(indices, lambda x, i: ~get(indices, i - 1).eqNullSafe(x - 1))
    run_ends = F.filter(indices, lambda x, i: ~get(indices, i + 1).eqNullSafe(x + 1))
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
