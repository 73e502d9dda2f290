"""Predefined corpus jobs, each applying one operator with standard settings to a full table.

The data directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
)

from placeweave.llm import bpe, sharding
from placeweave.llm.batches import configure_arrow_batch_size
from placeweave.llm.chat import render_perspectives
from placeweave.llm.decontamination import find_contamination, mark_contamination
from placeweave.llm.frames import document_key, literal_table
from placeweave.llm.language_model import score_documents, train_language_model
from placeweave.llm.license_templates import BASE_PHRASES
from placeweave.llm.licenses import scan_licenses
from placeweave.llm.quality_classifier import classify
from placeweave.llm.quality_rules import apply_rules, fit_log_ratios
from placeweave.llm.simhash import duplicate_classes
from placeweave.llm.text_classifier import train_classifier
from placeweave.llm.unigrams import count_tokens, unigram_scores
from placeweave.llm.url_filter import RULE_SCHEMA, apply_url_rules
from placeweave.queries.data import table
from placeweave.session import ensure_min_parallelism
from placeweave.sources.scratch import checkpoint, repartition_and_checkpoint

TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 40
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenized = with_tokens(_load_documents(spark, data_dir))
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics, log ratio against trusted text and filter result."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = with_rule_verdicts(docs, table(spark, data_dir, "labels"))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, site and posterior quality scores and its filter result."""
    classified = with_quality(
        _load_documents(spark, data_dir), table(spark, data_dir, "labels")
    )
    score_columns = "text_quality", "host_quality", "path_quality"
    return classified.select("doc_id", *score_columns, "quality", "kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster.

    Clusters are the connected components of fingerprints within Hamming distance 4.
    """
    clusters = duplicate_classes(_load_documents(spark, data_dir))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items match."""
    docs = _load_documents(spark, data_dir)
    matches = find_contamination(docs, table(spark, data_dir, "benchmark"))
    return mark_contamination(docs, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule and allow/block verdict."""
    evaluated = apply_url_rules(
        table(spark, data_dir, "pages"), literal_table(spark, URL_RULES, RULE_SCHEMA)
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_perspectives(table(spark, data_dir, "conversations"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the match count and positions of the base phrases."""
    base_template_names = [template.name for template in BASE_PHRASES]
    base_spans = F.filter(
        "license_spans", lambda span: span.template.isin(base_template_names)
    )
    scanned = scan_licenses(_load_documents(spark, data_dir)).withColumn(
        "base", base_spans
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
        "concat_ws(',', licenses) AS labels",
        "license_score AS score",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size."""
    doc_metadata = table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        sharding.text_digest().alias("digest"),
    )
    assigned = sharding.assign_shards(
        checkpoint(doc_metadata),
        SHARDS,
        group=col("digest"),
        size=col("size"),
        order=col("doc_id"),
    )
    return assigned.selectExpr(
        *doc_metadata.columns[:3],
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and bigram log probability, training on a 6/7 split."""
    held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    configure_arrow_batch_size(spark)
    docs = repartition_and_checkpoint(table(spark, data_dir, "documents")).withColumn(
        "held_out", held_out
    )
    train_docs = docs.filter("NOT held_out")
    counts = count_tokens(train_docs)
    # Compute the join key up front so the text column does not have to pass through the join.
    scored = score_documents(
        docs.withColumn("key", document_key()), train_language_model(train_docs)
    )
    scored = scored.join(unigram_scores(docs, counts), "key", "left")
    train_tokens = lit(counts.total).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality classifier on the labels and apply it.

    Documents have no URL, so source and language are used as host and path.
    """
    return classify(
        docs, train_classifier(docs, labels), host=col("source"), path=col("lang")
    )


def with_rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using positively labelled documents as the trusted set."""
    return apply_rules(docs, fit_log_ratios(docs, labels.filter("quality = 1")))


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and digests of the ids and the decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = bpe.BpeTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": _digest(col("token_ids").cast("array<string>")),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    return bpe.round_trip(docs, tokenizer).withColumns(digests).drop("decoded_text")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return ensure_min_parallelism(table(spark, data_dir, "documents"))


def _digest(values: Column) -> Column:
    return sha2(concat_ws(",", values), 256)
