"""Tests for the quality rules against reference counts and the classifier against held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from placeweave.llm.quality_classifier import classify
from placeweave.llm.quality_rules import apply_rules, fit_log_ratios
from placeweave.llm.queries import with_quality, with_rule_verdicts
from placeweave.llm.text_classifier import FEATURES, TextClassifier, train_classifier
from placeweave.queries.data import table
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_native,
    assert_extra_columns_preserved,
    make_low_quality_text,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
    ngrams,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"
SITES_SCHEMA = "host string, path string, text string"
# This classifier scores "g" as high quality, "b" as low quality and "x" as neutral.
LETTER_CLASSIFIER = TextClassifier(
    8 * (np.eye(FEATURES)[ord("g")] - np.eye(FEATURES)[ord("b")]), 0.5
)


def reference_counts(text):
    words = split_on_whitespace(text, fold=False)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    shingles = ngrams(words, 5)
    counts = Counter(shingles)
    repeats = len(
        {
            i + n
            for i, shingle in enumerate(shingles)
            if counts[shingle] > 1
            for n in range(5)
        }
    )
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_rule_counts_match_reference(frame):
    texts = ["a a a a a", "a a a a a a", "x\nx\n \n \nx \nX\r\nx", "<b> 50% & #1 | $*"]
    texts += [f"1 2 3 4 5 {prose(1, n_words)} 1 2 3 4 5" for n_words in (39, 40)] + [
        "la " * 30_000
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows("a b c d e f a b c d e f A b c d e"),
    ]
    result = apply_rules(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA), "n_words", "kept"), [0.0]
    )
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(t)) for n, t in rows],
    )
    assert result.filter("kept = base_failed").isEmpty()
    assert_extra_columns_preserved(result)
    assert_native(result)
    assert "Exchange" not in get_physical_plan(result)


def test_log_ratio_is_the_mean_over_unigrams_and_bigrams(documents, frame):
    docs = documents(["a b", "a c c"])
    n_buckets = 4099
    ratios = fit_log_ratios(
        docs, frame([(0,), (0,), (None,), (7,)], "doc_id long"), n_buckets
    )

    def log_ratio(trusted_count, corpus_count):
        corpus_prob = (corpus_count + 1) / (10 + n_buckets)
        return math.log(
            (trusted_count + n_buckets * corpus_prob) / (4 + n_buckets) / corpus_prob
        )

    expected_first = (log_ratio(1, 2) + 3 * log_ratio(1, 1)) / 4
    expected_second = (log_ratio(1, 2) + 2 * log_ratio(0, 2) + 3 * log_ratio(0, 1)) / 6
    result = apply_rules(docs, ratios).select("doc_id", "log_ratio")
    assert_same_rows(result, [(0, expected_first), (1, expected_second)])


def test_only_base_rules_reject_without_trusted_documents(documents, frame):
    result = with_rule_verdicts(
        documents([prose(0), make_low_quality_text(1), "short"]),
        frame([], LABELS_SCHEMA),
    )
    assert_same_rows(
        result.select("doc_id", "kept"), [(0, True), (1, True), (2, False)]
    )


@pytest.mark.parametrize("judge", [with_rule_verdicts, with_quality])
def test_accuracy_on_held_out_labels(spark, data_dir, judge):
    labels = table(spark, data_dir, "labels")
    predictions = judge(
        table(spark, data_dir, "documents"), labels.filter("doc_id % 3 != 0")
    )
    held_out = predictions.select("doc_id", "kept").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.95 and keep_rate_by_label[0] < 0.1


def collect_undecided_pages(frame, rows):
    predictions = classify(
        frame(rows, SITES_SCHEMA), LETTER_CLASSIFIER, col("host"), col("path")
    )
    return {
        (row.host, row.path): row for row in predictions.filter("text = 'x'").collect()
    }


def test_neutral_texts_use_site_prior_with_shrinkage_for_sparse_sites(frame):
    good_counts = {
        ("fine", "a"): 38,
        ("fine", "b"): 30,
        ("spam", "a"): 2,
        ("spam", "b"): 10,
    }
    rows = [
        (*site, text)
        for site, n in good_counts.items()
        for text in "g" * n + "b" * (40 - n)
    ]
    rows += [
        (*site, "x")
        for site in [*good_counts, ("fine", "new"), ("tiny", "a"), (None, None)]
    ]
    pages = collect_undecided_pages(
        frame, [*rows, ("tiny", "a", "b"), ("lone", "a", "g")]
    )
    quality = {site: row.quality for site, row in pages.items()}
    assert (
        0.95
        > quality["fine", "a"]
        > quality["fine", "new"]
        > quality["fine", "b"]
        > 0.75
    )
    assert 0.05 < quality["spam", "a"] < quality["spam", "b"] < 0.25
    assert 0.1 < quality["tiny", "a"] < 0.5
    assert quality[None, None] == pytest.approx(0.5)
    assert pages["fine", "new"].kept and not pages["spam", "b"].kept


def test_site_differences_within_sampling_noise_do_not_affect_scores(frame):
    rows = [
        (f"h{n}", "p", text)
        for n in range(10)
        for text in "g" * (9 + n % 2) + "b" * 10 + "x"
    ]
    assert (
        len(
            {
                round(row.quality, 6)
                for row in collect_undecided_pages(frame, rows).values()
            }
        )
        == 1
    )


def test_classifier_handles_edge_case_rows_and_labels(frame):
    rows = [
        (n, make_low_quality_text(n) if n % 2 else prose(n)) for n in range(60)
    ] + make_edge_case_rows(prose(70))
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 1),
        (None, 0),
        (41, None),
        (5000, 0),
    ]
    docs = with_conflicting_columns(
        frame(rows, DOCS_SCHEMA), "quality", "kept", "source", "lang"
    )
    result = with_quality(docs, frame(labels, LABELS_SCHEMA))
    expected = [(n, n % 2 == 0) for n in range(60)] + [
        (n, False) for n in (900, 901, 902, None)
    ]
    expected += [(n, True) for n in (904, 904, 904, None)]
    in_distribution = result.filter("nvl(doc_id, 0) NOT IN (903, 905)")
    assert_same_rows(in_distribution.select("doc_id", "kept"), expected)
    assert result.filter("quality BETWEEN 0 AND 1").count() == len(rows)
    assert_extra_columns_preserved(result)


def test_training_sample_respects_max_examples(documents, frame):
    labels = frame([(n, 1) for n in range(100)], LABELS_SCHEMA)
    classifier = train_classifier(
        documents(map(prose, range(30))), labels, max_examples=8
    )
    assert classifier.base_rate == (8 + 1) / (8 + 2)


def test_keeps_all_non_empty_documents_without_labels(documents, frame):
    docs = with_conflicting_columns(
        documents([prose(0), make_low_quality_text(1), None]), "source", "lang"
    )
    result = with_quality(docs, frame([], LABELS_SCHEMA)).select("quality", "kept")
    assert_same_rows(result, [(0.5, True), (0.5, True), (0.0, False)])


@pytest.mark.parametrize("judge", [with_rule_verdicts, with_quality])
def test_handles_empty_input(documents, frame, judge):
    docs = with_conflicting_columns(documents([]), "source", "lang")
    assert judge(docs, frame([(1, 1)], LABELS_SCHEMA)).collect() == []
