"""Tests for license scanning, using synthetic documents with exact and deliberately modified notices."""

from __future__ import annotations

import pytest

from placeweave.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from placeweave.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    split_normalized_words,
    prose,
    ngrams,
    with_conflicting_columns,
)

EXACT_TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate("one", "w", "WTFPL"),
    LicenseTemplate("echo", "e", "ha ha ha ha"),
)


def reference_spans(text):
    return sorted(
        (start, start + len(phrase), template.name, template.label, 1.0)
        for template in EXACT_TEMPLATES
        for phrase in [tuple(split_normalized_words(template.text))]
        for start, window in enumerate(
            ngrams(split_normalized_words(text), len(phrase))
        )
        if window == phrase
    )


def test_exact_phrase_spans_match_brute_force(frame, either_size):
    texts = [
        "CC BY-NC cc by nc; cc by",
        "under the MIT thing, the MIT License",
        "ha " * 6,
        "wtfpl",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows("Under\nthe MIT License or Apache License, Version 2.0"),
    ]
    result = scan_licenses(
        with_conflicting_columns(frame(rows, DOCS_SCHEMA), "licenses"), EXACT_TEMPLATES
    )
    expected = [
        (doc_id, len(split_normalized_words(text)), reference_spans(text))
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "n_words", "license_spans"), expected)
    assert_extra_columns_preserved(result)


def test_detects_each_notice_at_correct_offset(documents):
    docs = documents(f"{prose(1, 40)} {notice.text} {prose(2)}" for notice in NOTICES)
    expected = [
        (
            n,
            [(40, 40 + len(split_normalized_words(text)), name, label, 1.0)],
            [label],
            1.0,
        )
        for n, (name, label, text, _) in enumerate(NOTICES)
    ]
    assert_same_rows(scan_licenses(docs, NOTICES).drop("text", "n_words"), expected)


def test_fuzzy_match_spans_and_similarity_reflect_edits(documents):
    words = split_normalized_words(NOTICES[0].text)
    n_words = len(words)
    cases = [
        ([*words[:10], "x", "y", *words[10:]], [(0, n_words + 2, 2)]),
        (words[:10] + words[11:20] + words[21:], [(0, n_words - 2, 2)]),
        (["x", *words[1:15], "y", *words[16:]], [(0, n_words, 2)]),
        (words[3:], [(0, n_words - 3, 3)]),
        (words + words, [(0, n_words, 0), (n_words, 2 * n_words, 0)]),
        (words[15:] + words[:15], []),
        (words[:18], []),
    ]
    result = scan_licenses(documents(" ".join(text) for text, _ in cases), NOTICES)
    expected = [
        (
            n,
            [
                (start, end, "mit-notice", "mit", 1 - edits / n_words)
                for start, end, edits in spans
            ],
        )
        for n, (_, spans) in enumerate(cases)
    ]
    assert_same_rows(result.select("doc_id", "license_spans"), expected)


@pytest.mark.parametrize(
    "texts, templates", [([], EXACT_TEMPLATES), (["cc by nc"], [])]
)
def test_empty_documents_or_templates_yield_no_matches(documents, texts, templates):
    result = scan_licenses(documents(texts), templates).select(
        "licenses", "license_score"
    )
    assert_same_rows(result, [([], 0.0)] * len(texts))


def test_rejects_templates_too_long_to_broadcast(documents):
    with pytest.raises(ValueError, match="too long"):
        scan_licenses(documents([]), [LicenseTemplate("big", "big", "word " * 100_000)])
