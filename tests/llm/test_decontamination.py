"""Test benchmark decontamination against a brute-force search. All items are synthetic."""

from __future__ import annotations

import pytest

from placeweave.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    mark_contamination,
)
from tests.helpers import assert_same_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_native,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    split_normalized_words,
    prose,
    ngrams,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = prose(100, 25)
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"{QUESTION} And more"),
    (2, "Capital of Zed?"),
    (3, "zed"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]


def reference_hits(text):
    words = split_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        ngram_size = min(10, len(split_normalized_words(item_text)))
        item_ngrams = set(ngrams(split_normalized_words(item_text), ngram_size)) - {()}
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                item_ids |= {item_id} - {None}
    return len(words), len(hit_positions), sorted(item_ids), bool(hit_positions)


@pytest.mark.parametrize("hashes_per_scan", [1000, 8])
def test_hits_match_brute_force_search(frame, hashes_per_scan):
    words = QUESTION.split()
    texts = [
        " ".join(words[:9]),
        "--".join(words[3:13]),
        "THE CAPITAL, OF ZED",
        "a nameless item",
    ]
    rows = [*enumerate([*texts, "zeds", QUESTION * 3]), *make_edge_case_rows(QUESTION)]
    docs = with_conflicting_columns(frame(rows, DOCS_SCHEMA), "n_hit", "spans")
    findings = find_contamination(
        docs, frame(BENCHMARK, ITEMS_SCHEMA), hashes_per_scan=hashes_per_scan
    )
    marked = mark_contamination(docs, findings)
    expected = [(doc_id, *reference_hits(text)) for doc_id, text in rows]
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert_same_rows(marked.select(*columns), expected)
    clean_rows = [
        row for row, expected_row in zip(rows, expected) if not expected_row[-1]
    ]
    assert_same_rows(
        drop_contaminated(docs, findings).select("doc_id", "text"), clean_rows
    )
    assert_extra_columns_preserved(marked)
    assert_native(marked)


def test_removes_only_contaminated_spans(documents, frame):
    cases = {
        "Is the Capital of Zed, as said, far?": "Is the as said, far?",
        "(Zed) É😀 and\nzed": "(É😀 and\n",
        "Zed": "",
        "Nothing here.": "Nothing here.",
        None: None,
    }
    docs = documents(cases)
    cleaned = remove_contaminated_spans(
        docs, find_contamination(docs, frame(BENCHMARK, ITEMS_SCHEMA))
    )
    assert_same_rows(cleaned, list(enumerate(cases.values())))


@pytest.mark.parametrize("texts, items", [([], BENCHMARK), ([QUESTION], [])])
def test_empty_corpus_or_benchmark_has_no_hits(documents, frame, texts, items):
    docs = documents(texts)
    marked = mark_contamination(
        docs, find_contamination(docs, frame(items, ITEMS_SCHEMA))
    )
    assert_same_rows(marked.select("n_hit", "spans"), [(0, [])] * len(texts))
