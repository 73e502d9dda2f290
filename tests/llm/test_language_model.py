"""Test language model scores against reference n-gram counts and on held-out text."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from placeweave.llm.frequency_filter import build_page, concat_pages, read_levels
from placeweave.llm.language_model import (
    CONTEXT_WEIGHT,
    HALF_WEIGHT_COUNT,
    score_documents,
    train_language_model,
)
from placeweave.llm.queries import language_model_scores
from placeweave.llm.unigrams import count_tokens, score_unigrams
from tests.helpers import assert_same_rows, get_physical_plan, shuffled, write_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
    ngrams,
    with_conflicting_columns,
)

END_TOKEN = "\n"
TRAINING_TEXTS = [*map(prose, range(40)), prose(0), "", None]


def reference_tokens(text):
    return [*split_on_whitespace(text), END_TOKEN]


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 10**13)
    page = build_page(keys, counts)
    frequency_filter = concat_pages([(0, page)], 1)
    level_errors = read_levels(frequency_filter, keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (read_levels(frequency_filter, absent_keys) > 0).mean() < 0.02
    assert len(page) < 3 * len(keys)


@pytest.mark.parametrize("max_common", [0, 100, 10_000])
def test_unigram_scores_match_reference(documents, frame, max_common):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokens(text)
    )
    total = counts.total() + len(counts) + 1
    rows = make_edge_case_rows(f"unheard {prose(1)}")
    docs = with_conflicting_columns(frame(rows, DOCS_SCHEMA), "n_tokens")
    scored = score_unigrams(docs, count_tokens(documents(TRAINING_TEXTS)), max_common)
    expected = [
        (
            doc_id,
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((n + 1) / total) for n in freqs),
        )
        for doc_id, text in rows
        for freqs in [[counts[token] for token in reference_tokens(text)]]
    ]
    expected = [
        (doc_id, n_tokens, int(n_known), score)
        for doc_id, n_tokens, n_known, score in expected
    ]
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert_extra_columns_preserved(scored)


def test_duplicates_and_frequent_unknown_token_do_not_change_scores(
    documents, either_size
):
    counts = count_tokens(documents(TRAINING_TEXTS))
    texts = [f"unheard {prose(1)} unheard", "unheard", prose(2)]
    baseline, duplicated = (
        score_unigrams(documents(texts * n), counts, 10) for n in (1, 500)
    )
    assert duplicated.count() == 1_500
    exprs = "text", "n_tokens", "n_known", "round(base_score, 6)"
    assert_same_rows(
        duplicated.selectExpr(*exprs).distinct(), baseline.selectExpr(*exprs)
    )


def test_bigram_scores_match_reference_with_quantised_counts(documents):
    unigrams = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokens(text)
    )
    bigrams = Counter(
        pair
        for text in TRAINING_TEXTS
        for pair in ngrams([END_TOKEN, *reference_tokens(text)], 2)
    )
    total = unigrams.total() + len(unigrams) + 1
    for counts in (unigrams, bigrams):
        for ngram, count in counts.items():
            counts[ngram] = np.mean(
                range(2 ** (count.bit_length() - 1), 2 ** count.bit_length())
            )

    def compute_log_prob(prev_token, token):
        weight = CONTEXT_WEIGHT / (unigrams[prev_token] + HALF_WEIGHT_COUNT)
        unigram_prob = (unigrams[token] + 1) / total
        return math.log10(
            weight * bigrams[prev_token, token]
            + (1 - weight * unigrams[prev_token]) * unigram_prob
        )

    texts = [prose(0), prose(5), prose(99, 400), "never seen"]
    scored = score_documents(
        documents(texts), train_language_model(documents(TRAINING_TEXTS))
    )
    for row in scored.collect():
        expected = sum(
            compute_log_prob(*pair)
            for pair in ngrams([END_TOKEN, *reference_tokens(row.text)], 2)
        )
        assert row.score == pytest.approx(expected, rel=0.01)
    assert "Exchange" not in get_physical_plan(scored)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_when_filter_exceeds_broadcast_limit(
    documents, frame, several_tasks, order
):
    model = train_language_model(
        documents(TRAINING_TEXTS), order, text_bytes_per_page=100
    )
    docs = with_conflicting_columns(
        frame(make_edge_case_rows(prose(0)), DOCS_SCHEMA), "score"
    )
    broadcast_scores, shuffle_scores = (
        score_documents(docs, model, limit) for limit in (model.size_bytes, 0)
    )
    assert_same_rows(shuffle_scores.drop("text"), broadcast_scores.drop("text"))
    assert all(
        -math.inf < row.score < 0 for row in broadcast_scores.select("score").collect()
    )
    assert_extra_columns_preserved(shuffle_scores)


def test_scores_match_with_all_broadcasts_disabled(documents, frame, either_size):
    model = train_language_model(documents(TRAINING_TEXTS), text_bytes_per_page=1_000)
    docs = frame(
        [(1, prose(0))] * 50 + [(1, prose(1)), (None, None), (None, None), (2, "")],
        DOCS_SCHEMA,
    )
    broadcast_scores, shuffle_scores = (
        score_documents(docs, model, limit) for limit in (model.size_bytes, 0)
    )
    assert_same_rows(shuffle_scores.drop("text"), broadcast_scores.drop("text"))


def test_reversing_word_order_lowers_score(documents):
    model = train_language_model(documents(TRAINING_TEXTS))
    texts = prose(3), " ".join(prose(3).split()[::-1])
    forward, backward = (
        score_documents(documents(texts), model).orderBy("doc_id").collect()
    )
    assert forward.score > backward.score + 50


@pytest.mark.parametrize("training, texts", [([], ["a b"]), (["a b"], [])])
def test_handles_empty_training_or_scoring_input(documents, training, texts):
    scored = score_documents(
        documents(texts), train_language_model(documents(training))
    )
    scored = score_unigrams(scored, count_tokens(documents(training)))
    assert_same_rows(
        scored.select("n_known", "base_score", "score"), [(0, 0.0, 0.0)] * len(texts)
    )


def test_job_scores_rows_with_null_and_duplicate_ids(spark, tmp_path):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "a b c"),
        (None, None),
        (2, None),
        (3, ""),
    ]
    write_rows(tmp_path / "documents.parquet", rows, DOCS_SCHEMA)
    scored = language_model_scores(spark, str(tmp_path)).filter(
        "score < 0 AND base_score < 0"
    )
    expected = [(doc_id, len(reference_tokens(text))) for doc_id, text in rows]
    assert_same_rows(scored.select("doc_id", "n_tokens"), expected)


def test_job_repartitions_small_corpus_once_for_all_scans(spark, tmp_path):
    write_rows(
        tmp_path / "documents.parquet", [(n, "a b") for n in range(2_000)], DOCS_SCHEMA
    )
    with shuffled(spark) as shuffle_metrics:
        language_model_scores(spark, str(tmp_path))
    assert 2_000 <= shuffle_metrics.rows < 2.5 * 2_000
