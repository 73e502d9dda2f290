"""Tests for the predefined corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from placeweave.llm import queries, queries_sql
from tests.helpers import assert_same_rows, read_rows, run_sql
from tests.llm.test_quality import COUNT_COLUMNS, reference_counts
from tests.llm.test_simhash import reference_simhash
from tests.llm.texts import split_normalized_words, split_on_whitespace, ngrams


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", [queries.contamination_report, queries.url_verdicts])
def test_query_matches_reference_sql(spark, data_dir, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))


def test_token_digests(spark, data_dir, texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    expected = [
        (
            doc_id,
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids))),
            sha256(text),
        )
        for (doc_id, text), encoding in zip(texts.items(), encodings)
    ]
    assert_same_rows(queries.token_digests(spark, data_dir), expected)


def test_quality_rule_report(spark, data_dir, texts):
    report = queries.quality_rule_report(spark, data_dir).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        report, [(doc_id, *reference_counts(text)) for doc_id, text in texts.items()]
    )


def test_fingerprints_are_unsigned_hex(spark, data_dir, texts):
    result = queries.near_duplicate_classes(spark, data_dir).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        result, [(n, f"{reference_simhash(t) % 2**64:016x}") for n, t in texts.items()]
    )


def test_license_report(spark, data_dir, texts):
    phrases = {
        ("under", "the", "mit", "license"): "mit",
        ("apache", "license", "version", "2"): "apache-2",
        ("cc", "by", "nc"): "cc-by-nc",
    }
    report = queries.license_report(spark, data_dir).collect()
    for row in report:
        words = split_normalized_words(texts[row.doc_id])
        indexed_ngrams = (
            entry for width in (3, 4) for entry in enumerate(ngrams(words, width))
        )
        matches = {
            offset: phrases[ngram]
            for offset, ngram in indexed_ngrams
            if ngram in phrases
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
    assert len(report) == len(texts) and any("gpl" in row.labels for row in report)


def test_shards_are_balanced(spark, data_dir, texts):
    loads, group_sizes = Counter(), Counter()
    for row in queries.shard_assignment(spark, data_dir).collect():
        text_bytes = texts[row.doc_id].encode()
        assert row[1:4] == (len(text_bytes) + 16, zlib.crc32(text_bytes), "bytes")
        loads[row.shard] += row.size
        group_sizes[text_bytes] += row.size
    assert sorted(loads) == list(range(40))
    assert max(loads.values()) <= max(
        1.01 * loads.total() / 40, max(group_sizes.values())
    )


def test_bigrams_outperform_unigrams_on_held_out_text(spark, data_dir, texts):
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    assert held_out == [row for row in rows if row.held_out]
    assert all(
        row.n_tokens == len(split_on_whitespace(texts[row.doc_id])) + 1 for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_known for row in rows if not row.held_out)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
