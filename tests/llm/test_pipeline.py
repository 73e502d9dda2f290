"""Tests that each corpus pipeline stage removes the expected rows from a synthetic corpus."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from placeweave.queries.data import table
from placeweave.sources.scratch import checkpoint
from tests.helpers import assert_same_rows, write_rows
from tests.llm.texts import make_low_quality_text, prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose(500, 20)
CLEAN_DOCS = [(n, prose(n, 100 + 60 * n)) for n in range(30)]
CLEAN_DOCS += [(None, prose(30)), (31, prose(31, 30_000))]
# Rows keyed by the first stage expected to remove them.
REMOVED_BY_STAGE = {
    "quality_classifier": [
        *((n, make_low_quality_text(n)) for n in range(100, 115)),
        (115, None),
        (116, ""),
    ],
    "quality_rules": [(200, f"{prose(200, 400)} {prose(200, 80)}")],
    "simhash_near_dedup": [
        (300, CLEAN_DOCS[1][1]),
        (301, f"{CLEAN_DOCS[29][1]} More."),
        CLEAN_DOCS[2],
    ],
    "benchmark_decontamination": [(400, f"{prose(400)} {QUESTION}")],
    "bpe_encode_decode": [],
}


@pytest.fixture
def folder(spark, tmp_path):
    """Return a factory that writes the pipeline's input tables and returns their directory."""

    def write_input_tables(rows):
        labels = [(n, 1) for n in (*range(20), 31)] + [(n, 0) for n in range(100, 109)]
        documents = [
            (*row, (None, "en")[n % 2], None, None) for n, row in enumerate(rows)
        ]
        write_rows(tmp_path / "labels.parquet", labels, "doc_id long, quality int")
        write_rows(
            tmp_path / "benchmark.parquet", [(0, QUESTION)], "item_id long, text string"
        )
        write_rows(tmp_path / "documents.parquet", documents, DOCUMENTS_SCHEMA)
        return str(tmp_path)

    return write_input_tables


def test_each_stage_removes_expected_rows(spark, folder, tokenizer_path, either_size):
    rows = [
        *CLEAN_DOCS,
        *(row for removed in REMOVED_BY_STAGE.values() for row in removed),
    ]
    data_dir = folder(rows)
    docs = table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        docs = checkpoint(
            stage(spark, with_conflicting_columns(docs, "kept", "token_ids"), data_dir)
        )
        for row in REMOVED_BY_STAGE[name]:
            rows.remove(row)
        assert_same_rows(docs.select("doc_id", "text"), rows)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert all(tokenizer.decode(row.token_ids) == row.text for row in docs.collect())


def test_handles_empty_input(spark, folder):
    result = corpus_pipeline.run(spark, folder([]))
    assert "token_ids" in result.columns and result.collect() == []
