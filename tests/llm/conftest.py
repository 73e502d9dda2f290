"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from placeweave import session
from placeweave.llm import frames
from placeweave.llm.queries import TOKENIZER_FILE
from tests.llm.texts import DOCS_SCHEMA


@pytest.fixture
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame(list(enumerate(texts)), DOCS_SCHEMA)


@pytest.fixture(params=["small", "as if large"])
def either_size(request, spark, monkeypatch):
    """Run a test both with and without small-input optimizations and broadcast joins."""
    if request.param != "small":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(session, "SMALL_INPUT_BYTES", -1)
        monkeypatch.setattr(session, "BYTES_PER_CORE", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
