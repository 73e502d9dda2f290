"""Synthetic text generators, reference tokenizers and shared assertions for the corpus tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.helpers import get_physical_plan

DOCS_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORDS = [
    a + b + c for a in "bdlmnrst" for b in ("a", "e", "i", "ou", "é") for c in "lnrst"
]
# Names that the operators use for temporary columns, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "key _key _key0 _KEY1 _found0 _record0 _place0 row words size count start hash a.b"
)


def split_on_whitespace(text: str | None, fold: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if fold else {})
    )


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def prose(seed: int, words: int = 120) -> str:
    """Generate reproducible sentences of synthetic words."""
    rng = random.Random(seed)
    sampled_words = rng.choices(_WORDS, k=words)
    return " ".join(
        " ".join(sampled_words[i : i + 8]).capitalize() + "."
        for i in range(0, words, 8)
    )


def make_low_quality_text(seed: int) -> str:
    """Generate prose corrupted with one of three noise patterns."""
    words = prose(seed).split()
    return (" | ".join(words), "### ".join(words), "!! ".join(words).upper())[seed % 3]


def make_edge_case_rows(text: str) -> list[tuple]:
    """Return nulls, blanks, special characters, duplicate rows and IDs, and a long document ending in ``text``."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "ÉCOLE İx\u00a0y \x00 \x1c 😀 日本語 K"),
        (904, text),
        (904, text),
        (904, prose(904)),
        (None, text),
        (None, None),
        (905, f"{prose(905, 60_000)} {text}"),
    ]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns and ``output_columns``."""
    return df.withColumns(
        dict.fromkeys([*_CONFLICTING_COLUMNS.split(), *output_columns], lit("mine"))
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that column names are unique and the extra columns retain their values."""
    assert len(set(result.columns)) == len(result.columns)
    extras = result.select(*(f"`{name}`" for name in _CONFLICTING_COLUMNS.split()))
    assert {value for row in extras.collect() for value in row} == {"mine"}


def assert_native(result: DataFrame) -> None:
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result))
