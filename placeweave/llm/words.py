"""Words and word windows of a text, in built-in expressions only."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

# A word between ASCII white space, with its punctuation.
NON_WHITESPACE_PATTERN = r"\S+"
# A word without punctuation: ASCII letters and digits, and everything outside ASCII.
WORD_CHAR_PATTERN = r"[\p{Alnum}\P{ASCII}]"
WORD_PATTERN = f"{WORD_CHAR_PATTERN}+"


def text_or_empty() -> Column:
    """The column ``text``, with null as empty."""
    return coalesce("text", lit(""))


def extract_words(text: Column, pattern: str) -> Column:
    """The matches of a pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased. Other letters stay, so no locale has a say."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_lowercase_words(text: Column, pattern: str) -> Column:
    """The words of the :func:`folded` text."""
    return extract_words(ascii_lower(text), pattern)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """The first ``count`` numbers from 0; none if the count is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def map_windows(
    words: Column, width: int, function: Callable[[Column], Column]
) -> Column:
    """A function of every ``width`` consecutive words, space-joined. Pass bound ``words``."""
    starts = index_range(size(words) - width + 1)
    return transform(
        starts, lambda at: function(concat_ws(" ", F.slice(words, at + 1, width)))
    )


def sliding_windows(texts: DataFrame, key: Column, widths: Sequence[int]) -> DataFrame:
    """A row of ``key``, ``start`` and ``window`` for every run of plain words of each width.

    The rows are many but never stored: join them to a broadcast table in the same stage.
    """
    rows = texts.select(
        key.alias("key"),
        extract_lowercase_words(text_or_empty(), WORD_PATTERN).alias("words"),
    )
    return _slice_windows(
        rows.withColumn("width", explode(lit(list(widths)).cast("array<int>")))
    )


def pattern_windows(texts: DataFrame, key: Column, width: int) -> DataFrame:
    """Like :func:`sliding_windows`, for texts to search for: a shorter one is a single window."""
    rows = texts.select(
        key.alias("key"),
        extract_lowercase_words(text_or_empty(), WORD_PATTERN).alias("words"),
    )
    rows = rows.withColumn("width", least(size("words"), lit(width)))
    return _slice_windows(rows.filter("width > 0"))


def _slice_windows(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn(
        "start", explode(index_range(expr("size(words) - width + 1")))
    )
    return rows.selectExpr("key", "start", "slice(words, start + 1, width) AS window")
