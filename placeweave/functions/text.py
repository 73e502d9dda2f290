"""Unicode-aware text cleaning that is independent of the cluster's locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    lit,
    nullif,
    regexp_replace,
    trim,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values treated as true in a free-text flag.
TRUTHY_VALUES = ("1", "true", "yes", "y")


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; ``trim`` alone leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def upper(text: Column | str) -> Column:
    """Convert to uppercase using the root locale rather than the JVM default."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def lower(text: Column | str) -> Column:
    """Convert to lowercase using the root locale rather than the JVM default."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def normalize_id(text: Column | str) -> Column:
    """Strip and uppercase a place id for comparison."""
    return upper(strip(text))


def normalize_name(text: Column | str) -> Column:
    """Normalise a name's case and whitespace for comparison, preserving accents."""
    return trim(collapse_whitespace(lower(text)))


def is_truthy(text: Column | str) -> Column:
    """Parse a free-text flag as a boolean, treating null as false."""
    return coalesce(lower(strip(text)).isin(*TRUTHY_VALUES), lit(False))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(text, lit(""))
