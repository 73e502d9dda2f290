"""Gold layer: silver rows with a natural-language description, ready for embedding."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nanvl,
    rint,
    when,
)
from pyspark.sql.types import ArrayType

from placeweave.conflation.standardize import OPTIONAL_PLACE_COLUMNS
from placeweave.functions.text import (
    empty_to_null,
    null_to_empty,
    collapse_whitespace,
    strip,
)
from placeweave.schemas import require_columns, with_optional_columns


def build_gold(silver: DataFrame) -> DataFrame:
    """Add ``gold_text``, omitting the city or amenities when they are missing.

    For example: "Corner Cup is a places cafe in Oakby. It features cafe, bench and is located
    at (37.00000, -122.00000)."
    """
    require_columns(silver, ["lat", "lon"], "silver")
    df = with_optional_columns(
        silver, {**OPTIONAL_PLACE_COLUMNS, "osm_amenities": "string"}
    )
    amenities = col("osm_amenities")
    if isinstance(df.schema["osm_amenities"].dataType, ArrayType):
        amenities = array_join(array_remove(amenities, ""), ", ")
    text = concat(
        null_to_empty("name"),
        lit(" is a "),
        collapse_whitespace(
            concat(_optional_clause("", col("theme"), " "), null_to_empty("category"))
        ),
        _optional_clause(" in ", strip("city"), ""),
        lit(". It "),
        _optional_clause("features ", amenities, " and "),
        lit("is located at ("),
        _format_coordinate("lat"),
        lit(", "),
        _format_coordinate("lon"),
        lit(")."),
    )
    passthrough_columns = [name for name in silver.columns if name != "gold_text"]
    return df.select(*passthrough_columns, text.alias("gold_text"))


def _optional_clause(prefix: str, text: Column, suffix: str) -> Column:
    """Wrap ``text`` in a prefix and suffix, or return an empty string if it is null or empty."""
    return null_to_empty(concat(lit(prefix), empty_to_null(text), lit(suffix)))


def _format_coordinate(axis: str) -> Column:
    """Format to five decimals, rounding half to even. Missing or unparsable values become zero."""
    degrees = coalesce(nanvl(col(axis).try_cast("double"), lit(0.0)), lit(0.0))
    # Round first, because format_string rounds half away from zero.
    rounded = rint(degrees * 1e5) / 1e5
    return (
        when(rounded == math.inf, "inf")
        .when(rounded == -math.inf, "-inf")
        .otherwise(format_string("%.5f", rounded))
    )
