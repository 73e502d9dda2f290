"""JSON parsing that accepts only a complete, valid object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    size,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(
    df: DataFrame, json_column: str, schema: str, output_column: str
) -> DataFrame:
    """Parse ``json_column`` with ``schema`` into ``output_column``; null if not a JSON object.

    ``from_json`` alone returns partial results for truncated input and ignores content after the
    first value. Wrapping the input in an envelope turns both cases into parse errors.
    """
    envelope = from_json(
        concat(lit('{"values":['), col(json_column), lit('],"closed":true}')),
        f"values array<{schema}>, closed boolean, corrupt string",
        _OPTIONS,
    )
    is_valid = (
        col("_json.closed") & isnull("_json.corrupt") & (size("_json.values") == 1)
    )
    # The generator blocks predicate pushdown, so each string is parsed exactly once.
    return (
        df.withColumn("_json", explode(array(envelope)))
        .withColumn(output_column, when(is_valid, get("_json.values", 0)))
        .drop("_json")
    )
