"""DataFrame helpers for adding results safely, even with column name clashes or duplicate ids."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from placeweave.sources.scratch import checkpoint_and_count

MAX_BROADCAST_ROWS = 1_000_000


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, since ids may be null or duplicated."""
    # Match the nullability of a stored key, so that joining the two needs no cast or extra shuffle.
    return expr("struct(doc_id, nvl2(text, xxhash64(text), NULL) AS text_hash)")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_{base_name}{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct passes through a generator (``explode``), which stops the optimizer from inlining
    its expression into every downstream filter or UDF call that reads a field.
    """
    temp_col = unique_column_name(df, "record")
    exploded = df.withColumn(temp_col, explode(array(struct_col)))
    fields = exploded.schema[temp_col].dataType.names
    return exploded.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_columns(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is none.
    ``lookup`` must have one row per ``key`` and should be checkpointed. Spark then knows whether it
    is small enough to broadcast, and otherwise splits the hot keys of ``rows`` with a skew join.
    """
    join_key = unique_column_name(rows, "key")
    match_col = unique_column_name(rows, "found")
    packed = lookup.select(
        col("key").alias(join_key), struct(*lookup.drop("key").columns).alias(match_col)
    )
    joined = rows.withColumn(join_key, key).join(packed, join_key, "left")
    return joined.withColumns(build_columns(col(match_col))).drop(join_key, match_col)


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter rows by a ``left_semi`` or ``left_anti`` join with one column of fixed-width keys."""
    join_key = unique_column_name(rows, "key")
    return (
        rows.withColumn(join_key, key)
        .join(broadcast_if_small(keys.toDF(join_key)), join_key, how)
        .drop(join_key)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is small enough.

    Assumes each row holds only a few numbers. Broadcasting avoids shuffling the texts on the other
    side of a join.
    """
    checkpointed, row_count = checkpoint_and_count(df)
    return broadcast(checkpointed) if row_count <= MAX_BROADCAST_ROWS else checkpointed


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    records = array(*(struct(*map(lit, row)).cast(row_type) for row in rows))
    typed_records = records.cast(f"array<{row_type.simpleString()}>")
    return spark.range(0, 1, 1, 1).select(inline(typed_records))
