"""A sort-merge range join of keys to all of their prefixes, using only built-in operators.

The keys that start with a prefix form an interval in sort order, and any two such intervals are
nested or disjoint. Keys and interval endpoints are therefore sorted together and swept once: an
interval's start pushes it onto a stack, its end pops it, and each key reads the stack.

The sort range-partitions the events evenly, regardless of how the keys cluster. An interval that
extends into later partitions is reopened at the start of each, so all can be swept in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from placeweave.sources.scratch import checkpoint

_PUSH, _READ, _POP = 1, 0, -1


def prefix_join(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the rows of ``keys`` whose ``key`` starts with a ``key`` in ``prefixes``.

    An added ``stack`` column lists the matching rows of ``prefixes`` as structs, shortest first.
    Keys must be non-null strings, and unique within ``prefixes``. The sort reads both DataFrames
    twice, so checkpoint inputs that are expensive to compute.
    """
    start = col("key").cast("binary")
    # 0xFF never occurs in UTF-8, so the end sorts right after all keys that start with the prefix.
    end = concat(start, lit(b"\xff"))
    events = (
        _to_sweep_events(keys, start, _READ, struct("*").alias("row"))
        .unionByName(
            _to_sweep_events(prefixes, start, _PUSH, struct("*").alias("prefix")), True
        )
        .unionByName(
            _to_sweep_events(prefixes, end, _POP, struct("*").alias("prefix")), True
        )
    )
    order = col("at"), desc("step")
    events = checkpoint(
        events.orderBy(*order).withColumn("stretch", spark_partition_id())
    )
    endpoints = events.filter(col("step") != _READ)
    endpoints = endpoints.unionByName(_carry_over_open_intervals(endpoints), True)

    window = (
        Window.partitionBy("stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(window)
    max_depth = endpoints.withColumn("depth", depth).agg(F.max("depth")).first()[0] or 1
    with_depth = (
        events.filter(col("step") == _READ)
        .unionByName(endpoints)
        .withColumn("depth", depth)
    )

    def last_prefix_at(level: int) -> Column:
        is_pushed = (col("step") == _PUSH) & (col("depth") == level)
        return last(when(is_pushed, col("prefix")), ignorenulls=True).over(window)

    levels = array(*map(last_prefix_at, range(1, max_depth + 1)))
    with_stack = with_depth.withColumn(
        "stack", F.slice(levels, 1, col("depth").cast("int"))
    )
    return with_stack.filter((col("step") == _READ) & (col("depth") > 0)).select(
        "row.*", "stack"
    )


def _to_sweep_events(
    df: DataFrame, sort_key: Column, step: int, payload: Column
) -> DataFrame:
    return df.select(sort_key.alias("at"), lit(step).alias("step"), payload)


def _carry_over_open_intervals(endpoints: DataFrame) -> DataFrame:
    """Emit a push event for each later partition an interval spans, where it sorts first."""
    intervals = endpoints.groupBy("prefix").agg(
        F.min("at").alias("at"),
        F.min("stretch").alias("first"),
        F.max("stretch").alias("last"),
    )
    return intervals.filter("first < last").selectExpr(
        "at",
        f"{_PUSH} AS step",
        "prefix",
        "explode(sequence(first + 1, last)) AS stretch",
    )
