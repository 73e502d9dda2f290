"""Ranking within groups, where one group may be too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from placeweave.operators.skew import lookup_join
from placeweave.session import is_small
from placeweave.sources.scratch import checkpoint

# Up to this rank, Spark limits each group on the map side before shuffling for a ranking window.
MAP_SIDE_LIMIT = 1_000


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based ``rank_no`` by ``order``, and ``group_size``, for each group of ``keys``.

    A window would sort an entire group in one task. Instead, rows are sorted globally and numbered
    within each partition, and only the per-partition counts are combined to compute offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*keys, *order).withColumns(
            {
                "_stretch": spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    ).withColumn("_group", _group_key(keys))
    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("rows").over(group_window.orderBy("_stretch")) - col("rows")
    partition_offsets = (
        sorted_df.groupBy("_group", "_stretch")
        .agg(F.count("*").alias("rows"), F.min("_position").alias("start"))
        .select(
            "_group",
            "_stretch",
            (preceding_rows - col("start") + 1).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    rank_no = (col("_position") + col("_shift")).alias("rank_no")
    return sorted_df.join(partition_offsets, ["_group", "_stretch"]).select(
        *df.columns, rank_no, "group_size"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order``, with a one-based ``rank_no``."""
    if count < 0:
        raise ValueError(f"a limit cannot be negative: {count}")
    if count > MAP_SIDE_LIMIT:
        ranked = with_row_number(df, keys, order).drop("group_size")
    else:
        window = Window.partitionBy(*keys).orderBy(*order)
        candidates = df if keys else df.orderBy(*order).limit(count)
        ranked = candidates.withColumn("rank_no", row_number().over(window))
    rank_no = col("rank_no")
    return ranked.filter(rank_no <= count).withColumn("rank_no", rank_no.cast("int"))


def smallest_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by ascending ``order``, without a full sort.

    The maximum of any ``count`` rows in a group is an upper bound on its smallest ``count`` rows.
    The smallest rows of a few hash buckets, which Spark finds on the map side, give a tight bound.
    """
    if count > MAP_SIDE_LIMIT and not is_small(df):
        keyed_df = df.withColumns(
            {"_owner": _group_key(keys), "_order": struct(*order)}
        )
        bucket = pmod(xxhash64("_order"), lit(math.ceil(count / MAP_SIDE_LIMIT)))
        bucketed_df = keyed_df.select("_owner", "_order", bucket.alias("_share"))
        upper_bounds = checkpoint(
            top_n_per_group(
                bucketed_df, ["_owner", "_share"], ["_order"], MAP_SIDE_LIMIT
            )
            .groupBy("_owner")
            .agg(when(F.count("*") >= count, F.max("_order")).alias("_bound"))
        )
        bounded_df = lookup_join(keyed_df, upper_bounds, ["_owner"])
        df = bounded_df.filter("_bound IS NULL OR _order <= _bound").select(*df.columns)
    return top_n_per_group(df, keys, order, count).drop("rank_no")


def most_frequent(value: str, count: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    candidate = struct((-col(count)).alias("rarity"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), candidate)).getField("value")


def _group_key(keys: Sequence[str]) -> Column:
    """Combine ``keys``, which may be empty, into a single null-safe join key."""
    return struct(lit(0).alias("_all"), *keys)
