"""Minimum distance between two entities that may each have any number of positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from placeweave.functions.geo import POINT_COLUMNS, has_position, haversine_m
from placeweave.operators.nearest import nearest
from placeweave.operators.skew import anti_join, balanced_join, lookup_join
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

# Brute-force comparison is cheapest for keys with at most this many rows.
MAX_BRUTE_FORCE_ROWS = 16


def with_min_distance(
    pairs: DataFrame, left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Add the minimum ``distance_m`` between the rows of each distinct key pair, or null if none.

    If a key has many rows, the pair's smaller side runs a nearest-neighbour search against them.
    The cost for a key with many pairs and many rows is thus the sum of the two, not the product.
    """
    left_side = _JoinSide(left, left_key)
    right_side = _JoinSide(right, right_key)
    sized_pairs = right_side.with_size(
        left_side.with_size(pairs, "_left_rows"), "_right_rows"
    )
    left_count = col("_left_rows")
    right_count = col("_right_rows")
    target_key = when(left_count > right_count, left_key).when(
        right_count > 0, right_key
    )

    small_pairs = lookup_join(
        sized_pairs.filter(target_key.isNull()),
        left_side.of_small_keys,
        [left_key],
        "inner",
    )
    right_points = right_side.of_small_keys.toDF(right_key, "near_lat", "near_lon")
    distance = haversine_m(*POINT_COLUMNS, "near_lat", "near_lon")
    distance_dfs = [
        pairs.withColumn("distance_m", lit(None)),
        lookup_join(small_pairs, right_points, [right_key], "inner").withColumn(
            "distance_m", distance
        ),
    ]
    for target_side, query_side in ((left_side, right_side), (right_side, left_side)):
        if target_side.has_large_keys:
            large_pairs = sized_pairs.filter(target_key == target_side.key).select(
                *pairs.columns
            )
            points = balanced_join(
                large_pairs, query_side.rows.distinct(), [query_side.key]
            )
            targets = target_side.rows.withColumn("_any", lit(0))
            distance_dfs.append(nearest(points, targets, "_any", 1, on=target_side.key))
    projected = (df.select(*pairs.columns, "distance_m") for df in distance_dfs)
    distances = reduce(DataFrame.union, projected)
    return distances.groupBy(*pairs.columns).agg(
        F.min("distance_m").alias("distance_m")
    )


class _JoinSide:
    """Positions by key for one side of the join, where a few skewed keys may have many rows."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.key = key
        self.rows = rows.filter(has_position() & isnotnull(key)).select(
            key, *POINT_COLUMNS
        )
        large_keys = (
            self.rows.groupBy(key).count().filter(col("count") > MAX_BRUTE_FORCE_ROWS)
        )
        self._large, count = checkpoint_and_count(large_keys)
        self.has_large_keys = count > 0
        self.of_small_keys = (
            anti_join(self.rows, self._large, [key]) if count else self.rows
        )

    def with_size(self, pairs: DataFrame, output_col: str) -> DataFrame:
        """Add the row count of each pair's key if the key is large, otherwise 0."""
        if not self.has_large_keys:
            return pairs.withColumn(output_col, lit(0))
        sized_pairs = lookup_join(
            pairs, self._large.toDF(self.key, output_col), [self.key]
        )
        return checkpoint(sized_pairs.fillna({output_col: 0}))
