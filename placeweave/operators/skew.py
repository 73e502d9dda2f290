"""Equi-joins that handle data skew by salting hot keys.

Each join first estimates the row count per key, reading only the key columns, and then splits hot
keys into blocks handled by separate tasks. The estimate affects only load balancing; every row is
joined. It runs eagerly when the join is declared, so checkpoint inputs that are costly to compute.

A join broadcasts only the list of hot keys, which has at most ``MAX_HOT_KEYS`` fixed-width rows. A
key cut off by that limit accounts for less than ``1 / MAX_HOT_KEYS`` of the work and is not salted.
Salting is deterministic and independent of row order, so a retried task produces the same output.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from placeweave.session import fits_broadcast, is_small, choose_partition_count

MAX_HOT_KEYS = 100_000
# Splitting a key into more than a few blocks per task would only replicate more rows.
BLOCKS_PER_TASK = 8
# Rows sampled per block to estimate load, kept low so that counting shuffles very little data.
COUNTED_PER_BLOCK = 50
MAX_NARROWING_KEYS = 1_000_000
SLICES = ["_left", "_right"]

# Cache of the hot lookup keys in one materialized DataFrame, keyed by block size and key columns.
HotKeys = dict[tuple, DataFrame | None]


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    collapse: Callable[[DataFrame], DataFrame] | None = None,
    block_rows: int = 1_000,
    derived: Mapping[str, Column] | None = None,
    keep_blocks: bool = False,
) -> DataFrame:
    """Perform a many-to-many inner join on ``keys``, salting hot keys.

    A key's cost is the product of its row counts on both sides, which Spark's own skew handling
    misses because it measures bytes. Here both sides of a hot key are hashed by row content into
    slices of about ``block_rows`` rows, and every pair of slices forms a block.

    Duplicate rows hash to the same slice. If the inputs may contain many duplicates, pass a
    ``collapse`` function that merges them; it is applied only to rows with hot keys.

    ``derived`` columns are recomputed after the shuffle instead of being shuffled. With
    ``keep_blocks``, the result stays partitioned by the keys and, if any key is hot, by the
    ``SLICES`` columns.
    """
    max_blocks = choose_partition_count(left, right) * BLOCKS_PER_TASK
    left, right, block_cols = _partition_into_blocks(
        left, right, keys, block_rows, max_blocks, collapse
    )
    if derived:
        left, right = (
            side.withColumns(
                {name: derived[name] for name in side.columns if name in derived}
            )
            for side in (left, right)
        )
    joined = left.join(right.hint("merge"), block_cols)
    return joined if keep_blocks else joined.drop(*SLICES)


def balanced_cogroup(
    left: DataFrame, right: DataFrame, key: str, block_rows: int
) -> PandasCogroupedOps:
    """Cogroup on ``key`` in blocks of up to about ``block_rows`` rows per side, to fit in memory.

    Every pair of left and right rows with the same key appears in exactly one block.
    """
    left, right, block_cols = _partition_into_blocks(
        left, right, [key], block_rows, sys.maxsize, None
    )
    # Re-alias the columns to avoid ambiguous references when both sides share a source DataFrame.
    return left.groupBy(*block_cols).cogroup(
        right.toDF(*right.columns).groupBy(*block_cols)
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    block_rows: int = 50_000,
    drawn_from: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a ``lookup_df`` with few rows per key.

    Spark's own skew handling does not apply when the lookup table comes directly from an
    aggregation on the same key, which is the usual case here. Rows with a hot key are salted by
    their input partition ID, which also distributes exact duplicates and null keys.

    If ``rows`` is an expensive subset of a materialized DataFrame, pass that as ``drawn_from``.
    Hot keys are then detected there, so the subset is computed only once. Lookups on the same
    materialized DataFrame can share an initially empty ``hot_keys`` cache to run detection once.
    """
    output_cols = [
        *rows.columns,
        *(name for name in lookup_df.columns if name not in keys),
    ]
    join_keys = list(keys)
    rows, lookup_df = _align_key_types(rows, lookup_df, keys)
    source_df = (
        rows if drawn_from is None else _align_key_types(drawn_from, lookup_df, keys)[0]
    )
    hot_keys_df = None
    if not _needs_no_splitting(rows, lookup_df):
        cache = {} if hot_keys is None else hot_keys
        cache_key = block_rows, *source_df.select(*keys).dtypes
        if cache_key not in cache:
            cache[cache_key] = _find_hot_lookup_keys(source_df, keys, block_rows)
        hot_keys_df = cache[cache_key]
    if hot_keys_df is not None:
        num_slices = coalesce("_slices", lit(1))
        rows = _with_key_hash(rows, keys).join(hot_keys_df, "_key", "left")
        rows = rows.withColumn("_slice", pmod(spark_partition_id(), num_slices))
        lookup_df = _with_key_hash(lookup_df, keys).join(hot_keys_df, "_key", "left")
        lookup_df = lookup_df.withColumn(
            "_slice", explode(sequence(lit(0), num_slices - 1))
        )
        join_keys.append("_slice")
    joined = rows.join(lookup_df, join_keys, how)
    return joined.select(*(name for name in output_cols if name in joined.columns))


def semi_join(
    rows: DataFrame,
    filter_df: DataFrame,
    keys: Sequence[str],
    *,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the rows whose key occurs in ``filter_df``. Both sides may be heavily skewed."""
    return _filter_by_keys(rows, filter_df.select(*keys), "left_semi", None, hot_keys)


def anti_join(
    rows: DataFrame,
    filter_df: DataFrame,
    keys: Sequence[str],
    *,
    drawn_from: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the rows with no match in ``filter_df``. See :func:`lookup_join` for the options."""
    return _filter_by_keys(
        rows, filter_df.select(*keys), "left_anti", drawn_from, hot_keys
    )


def prefilter_by_keys(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``filter_df``, possibly with false positives.

    Key types must match on both sides. If ``filter_df`` has at most ``MAX_NARROWING_KEYS`` rows,
    its key hashes are broadcast to filter ``rows`` during the scan, so that a later join with it
    does not shuffle a large table for only a few matches.
    """
    if filter_df.count() > MAX_NARROWING_KEYS:
        return rows
    key_hashes = broadcast(_with_key_hash(filter_df, keys).select("_key"))
    return (
        _with_key_hash(rows, keys)
        .join(key_hashes, "_key", "left_semi")
        .select(*rows.columns)
    )


def _filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    how: str,
    drawn_from: DataFrame | None,
    hot_keys: HotKeys | None,
) -> DataFrame:
    lookup_df = keys_df if is_small(keys_df) else keys_df.distinct()
    return lookup_join(
        rows, lookup_df, keys_df.columns, how, drawn_from=drawn_from, hot_keys=hot_keys
    )


def _partition_into_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    most: int,
    collapse: Callable[[DataFrame], DataFrame] | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides repartitioned by block (up to ``most`` per key) and the block columns."""
    left, right = _align_key_types(left, right, keys)
    hot_keys_df = _find_hot_join_keys(left, right, keys, block_rows, most)
    block_cols = list(keys)
    if hot_keys_df is not None:
        left = _salt_hot_keys(left, keys, hot_keys_df, "_left", "_right", collapse)
        right = _salt_hot_keys(right, keys, hot_keys_df, "_right", "_left", collapse)
        block_cols += SLICES
    num_partitions = choose_partition_count(left, right)
    return (
        left.repartition(num_partitions, *block_cols),
        right.repartition(num_partitions, *block_cols),
        block_cols,
    )


def _find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int, most: int
) -> DataFrame | None:
    """Find the hot keys of a many-to-many join, with the number of slices for each side."""
    left_loads = _estimate_key_loads(left, keys, block_rows).selectExpr(
        "_key", "load AS lefts", "0 AS rights"
    )
    right_loads = _estimate_key_loads(right, keys, block_rows).selectExpr(
        "_key", "0", "load"
    )
    loads = (
        left_loads.union(right_loads)
        .groupBy("_key")
        .agg(
            *(
                expr(f"greatest(sum({side}), 1) AS {side}")
                for side in ("lefts", "rights")
            )
        )
    )
    scale_expr = f"least(sqrt({most} / (lefts * rights)), 1)"
    slice_exprs = (
        f"least(ceil({side}s * {scale_expr}), {most}) AS _{side}"
        for side in ("left", "right")
    )
    return _find_hot_keys(loads, "lefts * rights", *slice_exprs)


def _needs_no_splitting(rows: DataFrame, lookup_df: DataFrame) -> bool:
    """Return whether ``rows`` is small or ``lookup_df`` is small enough for Spark to broadcast."""
    return is_small(rows) or fits_broadcast(lookup_df)


def _find_hot_lookup_keys(
    rows: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame | None:
    """Find the hot keys in the ``rows`` of a lookup join, with the number of slices for each."""
    max_slices = choose_partition_count(rows) * BLOCKS_PER_TASK
    loads = (
        _estimate_key_loads(rows, keys, block_rows)
        .groupBy("_key")
        .agg(F.sum("load").alias("load"))
    )
    return _find_hot_keys(loads, "load", f"least(ceil(load), {max_slices}) AS _slices")


def _estimate_key_loads(
    rows: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Sample ``_key`` hashes with a ``load`` weight that sums to each key's estimated block count."""
    samples_per_block = min(COUNTED_PER_BLOCK, block_rows)
    sample_df = rows.select(*keys).sample(samples_per_block / block_rows, seed=0)
    return _with_key_hash(sample_df, keys).select(
        "_key", lit(1 / samples_per_block).alias("load")
    )


def _find_hot_keys(
    loads: DataFrame, block_count_expr: str, *slice_exprs: str
) -> DataFrame | None:
    hot_keys_df = loads.where(f"{block_count_expr} > 1").orderBy(
        expr(block_count_expr).desc()
    )
    top_keys_df = hot_keys_df.limit(MAX_HOT_KEYS).selectExpr("_key", *slice_exprs)
    collected = pa.Table.from_pylist([row.asDict() for row in top_keys_df.collect()])
    return (
        broadcast(loads.sparkSession.createDataFrame(collected))
        if len(collected)
        else None
    )


def _salt_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    salt_col: str,
    other: str,
    collapse: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Hash each hot-key row to one ``salt_col`` slice and replicate it to every ``other`` slice."""
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    rows = _with_key_hash(df, keys).join(hot_keys_df, "_key", "left").drop("_key")
    if collapse is not None:
        rows = rows.where(isnull(salt_col)).unionByName(
            collapse(rows.where(isnotnull(salt_col)))
        )
    num_slices, num_other_slices = (
        coalesce(name, lit(1)) for name in (salt_col, other)
    )
    salted = rows.withColumn(salt_col, pmod(xxhash64(*hash_cols), num_slices))
    return salted.withColumn(other, explode(sequence(lit(0), num_other_slices - 1)))


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the join keys on both sides to common types.

    Hot keys are identified by their hash, which differs between equal numbers of different types.
    """
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return left, right
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    casts = {
        field.name: col(field.name).cast(field.dataType) for field in common_schema
    }
    return left.withColumns(casts), right.withColumns(casts)


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn("_key", xxhash64(*keys))
