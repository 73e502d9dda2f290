"""Count the entities within a radius of each entity, where each may have several positions.

Nearly all entities have a single position. A pair of those appears at most once in the join, so
it is counted in the task that finds it and never shuffled. In dense areas, where even enumerating
the pairs would take quadratic time, a spatial tree counts whole nodes at once instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from placeweave.functions.geo import POINT_COLUMNS, has_position
from placeweave.operators.cubes import cube_id, with_cartesian_coords
from placeweave.operators.neighbours import count_nearby
from placeweave.operators.radius_join import (
    get_block_columns,
    get_grid_params,
    radius_join,
)
from placeweave.operators.skew import anti_join, lookup_join, semi_join
from placeweave.sources.scratch import checkpoint, checkpoint_and_count

# A cube of the join grid with more rows than this is treated as dense. Affects performance only.
CROWD_SIZE = 1_000


def distinct_positions(
    rows: DataFrame, key: str, kinds: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate positions per non-null ``key``, flagging keys with several as ``is_scattered``.

    If ``kinds`` columns are given, each position keeps them and ``row_no`` from its first row.
    """
    valid_rows = rows.filter(isnotnull(key) & has_position())
    if kinds:
        first_row = F.min(struct("row_no", *kinds)).alias("first")
        positions = (
            valid_rows.groupBy(key, *POINT_COLUMNS)
            .agg(first_row)
            .select(key, *POINT_COLUMNS, "first.*")
        )
    else:
        positions = valid_rows.select(key, *POINT_COLUMNS).distinct()
    flagged = lookup_join(
        positions, checkpoint(find_scattered_keys(valid_rows, [key])), [key]
    )
    return checkpoint(flagged.withColumn("is_scattered", isnotnull("is_scattered")))


def find_scattered_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys with more than one distinct position, flagged as ``is_scattered``."""
    position_hash = xxhash64(isnull("lat"), *POINT_COLUMNS)
    is_scattered = (F.min(position_hash) != F.max(position_hash)).alias("is_scattered")
    return rows.groupBy(*key).agg(is_scattered).filter("is_scattered")


def count_matches(
    queries: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[float],
    kinds: Sequence[str] = (),
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return rows of query key, target ``kinds``, ``radius_m`` and a positive partial ``count``.

    Both inputs come from :func:`distinct_positions`. A query key's counts sum to the number of
    distinct targets within the radius. Each target takes its kinds from its first row within the
    largest radius.

    Set ``in_place`` when the output is much larger than the inputs. Multi-position entities are
    then joined separately, so all other counts need no shuffle. Each query key has at most a few
    rows per kind, so the result can be grouped by that key without skew.
    """
    key = queries.columns[0]
    queries = queries.select(key, *POINT_COLUMNS, "is_scattered")
    count_all = count_scattered = _count_pairs
    if in_place:
        queries = checkpoint(queries)
        count_all = _count_in_place
        count_scattered = _count_scattered_matches
    bucketed = with_cartesian_coords(targets).withColumn(
        "cube", cube_id(get_grid_params(max(radii_m))[1])
    )
    bucketed = bucketed.select(*targets.columns, "cube")
    cube_sizes = bucketed.groupBy("cube").count()
    dense_cubes, dense_cube_count = checkpoint_and_count(
        cube_sizes.filter(col("count") > CROWD_SIZE)
    )
    if not dense_cube_count:
        return count_all(queries, targets, radii_m, kinds)
    sparse, dense = (
        checkpoint(join_fn(bucketed, dense_cubes, ["cube"]))
        for join_fn in (anti_join, semi_join)
    )
    single_position_targets = dense.filter("NOT is_scattered")
    tree_counts = count_nearby(
        queries.filter("NOT is_scattered"), single_position_targets, radii_m, kinds
    )
    return (
        count_all(queries, sparse.union(dense.filter("is_scattered")), radii_m, kinds)
        .union(
            count_scattered(
                queries.filter("is_scattered"), single_position_targets, radii_m, kinds
            )
        )
        .union(tree_counts.select(key, *kinds, "radius_m", "count"))
    )


def distinct_matches(
    queries: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[float],
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct keys, kinds and radii for which :func:`count_matches` finds a match.

    Duplicate pairs do not affect the result, so the inputs can be any rows with positions. The
    first column of ``queries`` is the key.
    """
    queries = queries.withColumn("is_scattered", lit(False))
    targets = targets.selectExpr(
        "0 AS key", *POINT_COLUMNS, "0 AS row_no", *kinds, "false AS is_scattered"
    )
    return count_matches(queries, targets, radii_m, kinds).drop("count").distinct()


def _count_in_place(
    queries: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[float],
    kinds: Sequence[str],
) -> DataFrame:
    single_position_targets = targets.filter("NOT is_scattered")
    return (
        _count_single_position_matches(
            queries.filter("NOT is_scattered"), single_position_targets, radii_m, kinds
        )
        .union(
            _count_scattered_matches(
                queries.filter("is_scattered"), single_position_targets, radii_m, kinds
            )
        )
        .union(
            _sum_counts(
                _count_pairs(queries, targets.filter("is_scattered"), radii_m, kinds)
            )
        )
    )


def _count_single_position_matches(
    queries: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[float],
    kinds: Sequence[str],
) -> DataFrame:
    """Count matches within each join block. Pairs are unique, so need no deduplication."""
    key = queries.columns[0]
    max_radius_m = max(radii_m)
    pairs = radius_join(
        queries.select(key, *POINT_COLUMNS),
        targets.select(*POINT_COLUMNS, *kinds),
        max_radius_m,
        keep_blocks=True,
    )
    count_exprs = (
        "count(*)" if r == max_radius_m else f"count_if(distance_m <= {r}d)"
        for r in radii_m
    )
    count_structs = ", ".join(
        f"struct({float(radius_m)}d AS radius_m, {n} AS count)"
        for radius_m, n in zip(radii_m, count_exprs)
    )
    aggregated = pairs.groupBy(*get_block_columns(pairs), key, *kinds).agg(
        expr(f"array({count_structs}) AS counts")
    )
    return aggregated.select(key, *kinds, inline("counts")).filter("count > 0")


def _count_scattered_matches(
    queries: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[float],
    kinds: Sequence[str],
) -> DataFrame:
    """Count matches for multi-position queries, replicating them to nearby cubes as they are few."""
    return _sum_counts(_count_pairs(queries, targets, radii_m, kinds, copy_owners=True))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def _count_pairs(
    queries: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[float],
    kinds: Sequence[str],
    *,
    copy_owners: bool = False,
) -> DataFrame:
    key = queries.columns[0]
    max_radius_m = max(radii_m)
    attribute_cols = ["row_no", *kinds] if kinds else []
    targets = targets.selectExpr(
        f"{targets.columns[0]} AS other",
        "is_scattered AS has_several",
        *POINT_COLUMNS,
        *attribute_cols,
    )
    join_sides = (targets, queries) if copy_owners else (queries, targets)
    pairs = radius_join(*join_sides, max_radius_m)
    # Deduplicate pairs that may repeat by giving each its own group. Group the rest by key and kind.
    may_repeat = col("is_scattered") | col("has_several")
    grouped = pairs.groupBy(
        key,
        when(may_repeat, col("other")).alias("other"),
        *(when(~may_repeat, col(kind)) for kind in kinds),
    )
    aggregated = grouped.agg(
        count("*").alias("pairs"),
        F.min(struct(*attribute_cols)).alias("first"),
        *(
            count_if(col("distance_m") <= r).alias(f"in_{n}")
            for n, r in enumerate(radii_m)
        ),
    )
    count_cols = (
        "pairs" if r == max_radius_m else f"in_{n}" for n, r in enumerate(radii_m)
    )
    count_structs = ", ".join(
        f"struct({float(radius_m)}d AS radius_m, nvl2(other, least({n}, 1), {n}) AS count)"
        for radius_m, n in zip(radii_m, count_cols)
    )
    first_kinds = (f"first.{kind}" for kind in kinds)
    return aggregated.selectExpr(
        key, *first_kinds, f"inline(array({count_structs}))"
    ).filter("count > 0")
