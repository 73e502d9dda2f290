"""Spatial grids: geohashes, H3 hexagons, density peaks and adaptive quadtree tiles."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    left,
    lit,
    sequence,
    struct,
)

from placeweave.functions.geo import geohash, is_in_world_bounds
from placeweave.functions.hexagons import hex_cell, hex_neighbours
from placeweave.operators.skew import lookup_join
from placeweave.sources.scratch import checkpoint
from placeweave.spatial.tiles import (
    count_by_source,
    union_located_sources,
    sum_by_source,
)

CELLS_PER_DEGREE = 200
DEPTHS_PER_SHUFFLE = 5


def geohash_counts(
    places: DataFrame, pois: DataFrame, min_length: int = 2, max_length: int = 6
) -> DataFrame:
    """Count places and POIs per geohash cell at each length, rolling up from the finest cells."""
    points = union_located_sources(places, pois).withColumn(
        "finest", geohash(max_length)
    )
    return (
        points.groupBy("finest")
        .agg(*count_by_source())
        .withColumn("cell_length", explode(sequence(lit(min_length), lit(max_length))))
        .groupBy(left("finest", "cell_length").alias("geohash"), "cell_length")
        .agg(*sum_by_source())
    )


def index_by_hexagon(
    places: DataFrame, pois: DataFrame, resolution: int = 8, tile_resolution: int = 3
) -> DataFrame:
    """Return each place and POI with its H3 ``cell``, that cell's ``neighbours``, and ``tile_cell``.

    The cells are null for rows without valid coordinates. They are used to exchange data with
    H3-keyed systems; matching itself does not need them. Neighbours cost eight times as much to
    compute as a cell, so they are computed once per occupied cell.
    """
    places = places.selectExpr(
        "'places' AS source_table", "gers_id AS record_id", "lat", "lon"
    )
    rows = places.union(pois.selectExpr("'pois'", "string(osm_id)", "lat", "lon"))
    cell_cols = {"cell": hex_cell(resolution), "tile_cell": hex_cell(tile_resolution)}
    indexed = checkpoint(rows.filter(is_in_world_bounds()).withColumns(cell_cols))
    occupied_cells = indexed.groupBy("cell").agg(
        F.min(struct("lat", "lon")).alias("inside")
    )
    rings = occupied_cells.select("cell", "inside.*").withColumn(
        "neighbours", hex_neighbours(resolution)
    )
    invalid_rows = rows.filter(~coalesce(is_in_world_bounds(), lit(False)))
    return (
        lookup_join(indexed, rings.select("cell", "neighbours"), ["cell"])
        .unionByName(invalid_rows, allowMissingColumns=True)
        .select(*rows.columns, "cell", "neighbours", "tile_cell")
    )


def density_peaks(pois: DataFrame, min_ring_count: int = 10) -> DataFrame:
    """Return the occupied cells whose 3x3 neighbourhood POI count is a local maximum."""
    cells = (
        pois.filter(is_in_world_bounds() & isnotnull("osm_id"))
        .selectExpr(
            "osm_id",
            f"int(floor(lat * {CELLS_PER_DEGREE})) AS cell_y",
            f"{_wrap_cell_x(f'floor(lon * {CELLS_PER_DEGREE})')} AS cell_x",
        )
        .groupBy("cell_y", "cell_x")
        .agg(count_distinct("osm_id").alias("poi_count"))
    )
    ring_counts = _with_neighbour_aggregate(cells, "sum(poi_count) AS ring_count")
    # Filter early: a cell below the minimum can neither be a peak nor exceed one.
    candidates = ring_counts.filter(col("ring_count") >= min_ring_count)
    with_local_max = _with_neighbour_aggregate(candidates, "max(ring_count) AS highest")
    return with_local_max.filter("ring_count = highest").drop("highest")


def build_quadtree_tiles(
    places: DataFrame, pois: DataFrame, max_points: int = 250, max_depth: int = 20
) -> DataFrame:
    """Build quadtree tiles of at most ``max_points`` rows each, splitting down to ``max_depth``.

    Rows are counted once at the maximum depth and rolled up from there. A tile is a leaf if it is
    within the row limit and its parent is not, so splitting needs no repeated scans of the data.
    """
    grid_size = 2**max_depth
    tiles = (
        union_located_sources(places, pois)
        .selectExpr(
            "is_place",
            f"int(least(floor((lon + 180) / 360 * {grid_size}), {grid_size - 1})) AS tile_x",
            f"int(least(floor((lat + 90) / 180 * {grid_size}), {grid_size - 1})) AS tile_y",
        )
        .groupBy("tile_x", "tile_y")
        .agg(*count_by_source())
    )
    row_count = col("place_rows") + col("poi_rows")
    child_tile_dfs = []
    for depth in range(max_depth, 0, -DEPTHS_PER_SHUFFLE):
        num_levels = min(depth, DEPTHS_PER_SHUFFLE)
        tiles = tiles.selectExpr(
            "*", f"tile_x >> {num_levels} AS top_x", f"tile_y >> {num_levels} AS top_y"
        )
        ancestor_cols = ["top_x", "top_y"]
        sibling_window = Window.partitionBy(
            *ancestor_cols, "depth", expr("tile_x >> 1"), expr("tile_y >> 1")
        )
        child_tile_dfs.append(
            tiles.withColumn(
                "top_load", F.sum(row_count).over(Window.partitionBy(*ancestor_cols))
            )
            .filter(col("top_load") > max_points)
            .withColumn("up", explode(lit(list(range(num_levels)))))
            .withColumns({axis: expr(f"{axis} >> up") for axis in ("tile_x", "tile_y")})
            .groupBy(
                *ancestor_cols, (depth - col("up")).alias("depth"), "tile_x", "tile_y"
            )
            .agg(*sum_by_source())
            .withColumn("parent_load", F.sum(row_count).over(sibling_window))
            .filter(col("parent_load") > max_points)
            .drop(*ancestor_cols, "parent_load")
        )
        tiles = tiles.groupBy(
            col("top_x").alias("tile_x"), col("top_y").alias("tile_y")
        )
        tiles = tiles.agg(*sum_by_source())
    root = tiles.select(lit(0).alias("depth"), "*")
    candidates = reduce(DataFrame.unionByName, child_tile_dfs, root)
    return candidates.filter((row_count <= max_points) | (col("depth") == max_depth))


def _wrap_cell_x(cell_x: str) -> str:
    half_width = 180 * CELLS_PER_DEGREE
    return f"int(pmod({cell_x} + {half_width}, {2 * half_width}) - {half_width})"


def _with_neighbour_aggregate(cells: DataFrame, agg_expr: str) -> DataFrame:
    """Add a column that aggregates over each cell and its eight neighbours."""
    value_cols = cells.columns[2:]
    offsets = ", ".join(
        f"struct({y} AS dy, {x} AS dx)" for y, x in product((-1, 0, 1), repeat=2)
    )
    centre_values = (
        expr(f"max(IF(dy = 0 AND dx = 0, {name}, NULL)) AS {name}")
        for name in value_cols
    )
    return (
        cells.selectExpr("*", f"inline(array({offsets}))")
        .groupBy(
            expr("cell_y + dy AS cell_y"),
            expr(f"{_wrap_cell_x('cell_x + dx')} AS cell_x"),
        )
        .agg(*centre_values, expr(agg_expr))
        .filter(isnotnull(value_cols[0]))
    )
