"""Point-in-box spatial join for bounding boxes of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, floor, greatest, lit, log, sequence

from placeweave.operators.skew import balanced_join
from placeweave.session import fits_broadcast, ensure_min_parallelism
from placeweave.sources.scratch import checkpoint

# Cell sizes in degrees are powers of this factor. A box is at most this many cell widths across.
GRID_GROWTH_FACTOR = 8
FINEST_LEVEL = -3
# Coordinates beyond this many degrees are clamped to the outermost cells.
GRID_LIMIT = 1024.0


def box_join(
    points: DataFrame, boxes: DataFrame, *, on: Sequence[str] = ()
) -> DataFrame:
    """Join points to the boxes that contain them (bounds inclusive), with extra join keys ``on``.

    Points have ``lat`` and ``lon``; boxes have ``south``, ``west``, ``north`` and ``east`` and do
    not wrap around the antimeridian. Each box is indexed at a grid level that suits its size, and
    each point is looked up at the few levels in use, so no box is replicated more than 81 times.
    If the indexed boxes fit under Spark's broadcast threshold, the join does not shuffle the points.
    """
    has_valid_bounds = (
        "south <= north AND west <= east AND NOT isnan(north) AND NOT isnan(east)"
    )
    span = greatest(_clamp("north") - _clamp("south"), _clamp("east") - _clamp("west"))
    level = greatest(
        floor(log(float(GRID_GROWTH_FACTOR), span)), lit(FINEST_LEVEL)
    ).cast("int")
    boxes = boxes.filter(has_valid_bounds).withColumn("_level", level)
    boxes = boxes.withColumn(
        "_row", explode(sequence(_cell_index("south"), _cell_index("north")))
    )
    boxes = checkpoint(
        boxes.withColumn(
            "_column", explode(sequence(_cell_index("west"), _cell_index("east")))
        )
    )
    levels = [row[0] for row in boxes.select("_level").distinct().collect()]

    join_fn = balanced_join
    if fits_broadcast(boxes):
        points = ensure_min_parallelism(points)
        join_fn = DataFrame.join
    points = (
        points.dropna(subset=["lat", "lon"])
        .withColumn("_level", explode(lit(levels).cast("array<int>")))
        .withColumns({"_row": _cell_index("lat"), "_column": _cell_index("lon")})
    )
    cell_keys = ["_level", "_row", "_column"]
    candidates = join_fn(points, boxes, [*cell_keys, *on])
    return candidates.filter(
        "lat BETWEEN south AND north AND lon BETWEEN west AND east"
    ).drop(*cell_keys)


def _clamp(coord_col: str) -> Column:
    return expr(f"least(greatest({coord_col}, -{GRID_LIMIT}d), {GRID_LIMIT}d)")


def _cell_index(coord_col: str) -> Column:
    return floor(_clamp(coord_col) / F.pow(float(GRID_GROWTH_FACTOR), "_level"))
