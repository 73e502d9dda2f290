"""A spatially bucketed point table that lets small batches read only nearby rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placeweave.operators.cubes import (
    cube_id,
    replicate_to_nearby_cubes,
    with_cartesian_coords,
)
from placeweave.operators.radius_join import get_grid_params, in_vicinity
from placeweave.sources.tables import KeyedTable

AREA_SIDE_M = 10_000.0


class PointTable:
    """A table of ``lat``/``lon`` points bucketed by area. Rows without coordinates are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        radius_m: float,
    ) -> None:
        self._table = KeyedTable(
            spark, path, f"{schema}, area bigint", keys, bucket_by=["area"]
        )
        self._radius_m, (self._reach_m, side_m) = radius_m, get_grid_params(radius_m)
        self._side_m = max(side_m, AREA_SIDE_M)

    def labels(self) -> list[str]:
        """Return the labels of the completed steps, oldest first."""
        return self._table.labels()

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._table.replace(self._with_area(rows), label)

    def upsert(self, rows: DataFrame, *, remove: DataFrame) -> None:
        """Delete the keys in ``remove`` and upsert ``rows`` by key."""
        self._table.upsert(self._with_area(rows), remove=remove)

    def around(self, points: DataFrame) -> DataFrame:
        """Return a superset of the rows within the radius of any of the points."""
        areas = replicate_to_nearby_cubes(
            with_cartesian_coords(points), self._side_m, self._reach_m
        )
        proximity_filter = partial(in_vicinity, points=points, radius_m=self._radius_m)
        return self._table.read(
            only=areas.selectExpr("_cube AS area"), keep=proximity_filter
        ).drop("area")

    def _with_area(self, rows: DataFrame) -> DataFrame:
        return with_cartesian_coords(rows).withColumn("area", cube_id(self._side_m))
