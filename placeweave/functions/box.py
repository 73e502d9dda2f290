"""Bounding boxes and spatial filters for a job's configured region."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_extract,
    regexp_like,
    struct,
    when,
)

from placeweave.functions.geo import POINT_COLUMNS, midpoint
from placeweave.functions.text import WHITE_SPACE

EDGES = ["south", "west", "north", "east"]

_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_BBOX_PATTERN = ",".join(
    [f"[{WHITE_SPACE}]*({_NUMBER_PATTERN})[{WHITE_SPACE}]*"] * len(EDGES)
)


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive latitude and longitude range that does not cross the antimeridian."""

    south: float
    west: float
    north: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south <= self.north and self.west <= self.east):
            raise ValueError(
                f"inverted box: a minimum exceeds its maximum in {astuple(self)}"
            )

    @classmethod
    def parse(cls, text: str) -> BoundingBox:
        """Parse a ``"south,west,north,east"`` string."""
        match = re.fullmatch(_BBOX_PATTERN, text)
        if match is None:
            raise ValueError(f"a box is written 'south,west,north,east', not {text!r}")
        return cls(*map(float, match.groups()))

    def contains_point(self) -> Column:
        """Return whether the row's ``lat``, ``lon`` lies in the box."""
        return self._contains(*(col(axis).try_cast("double") for axis in POINT_COLUMNS))

    def contains_midpoint(self) -> Column:
        """Return whether the midpoint of the row's ``bbox`` lies in the box.

        A predicate on the computed midpoint cannot be pushed down to Parquet, so this also adds the
        implied predicates on the stored corners. They hold even if min and max are swapped.
        """
        predicate = self._contains(**midpoint())
        for axis, low, high in (
            ("x", self.west, self.east),
            ("y", self.south, self.north),
        ):
            for comparison in (f">= double('{low}')", f"<= double('{high}')"):
                predicate &= expr(
                    f"bbox.{axis}min {comparison} OR bbox.{axis}max {comparison}"
                )
        return predicate

    def _contains(self, lat: Column, lon: Column) -> Column:
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)


# The default job region, the extent of a tiled run, and the global extent.
DEFAULT_BBOX = BoundingBox(37.2, -122.52, 37.82, -122.35)
NORTH_AMERICA = BoundingBox(5.0, -170.0, 84.0, -50.0)
WORLD = BoundingBox(-90.0, -180.0, 90.0, 180.0)


def parse_bbox(text: Column | str) -> Column:
    """Parse ``"south,west,north,east"`` into a struct of four doubles, or null if malformed."""
    pattern = rf"\A{_BBOX_PATTERN}\z"
    edges = [
        regexp_extract(text, pattern, group).try_cast("double").alias(edge)
        for group, edge in enumerate(EDGES, start=1)
    ]
    return when(regexp_like(text, lit(pattern)), struct(*edges))
