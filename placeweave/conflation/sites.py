"""Group places guaranteed to have identical matches into sites, so each site is matched once.

Geocoders put thousands of places at a town's centroid or at (0, 0), often along with as many POIs.
Count-only reports do not need to materialise all those pairs; they match each site and weight the
result by its number of places.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    to_json,
    when,
)

from placeweave.conflation.matches import (
    drop_null_keys,
    find_radius_matches,
    with_poi_columns,
)
from placeweave.conflation.standardize import standardize_places, standardize_pois
from placeweave.functions.geo import POINT_COLUMNS
from placeweave.operators.match_counts import (
    distinct_positions,
    count_matches,
    find_scattered_keys,
)
from placeweave.operators.skew import lookup_join
from placeweave.sources.scratch import checkpoint


@dataclass(frozen=True)
class Sites:
    """Place rows with their assigned ``site``."""

    places: DataFrame

    def ids(self) -> DataFrame:
        """Return each distinct non-null ``gers_id`` with its ``site``."""
        return (
            drop_null_keys(self.places, "gers_id").select("gers_id", "site").distinct()
        )

    def row_weights(self) -> DataFrame:
        """Count place rows per ``site`` as ``weight``."""
        return self.places.groupBy("site").agg(count("*").alias("weight"))

    def id_weights(self) -> DataFrame:
        """Count distinct places per ``site`` as ``weight``."""
        return self.ids().groupBy("site").agg(count("*").alias("weight"))

    def spots(self) -> DataFrame:
        """Return distinct site positions in the schema that :func:`count_matches` expects."""
        return (
            drop_null_keys(self.places, "site")
            .select("site", *POINT_COLUMNS, "is_scattered")
            .distinct()
        )

    def matches(self, pois: DataFrame, radius_m: float, *poi_columns: str) -> DataFrame:
        """Return radius matches between sites and raw POIs, including the given POI columns."""
        pois = standardize_pois(pois)
        matches = find_radius_matches(self.places, pois, radius_m, key="site")
        return with_poi_columns(matches, pois, *poi_columns)

    def counts(
        self,
        pois: DataFrame,
        radius_m: float,
        *poi_columns: str,
        in_place: bool = False,
    ) -> DataFrame:
        """Return partial match counts; sum ``count`` by site and POI columns to get the totals.

        See :func:`count_matches` for ``in_place``.
        """
        poi_positions = distinct_positions(
            standardize_pois(pois), "osm_id", poi_columns
        )
        return count_matches(
            self.spots(), poi_positions, [radius_m], poi_columns, in_place=in_place
        )


def find_sites(places: DataFrame, key: Sequence[str] = ("gers_id",)) -> Sites:
    """Group raw places into sites. Rows with the same ``key`` are treated as one place."""
    places = standardize_places(places).select(
        "gers_id", *POINT_COLUMNS, "city", "category"
    )
    return Sites(with_sites(places, key))


def with_sites(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``site``: the position, or the ``key`` if it has several positions (``is_scattered``)."""
    scattered_keys = checkpoint(find_scattered_keys(drop_null_keys(df, *key), key))
    # The hash treats -0.0 and 0.0 as equal, so the string key must too.
    position_key = concat_ws(
        ",", *(expr(f"IF({axis} = 0, 0, {axis})") for axis in POINT_COLUMNS)
    )
    site = when(col("is_scattered"), to_json(array(*key))).when(
        isnotnull(key[0]), position_key
    )
    joined = lookup_join(df, scattered_keys, key)
    return checkpoint(
        joined.withColumns({"site": site, "is_scattered": isnotnull("is_scattered")})
    )
