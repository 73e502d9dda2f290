"""Geospatial expressions: validation, distances, tiles and geohashes. Angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    expr,
    floor,
    least,
    lit,
    lpad,
    substring,
    translate,
    when,
)

EARTH_RADIUS_M = 6_371_000.0

POINT_COLUMNS = ["lat", "lon"]
TILE_COLUMNS = ["tile_lat", "tile_lon"]
BBOX_FIELDS = ["xmin", "xmax", "ymin", "ymax"]

_GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_MAX_GEOHASH_LENGTH = 12


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < math.inf


def has_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether both coordinates are finite. They may still be out of range."""
    return is_finite(lat) & is_finite(lon)


def is_in_world_bounds() -> Column:
    """Return whether ``lat`` is in -90..90 and ``lon`` in -180..180."""
    return expr("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")


def haversine_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the great-circle distance in metres. All coordinates must be finite and non-null."""
    lat_term = f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat})) * cos(radians({other_lat})) * {lon_term}"
    )
    return expr(
        f"asin(sqrt(greatest(least({haversine}, 1), 0))) * {2 * EARTH_RADIUS_M}d"
    )


def distance_or_null(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return :func:`haversine_m`, or null if any coordinate is null or non-finite."""
    has_positions = has_position(lat, lon) & has_position(other_lat, other_lon)
    return when(has_positions, haversine_m(lat, lon, other_lat, other_lon))


def to_millimetres(distance_m: Column | str) -> Column:
    """Round a distance to whole millimetres so floating-point noise cannot affect sort order."""
    return floor(F.abs(distance_m) * 1000 + 0.5)


def midpoint(bbox: str = "bbox") -> dict[str, Column]:
    """Return the ``lat`` and ``lon`` of a box's centre, each null if one of its bounds is null."""
    return {
        name: expr(f"(double({bbox}.{axis}min) + double({bbox}.{axis}max)) / 2")
        for name, axis in (("lat", "y"), ("lon", "x"))
    }


def tile_of_point() -> dict[str, Column]:
    """Return ``tile_lat`` and ``tile_lon`` of the one-degree tile containing ``lat``, ``lon``."""
    return {"tile_lat": floor("lat").cast("int"), "tile_lon": floor("lon").cast("int")}


def geohash(length: int) -> Column:
    """Return the base-32 geohash of ``lat``, ``lon``, or null if the point is out of bounds."""
    if not 1 <= length <= _MAX_GEOHASH_LENGTH:
        raise ValueError(
            f"a geohash has 1 to {_MAX_GEOHASH_LENGTH} characters, not {length}"
        )
    bits = 5 * _MAX_GEOHASH_LENGTH // 2
    # Parsing binary digits as base 4 spaces out the bits so the two axes can be interleaved.
    lon_bits, lat_bits = (
        conv(F.bin(_bin_index(col(axis), span, bits)), 4, 10).cast("bigint")
        for axis, span in (("lon", 360.0), ("lat", 180.0))
    )
    digits = lpad(
        conv((lon_bits * 2 + lat_bits).cast("string"), 10, 32), _MAX_GEOHASH_LENGTH, "0"
    )
    encoded = translate(
        substring(digits, 1, length), _BASE_32_DIGITS, _GEOHASH_ALPHABET
    )
    return when(is_in_world_bounds(), encoded)


def _bin_index(angle: Column, span: float, bits: int) -> Column:
    """Return the angle's index among ``2 ** bits`` equal-width bins of a zero-centred range."""
    width = span / 2**bits
    approx_index = floor(angle / width)
    # Division can round up to a bin boundary; correct for this using the product, which is exact.
    exact_index = approx_index - (approx_index * width > angle).cast("long")
    return least(exact_index, lit(2 ** (bits - 1) - 1)) + 2 ** (bits - 1)
