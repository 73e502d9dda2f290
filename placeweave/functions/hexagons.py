"""H3 hexagonal grid indexing, vectorised over Arrow batches.

Each point is projected onto the nearest face of an icosahedron. Treating the face as the complex
plane, cell centres are the Eisenstein integers, and each finer resolution scales them by a factor
of norm 7. A cell id encodes its base cell and one direction digit per resolution. All lookup
tables are derived from the icosahedron's orientation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    lower,
    sort_array,
    transform,
)

from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_RESOLUTION = 15

# The grid's orientation, in radians: the centre of face 0, and the azimuth of its first vertex.
_LAT = 0.803582649718989942
_LON = 1.248397419617396099
_AZIMUTH = 5.619958268523939882
# The distance between base cells on a face's plane, in Earth radii.
_RES0_UNIT_LENGTH = (3 - np.sqrt(5)) / 2
# Unit offsets to the six neighbours, anticlockwise, and their H3 direction digits.
_NEIGHBOUR_OFFSETS = np.exp(1j * np.pi / 3 * np.arange(6))
_DIRECTION_DIGITS = np.array([4, 6, 2, 3, 1, 5])
# A base cell on an edge or vertex takes its orientation from its home face. These are the
# edges that each band of five faces owns, and the faces that own their first vertex.
_OWNED_EDGES = [(1, 3), (5,), (1,), (3, 5)]
_CORNER_OWNERS = [0, *range(5, 15), 19]


def hex_cell(resolution: int) -> Column:
    """Return the hexadecimal H3 cell id of ``lat``, ``lon``. Both must be finite and non-null."""
    _validate_resolution(resolution, coarsest=0)
    cell_id_udf = arrow_udf(
        lambda lat, lon: pa.array(
            _compute_cell_ids(_to_unit_vector(lat, lon), resolution)
        ),
        "bigint",
    )
    return lower(F.hex(cell_id_udf("lat", "lon")))


def hex_neighbours(resolution: int) -> Column:
    """Return the sorted neighbours of the cell at ``lat``, ``lon``: six, or five for a pentagon."""
    _validate_resolution(resolution, coarsest=1)

    @arrow_udf("array<bigint>")
    def find_neighbours(lat: pa.Array, lon: pa.Array) -> pa.Array:
        # The cell centre may lie on a different face than the point, so look up its face again.
        centre = _project_to_sphere(
            *_locate_face_and_centre(_to_unit_vector(lat, lon), resolution), resolution
        )
        face, coords = _locate_face_and_centre(centre, resolution)
        sample_points = (
            _project_to_sphere(face, coords + 0.75 * offset, resolution)
            for offset in _NEIGHBOUR_OFFSETS
        )
        cells = np.column_stack(
            [_compute_cell_ids(points, resolution) for points in sample_points]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(cells) + 1, 6, dtype=np.int32), cells
        )

    neighbour_ids = sort_array(array_distinct(find_neighbours("lat", "lon")))
    return transform(neighbour_ids, lambda cell: lower(F.hex(cell)))


def _validate_resolution(resolution: int, coarsest: int) -> None:
    if not coarsest <= resolution <= MAX_RESOLUTION:
        raise ValueError(
            f"the resolution must be {coarsest} to {MAX_RESOLUTION}, not {resolution}"
        )


def _to_unit_vector(lat: pa.Array | float, lon: pa.Array | float) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def _resolution_scale(resolution: int) -> complex:
    return 7 ** (resolution // 2) * (3 + _NEIGHBOUR_OFFSETS[4]) ** (resolution % 2)


def _direction_index(offset: np.ndarray) -> np.ndarray:
    return np.rint(np.angle(offset) * 3 / np.pi).astype(int)


def _snap_to_cell_centre(coords: np.ndarray) -> np.ndarray:
    """Return the nearest cell centre. The centres form two rectangular lattices."""
    height = np.sqrt(3)
    even_centre, odd_centre = (
        np.rint((coords - shift).real)
        + 1j * height * np.rint((coords - shift).imag / height)
        + shift
        for shift in (0, _NEIGHBOUR_OFFSETS[1])
    )
    return np.where(
        abs(coords - even_centre) <= abs(coords - odd_centre), even_centre, odd_centre
    )


def _project_to_plane(face: np.ndarray, points: np.ndarray) -> np.ndarray:
    depth, x, y = np.einsum("nij,nj->in", _FACES[face], points)
    return (x + 1j * y) / depth / _RES0_UNIT_LENGTH


def _project_to_sphere(
    face: np.ndarray, coords: np.ndarray, resolution: int = 0
) -> np.ndarray:
    planar = coords * _RES0_UNIT_LENGTH / _resolution_scale(resolution)
    points = np.einsum(
        "nij,in->nj", _FACES[face], [np.ones(len(planar)), planar.real, planar.imag]
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _locate_face_and_centre(
    points: np.ndarray, resolution: int
) -> tuple[np.ndarray, np.ndarray]:
    face = (points @ _FACES[:, 0].T).argmax(axis=1)
    return face, _snap_to_cell_centre(
        _project_to_plane(face, points) * _resolution_scale(resolution)
    )


def _compute_cell_ids(points: np.ndarray, resolution: int) -> np.ndarray:
    face, coords = _locate_face_and_centre(points, resolution)
    offsets = {}
    leading_direction = np.zeros(len(points), dtype=int)
    for level in range(resolution, 0, -1):
        scale = _resolution_scale(level) / _resolution_scale(level - 1)
        parent = _snap_to_cell_centre(coords / scale)
        offsets[level], coords = coords - parent * scale, parent
        leading_direction = np.where(
            abs(offsets[level]) > 0.5,
            _direction_index(offsets[level]),
            leading_direction,
        )

    base_cell = (_project_to_sphere(face, coords) @ _BASE_CENTRES.T).argmax(axis=1)
    home_face = _BASE_FACES[base_cell]
    from_home = _project_to_plane(home_face, _FACES[face, 0])
    to_home = _project_to_plane(face, _FACES[home_face, 0])
    edge_rotation = np.where(
        face == home_face, 0, _direction_index(from_home) - _direction_index(-to_home)
    )
    # Five faces meet at a vertex, so a pentagon omits one of the six directions.
    sector = (
        (_direction_index(-coords) - leading_direction + 3) % 6
        - 3
        + _count_faces_clockwise(base_cell, face)
    )
    rotation = np.where(
        np.isclose(abs(coords), 2), 3 - sector % 5 - leading_direction, edge_rotation
    )

    cell_ids = (
        1 << 59 | resolution << 52 | 8 ** (MAX_RESOLUTION - resolution) - 1
    ) | base_cell << 45
    for level, offset in offsets.items():
        digit = np.where(
            abs(offset) > 0.5,
            _DIRECTION_DIGITS[(_direction_index(offset) + rotation) % 6],
            0,
        )
        cell_ids |= digit << 3 * (MAX_RESOLUTION - level)
    return cell_ids


def _count_faces_clockwise(base_cell: np.ndarray, face: np.ndarray) -> np.ndarray:
    """Return the signed number of clockwise steps around a vertex from home face to ``face``."""
    axis = _BASE_CENTRES[base_cell]
    home_vec, face_vec = (
        np.cross(axis, _FACES[index, 0]) for index in (_BASE_FACES[base_cell], face)
    )
    angle = np.arctan2(
        (np.cross(face_vec, home_vec) * axis).sum(axis=1),
        (home_vec * face_vec).sum(axis=1),
    )
    return np.rint(angle * 2.5 / np.pi).astype(int)


def _build_faces() -> np.ndarray:
    """Build each face's centre and two axes: five faces at the north vertex, then three bands."""

    def rotate_frame(frame: np.ndarray, pivot: complex, angle: float) -> np.ndarray:
        axis = (
            np.array(
                [1, _RES0_UNIT_LENGTH * pivot.real, _RES0_UNIT_LENGTH * pivot.imag]
            )
            @ frame
        )
        axis /= np.linalg.norm(axis)
        projection = np.outer(frame @ axis, axis)
        return (
            projection
            + (frame - projection) * np.cos(angle)
            + np.cross(axis, frame) * np.sin(angle)
        )

    centre, north = (
        _to_unit_vector(*np.degrees([lat, _LON])) for lat in (_LAT, _LAT + np.pi / 2)
    )
    x_axis = north * np.cos(_AZIMUTH) + np.cross(north, centre) * np.sin(_AZIMUTH)
    frame = np.array([centre, x_axis, np.cross(centre, x_axis)])
    faces = [rotate_frame(frame, 2, i * 2 * np.pi / 5) for i in range(5)]
    for edge in (3, 1, 3):
        faces += [
            rotate_frame(frame, _NEIGHBOUR_OFFSETS[edge], np.pi) for frame in faces[-5:]
        ]
    return np.array(faces)


def _build_base_cells() -> tuple[np.ndarray, np.ndarray]:
    """Return the home faces and centres of the 122 base cells, ordered north to south."""
    base_cells = [(face, 0) for face in range(20)] + [
        (face, 2) for face in _CORNER_OWNERS
    ]
    for face in range(20):
        base_cells += [
            (face, _NEIGHBOUR_OFFSETS[direction])
            for direction in (0, 2, 4, *_OWNED_EDGES[face // 5])
        ]
    faces, coords = map(np.array, zip(*base_cells))
    centres = _project_to_sphere(faces, coords)
    order = np.argsort(-centres[:, 2])
    return faces[order], centres[order]


_FACES = _build_faces()
_BASE_FACES, _BASE_CENTRES = _build_base_cells()
