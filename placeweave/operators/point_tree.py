"""A vectorized k-d tree for running batches of queries against a task's block of points."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)


class _Level(NamedTuple):
    """Bounding boxes and split axes of the nodes that each hold ``2 ** bits`` consecutive points."""

    bits: int
    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray

    def overshoot(
        self, coords: np.ndarray, node_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's signed per-axis distances below and above its node's bounding box."""
        return self.low.take(node_idx, axis=1) - coords, coords - self.high.take(
            node_idx, axis=1
        )


class PointTree:
    """A k-d tree whose points and queries are matrices with one row per axis.

    ``order`` sorts the points so that every node covers a contiguous range. Results identify
    points by their index in that order.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.size = points.shape[1]
        self.order = positions = np.arange(self.size)
        self._levels: list[_Level] = []
        for bits in range((self.size - 1).bit_length(), -1, -1):
            self._points = points.take(self.order, axis=1)
            node_idx = positions >> bits
            low = np.minimum.reduceat(self._points, positions[:: 1 << bits], axis=1)
            high = np.maximum.reduceat(self._points, positions[:: 1 << bits], axis=1)
            axis = (high - low).argmax(axis=0)
            self._levels.append(_Level(bits, low, high, axis))
            self.order = self.order[
                np.lexsort((self._points[axis[node_idx], positions], node_idx))
            ]

    def regions(
        self, queries: np.ndarray, bounds: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the regions within its bound. Regions, one per node, tile all space."""
        query_idx, node_idx = self._roots(queries)
        for parent, level in pairwise(self._levels[:-bits]):
            axis = parent.axis[node_idx]
            right_child = 2 * node_idx + 1
            is_split = (right_child << level.bits) < self.size
            split_offset = (
                queries[axis, query_idx] - level.low[axis, right_child * is_split]
            )
            visit_left = ~is_split | (split_offset < bounds[query_idx])
            visit_right = is_split & (split_offset >= -bounds[query_idx])
            rows, side = np.nonzero(np.column_stack([visit_left, visit_right]))
            query_idx = query_idx[rows]
            node_idx = 2 * node_idx[rows] + side
        return query_idx, node_idx

    def within(self, queries: np.ndarray, radius: float) -> np.ndarray:
        """Return the ranges of points within ``radius`` as three rows: query index, start, stop."""
        query_idx, node_idx = self._roots(queries)
        matches = []
        for level in self._levels:
            below, above = level.overshoot(queries.take(query_idx, axis=1), node_idx)
            is_inside = _euclidean_norm(np.minimum(below, above)) <= radius
            is_partial = ~is_inside & (_distance_to_box(below, above) <= radius)
            matches.append(
                [query_idx[is_inside], *self._stretch(level, node_idx[is_inside])]
            )
            query_idx, node_idx = self._children(
                level, query_idx[is_partial], node_idx[is_partial]
            )
        return np.hstack(matches)

    def nearest(
        self,
        queries: np.ndarray,
        keys: np.ndarray,
        bounds: np.ndarray,
        tolerance: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate over each query's nearest neighbours within its bound, one distinct key per step.

        Each step yields query indices, the paired indices of all points within ``tolerance`` of
        the nearest distance, and that nearest distance for each query.
        """
        key_run_ids = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        seen_keys: list[np.ndarray] = []
        while True:
            best_dist = bounds.copy()
            query_idx, node_idx = self._roots(queries)
            for level in self._levels:
                start, stop = self._stretch(level, node_idx)
                coords = queries.take(query_idx, axis=1)
                pivot_idx = (start + stop) >> 1
                is_unseen = np.ones(len(query_idx), dtype=bool)
                for previous_keys in seen_keys:
                    is_unseen &= previous_keys[query_idx] != keys[pivot_idx]
                pivot_dist = _euclidean_norm(
                    coords - self._points.take(pivot_idx, axis=1)
                )
                np.minimum.at(
                    best_dist, query_idx, np.where(is_unseen, pivot_dist, np.inf)
                )
                is_candidate = is_unseen | (key_run_ids[start] != key_run_ids[stop - 1])
                is_candidate &= (
                    _distance_to_box(*level.overshoot(coords, node_idx))
                    <= best_dist[query_idx] + tolerance
                )
                query_idx, node_idx = self._children(
                    level, query_idx[is_candidate], node_idx[is_candidate]
                )
            yield query_idx, node_idx, best_dist
            is_nearest = pivot_dist[is_candidate] == best_dist[query_idx]
            seen_keys.append(np.full(len(best_dist), -1))
            seen_keys[-1][query_idx[is_nearest]] = keys[node_idx[is_nearest]]

    def _roots(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query_idx = np.arange(queries.shape[1])
        return query_idx, np.zeros_like(query_idx)

    def _stretch(
        self, level: _Level, node_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return node_idx << level.bits, np.minimum(
            (node_idx + 1) << level.bits, self.size
        )

    def _children(
        self, level: _Level, query_idx: np.ndarray, node_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not level.bits:
            return query_idx, node_idx
        right_child = 2 * node_idx + 1
        is_split = (right_child << (level.bits - 1)) < self.size
        return np.append(query_idx, query_idx[is_split]), np.append(
            right_child - 1, right_child[is_split]
        )


def distinct_ranges(
    start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate ranges, returning their starts and stops and the inverse indices."""
    packed_ranges, inverse = np.unique(start << 32 | stop, return_inverse=True)
    return *np.divmod(packed_ranges, 1 << 32), inverse


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and the positions they cover."""
    range_idx = np.repeat(np.arange(len(start)), stop - start)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stop - np.cumsum(stop - start))[range_idx],
    )


def _euclidean_norm(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", offsets, offsets))


def _distance_to_box(below: np.ndarray, above: np.ndarray) -> np.ndarray:
    return _euclidean_norm(np.maximum(np.maximum(below, above), 0))
