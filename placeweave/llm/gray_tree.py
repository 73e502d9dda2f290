"""Task-local Hamming distance search over groups of fingerprints sorted by Gray rank.

Adjacent fingerprints in Gray order share most of their leading bits. Each tree node stores the
bits common to all of its fingerprints, so more bits are fixed from the root down to the leaves. If
the fixed bits of two nodes already differ by more than the maximum distance, the pair is pruned.
See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from placeweave.operators.components import min_reachable_nodes
from placeweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

NODE_PAIR_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class _Level:
    """One tree level, with masks of the bits set or clear in all fingerprints under each node."""

    ones: np.ndarray
    zeros: np.ndarray
    first_child: np.ndarray | None = None
    last_child: np.ndarray | None = None


def find_component_roots(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    ``offsets`` delimits the groups, and fingerprints in a group are linked if they are within
    ``max_distance``. Node pairs already known to be connected are also skipped, which avoids
    visiting every pair in a dense cluster.
    """
    levels = _build_levels(fingerprints.view(np.uint64), offsets)
    roots = np.arange(len(fingerprints))
    node_roots = _common_roots(levels, roots)
    groups = np.arange(len(offsets) - 1)
    stack = [(len(levels) - 1, groups, groups)]
    while stack:
        height, left, right = stack.pop()
        unresolved = (node_roots[height][left] != node_roots[height][right]) | (
            node_roots[height][left] < 0
        )
        left, right = left[unresolved], right[unresolved]
        if height:
            left, right = _child_pairs(levels[height], left, right)
            ones = levels[height - 1].ones
            zeros = levels[height - 1].zeros
            min_distances = np.bitwise_count(
                ones[left] & zeros[right] | zeros[left] & ones[right]
            )
            candidates = np.flatnonzero(min_distances <= max_distance)
            for start in range(0, len(candidates), NODE_PAIR_BATCH_SIZE):
                batch = candidates[start : start + NODE_PAIR_BATCH_SIZE]
                stack.append((height - 1, left[batch], right[batch]))
        elif len(left):
            roots = min_reachable_nodes(roots[left], roots[right], len(roots))[roots]
            node_roots = _common_roots(levels, roots)
    return roots


def _build_levels(fingerprints: np.ndarray, offsets: np.ndarray) -> list[_Level]:
    """Build the tree bottom-up, pairing adjacent nodes until each group has a single node."""
    levels = [_Level(fingerprints, ~fingerprints)]
    index_in_group = np.arange(len(fingerprints)) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    while index_in_group.any():
        prev = levels[-1]
        first = np.flatnonzero(index_in_group % 2 == 0)
        last = np.append(first[1:], len(index_in_group)) - 1
        ones = prev.ones[first] & prev.ones[last]
        zeros = prev.zeros[first] & prev.zeros[last]
        levels.append(_Level(ones, zeros, first, last))
        index_in_group = index_in_group[first] // 2
    return levels


def _child_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand node pairs into the distinct pairs of their children, lower index first."""
    a = level.first_child[left]
    b = level.last_child[left]
    c = level.first_child[right]
    d = level.last_child[right]
    is_new = np.concatenate([a <= c, c < d, (a < b) & (b < c), (a < b) & (c < d)])
    return np.concatenate([a, a, b, b])[is_new], np.concatenate([c, d, c, d])[is_new]


def _common_roots(levels: list[_Level], roots: np.ndarray) -> list[np.ndarray]:
    """Return, per level, the component root shared by each node's fingerprints, or -1 if none."""
    node_roots = [roots]
    for level in levels[1:]:
        first = node_roots[-1][level.first_child]
        last = node_roots[-1][level.last_child]
        node_roots.append(np.where(first == last, first, -1))
    return node_roots
