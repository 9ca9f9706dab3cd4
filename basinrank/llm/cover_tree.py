"""Cover subtrees that fit in a single task, and dual-tree traversal over pairs of them (Curtin et al., 2013).

Points are unit vectors compared by chord (Euclidean) distance, which decreases as cosine similarity increases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from basinrank.llm.arrays import slices_by_size, ragged_indices, spans
from basinrank.llm.graph import merge_roots

# Levels below the root have radii 1, 1/2, 1/4 and so on. At the leaf level, each point is its own node.
NUM_LEVELS = 8
# Relax distance bounds by more than the chord rounding error, so only exact cosines decide borderline pairs.
DISTANCE_TOLERANCE = 1e-6
_MATMUL_PAIR_THRESHOLD = 2**10
_MAX_BLOCK_VALUES = 2**19


def chord(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_epsilon_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Build a greedy epsilon-net and return the index of each point's nearest centre.

    Every point is within ``radius`` of a centre, and centres are more than ``radius`` apart.
    """
    nearest = np.zeros(len(points), np.int64)
    best_cosines = np.full(len(points), -np.inf)
    for index, point in enumerate(points):
        if best_cosines[index] < 1 - radius**2 / 2:
            centre_cosines = points @ point
            nearest[centre_cosines > best_cosines] = index
            np.maximum(best_cosines, centre_cosines, out=best_cosines)
    return nearest


def build_tree_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' tree order and, in that order, the level at which each first becomes a centre.

    In tree order, every node is a contiguous range that starts with its centre.
    """
    order = np.arange(len(points))
    depths = np.full(len(points), NUM_LEVELS - 1, np.int8)
    depths[0] = 0
    for level in range(1, NUM_LEVELS - 1):
        offsets = np.append(np.flatnonzero(depths < level), len(points))
        for node in np.flatnonzero(np.diff(offsets) > 1):
            members = slice(offsets[node], offsets[node + 1])
            nearest = build_epsilon_net(points[order[members]], 2.0 ** (1 - level))
            is_centre = nearest == np.arange(len(nearest))
            by_centre = np.lexsort((~is_centre, nearest))
            order[members] = order[members][by_centre]
            depths[members][1:][is_centre[by_centre][1:]] = level
    return order, depths


@dataclass(frozen=True)
class Level:
    """One tree level: each node's range in ``points`` and its radius around the first point, its centre."""

    points: np.ndarray
    bounds: np.ndarray
    radii: np.ndarray

    @classmethod
    def all_of(cls, points: np.ndarray, depths: np.ndarray) -> list[Level]:
        """Build all levels of a tree from points ordered by ``build_tree_order``."""
        levels = []
        for level in range(NUM_LEVELS):
            offsets = np.append(np.flatnonzero(depths <= level), len(points))
            non_centre = depths > level
            cosines = np.ones(len(points))
            centres = np.repeat(offsets[:-1], np.diff(offsets))[non_centre]
            cosines[non_centre] = np.einsum(
                "ij,ij->i", points[non_centre], points[centres]
            )
            levels.append(
                cls(points, offsets, chord(np.minimum.reduceat(cosines, offsets[:-1])))
            )
        return levels

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre vectors of the given nodes."""
        return self.points.take(self.bounds[nodes], axis=0)


def link_trees(
    left: list[Level], right: list[Level], min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's neighbour count in the other tree and its connected-component root, left points first."""
    num_left = left[0].bounds[-1]
    num_points = num_left + right[0].bounds[-1]
    degree_deltas = np.zeros(num_points + 1, np.int64)
    roots = np.arange(num_points)
    tree_root = np.zeros(1, np.int64)
    for level, left_nodes, right_nodes in _fully_linked_node_pairs(
        left, right, 1, tree_root, tree_root, min_cosine
    ):
        sides = (left[level].bounds, left_nodes), (
            right[level].bounds + num_left,
            right_nodes,
        )
        for (offsets, nodes), (other_offsets, other_nodes) in (sides, sides[::-1]):
            neighbour_counts = np.diff(other_offsets)[other_nodes]
            np.add.at(degree_deltas, offsets[nodes], neighbour_counts)
            np.subtract.at(degree_deltas, offsets[nodes + 1], neighbour_counts)
            linked_nodes = np.flatnonzero(np.bincount(nodes))
            starts = offsets[linked_nodes]
            sizes = np.diff(offsets)[linked_nodes]
            roots = merge_roots(roots, np.repeat(starts, sizes), spans(starts, sizes))
        roots = merge_roots(roots, *(offsets[nodes] for offsets, nodes in sides))
    return np.cumsum(degree_deltas[:-1]), roots


def _fully_linked_node_pairs(
    left: list[Level],
    right: list[Level],
    level: int,
    left_parents: np.ndarray,
    right_parents: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the topmost node pairs below the given parent pairs whose point pairs all meet ``min_cosine``."""
    max_distance = chord(min_cosine)
    for left_nodes, right_nodes, cosines in _candidate_child_pairs(
        left, right, level, left_parents, right_parents, max_distance
    ):
        if level == NUM_LEVELS - 1:
            is_linked = cosines >= min_cosine
        else:
            is_linked = (
                chord(cosines)
                + left[level].radii[left_nodes]
                + right[level].radii[right_nodes]
                + DISTANCE_TOLERANCE
                <= max_distance
            )
            if not is_linked.all():
                yield from _fully_linked_node_pairs(
                    left,
                    right,
                    level + 1,
                    left_nodes[~is_linked],
                    right_nodes[~is_linked],
                    min_cosine,
                )
        if is_linked.any():
            yield level, left_nodes[is_linked], right_nodes[is_linked]


def _candidate_child_pairs(
    left: list[Level],
    right: list[Level],
    level: int,
    left_parents: np.ndarray,
    right_parents: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of child pairs that cannot be pruned by their radii, with the cosines between their centres."""

    def get_child_ranges(
        tree: list[Level], parents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start, stop = np.searchsorted(
            tree[level].bounds, tree[level - 1].bounds[[parents, parents + 1]]
        )
        return start, stop - start

    left_level = left[level]
    right_level = right[level]
    (left_start, left_count), (right_start, right_count) = get_child_ranges(
        left, left_parents
    ), get_child_ranges(right, right_parents)
    use_matmul = left_count * right_count >= _MATMUL_PAIR_THRESHOLD
    for pair in np.flatnonzero(use_matmul):
        left_nodes = left_start[pair] + np.arange(left_count[pair])
        right_nodes = right_start[pair] + np.arange(right_count[pair])
        balls = (
            left_level.centres(left_nodes),
            left_level.radii[left_nodes] + max_distance + DISTANCE_TOLERANCE,
            right_level.centres(right_nodes),
            right_level.radii[right_nodes],
        )
        for rows, columns, cosines in _intersecting_ball_pairs(*balls):
            yield left_nodes[rows], right_nodes[columns], cosines
    small_pairs = np.flatnonzero(~use_matmul)
    counts = (left_count * right_count)[small_pairs]
    for block in slices_by_size(counts * left_level.points.shape[1], _MAX_BLOCK_VALUES):
        pair, position = ragged_indices(counts[block])
        pair = small_pairs[block][pair]
        left_nodes = left_start[pair] + position // right_count[pair]
        right_nodes = right_start[pair] + position % right_count[pair]
        cosines = np.einsum(
            "ij,ij->i", left_level.centres(left_nodes), right_level.centres(right_nodes)
        )
        is_candidate = (
            chord(cosines)
            <= max_distance
            + DISTANCE_TOLERANCE
            + left_level.radii[left_nodes]
            + right_level.radii[right_nodes]
        )
        yield left_nodes[is_candidate], right_nodes[is_candidate], cosines[is_candidate]


def _intersecting_ball_pairs(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of intersecting ball pairs, with the cosines between their centres.

    Balls of radii r and s intersect if cosine + (r + s)^2 / 2 >= 1. Augmenting the vectors with three coordinates
    turns that sum into an inner product, so one matrix multiplication tests a whole block.
    """
    left = np.column_stack((centres, radii, radii**2 / 2, np.ones_like(radii)))
    right = np.column_stack(
        (other_centres, other_radii, np.ones_like(other_radii), other_radii**2 / 2)
    )
    block_rows = max(_MAX_BLOCK_VALUES // len(right), 1)
    for start in range(0, len(left), block_rows):
        scores = (left[start : start + block_rows] @ right.T).ravel()
        hits = np.flatnonzero(scores >= 1)
        rows = start + hits // len(right)
        columns = hits % len(right)
        yield rows, columns, scores[hits] - (
            radii[rows] + other_radii[columns]
        ) ** 2 / 2
