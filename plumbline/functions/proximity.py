"""Nearest-neighbour search within one tile. Points are arrays of shape ``(2, n)``, and all distances are squared.

Bounds and distances use the same subtractions, squares and sums. Floating-point rounding is monotonic in each of those
steps, so a bound never prunes a true neighbour, even in a tie.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Number of distances compared per block; small enough to fit in the CPU cache.
BLOCK_DISTANCES = 1 << 15


class Boxes(NamedTuple):
    """Axis-aligned bounding boxes, defined by their corners. A point is a box whose corners coincide."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray) -> "Boxes":
        """Return the minimum bounding box of the points."""
        return cls(points.min(axis=1, keepdims=True), points.max(axis=1, keepdims=True))

    def gap(self, other: "Boxes") -> np.ndarray:
        """Return the minimum squared distance between points in these boxes and in ``other``."""
        return _squared_distances(
            np.maximum(np.maximum(other.low - self.high, self.low - other.high), 0.0)
        )

    def span(self, other: "Boxes") -> np.ndarray:
        """Return the maximum squared distance between points in these boxes and in ``other``."""
        return _squared_distances(
            np.maximum(other.high - self.low, self.high - other.low)
        )


class Neighbours(NamedTuple):
    """Neighbour indices and squared distances for a block of query rows, ordered nearest first."""

    rows: np.ndarray
    found: np.ndarray
    squared: np.ndarray


def _squared_distances(offsets: np.ndarray) -> np.ndarray:
    offsets *= offsets
    return offsets[0] + offsets[1]


def select_knn_candidates(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k-NN candidates, sorted by id. Only the k lowest ids at each location can qualify."""
    order = np.lexsort((ids, points[1], points[0]))
    sorted_points = points[:, order]
    is_candidate = np.ones(len(order), dtype=bool)
    is_candidate[k:] = (sorted_points[:, k:] != sorted_points[:, :-k]).any(axis=0)
    candidates = order[is_candidate]
    return candidates[np.argsort(ids[candidates], kind="stable")]


def find_k_nearest(
    queries: np.ndarray,
    targets: np.ndarray,
    k: int,
    skip: Callable[[Boxes, float], bool] | None = None,
) -> Iterator[Neighbours]:
    """Yield the k nearest targets for each query in blocks, breaking ties by lowest target index.

    The queries are recursively bisected, and each half prunes the targets that cannot be among its nearest neighbours.
    ``skip(box, max_distance)`` can skip the queries in a box, given that their neighbours lie within ``max_distance``.
    """
    queries = np.ascontiguousarray(queries)
    targets = np.ascontiguousarray(targets)
    stack = (
        [(np.arange(queries.shape[1]), np.arange(targets.shape[1]))]
        if queries.size
        else []
    )
    while stack:
        rows, candidates = stack.pop()
        query_points, candidate_points = queries.take(rows, axis=1), targets.take(
            candidates, axis=1
        )
        query_box, candidate_boxes = Boxes.around(query_points), Boxes(
            candidate_points, candidate_points
        )
        max_distance = np.partition(query_box.span(candidate_boxes), k - 1)[k - 1]
        if skip and skip(query_box, max_distance):
            continue
        candidates = candidates[query_box.gap(candidate_boxes) <= max_distance]
        if len(rows) == 1 or len(rows) * len(candidates) <= BLOCK_DISTANCES:
            columns, distances = _select_k_smallest(
                _squared_distances(
                    query_points[:, :, None]
                    - targets.take(candidates, axis=1)[:, None, :]
                ),
                k,
            )
            yield Neighbours(rows, candidates[columns], distances)
        else:
            stack += [
                (rows[half], candidates)
                for half in bisect_points(query_points, query_box)
            ]


def bisect_points(points: np.ndarray, box: Boxes) -> tuple[np.ndarray, np.ndarray]:
    """Split the point indices at the median along the longer axis of their bounding box."""
    middle = points.shape[1] // 2
    order = np.argpartition(points[(box.high - box.low).argmax()], middle)
    return order[:middle], order[middle:]


def _select_k_smallest(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's k smallest entries, ordered by value and then by column."""
    kth_distance = np.partition(distances, k - 1, axis=1)[:, k - 1 : k]
    is_selected = distances <= kth_distance
    if np.count_nonzero(is_selected) > k * len(distances):
        excess_counts = is_selected.sum(axis=1) - k
        tied_rows = np.flatnonzero(excess_counts)
        is_tied = distances[tied_rows] == kth_distance[tied_rows]
        reverse_tie_rank = is_tied[:, ::-1].cumsum(axis=1)[:, ::-1]
        is_selected[tied_rows] &= ~is_tied | (
            reverse_tie_rank > excess_counts[tied_rows, None]
        )
    flat_indices = np.flatnonzero(is_selected).reshape(-1, k)
    flat_indices = np.take_along_axis(
        flat_indices,
        np.argsort(distances.take(flat_indices), axis=1, kind="stable"),
        axis=1,
    )
    return flat_indices % distances.shape[1], distances.take(flat_indices)


def self_first(block: Neighbours) -> Neighbours:
    """Make each row its own first neighbour, ahead of other points with the same coordinates."""
    if (block.found[:, 0] == block.rows).all():
        return block
    others_mask = block.found != block.rows[:, None]
    others_mask[others_mask.all(axis=1), -1] = False
    neighbour_indices = np.column_stack(
        [block.rows, block.found[others_mask].reshape(len(block.rows), -1)]
    )
    return Neighbours(block.rows, neighbour_indices, block.squared)
