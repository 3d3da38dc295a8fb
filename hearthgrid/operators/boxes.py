"""A task-local k-d tree over bounding boxes, with vectorized search for batches of query points."""

import math
from collections.abc import Callable, Iterator

import numpy as np

BOXES_PER_LEAF = 4
PAIRS_PER_STEP = 1 << 13

Pairs = tuple[np.ndarray, np.ndarray]


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def to_boxes(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return lengths(np.minimum(np.maximum(points, low), high) - points)


def to_lines(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    segment, offset = ends - starts, points - starts
    projection = np.einsum("ij,ij->i", segment, offset) / np.maximum(
        lengths(segment) ** 2, 1e-40
    )
    return lengths(offset - projection.clip(0, 1)[:, None] * segment)


class BoxTree:
    """Spatial index of one or more items bounded by `starts` and `ends`. `distance_fn` gives point-to-item distance."""

    def __init__(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        distance_fn: Callable[..., np.ndarray],
    ):
        self._starts = starts
        self._ends = ends
        self._measure = distance_fn
        num_items = len(starts)
        low = np.minimum(starts, ends)
        high = np.maximum(starts, ends)
        self._order = np.arange(num_items)
        self._levels = []
        for depth in range(((num_items - 1) // BOXES_PER_LEAF).bit_length() + 1):
            boundaries = np.arange(2**depth + 1) * num_items >> depth
            self._firsts = boundaries[:-1]
            sizes = np.diff(boundaries)
            lows = np.minimum.reduceat(low.take(self._order, 0), self._firsts)
            highs = np.maximum.reduceat(high.take(self._order, 0), self._firsts)
            self._levels.append(((lows + highs) / 2, (highs - lows) / 2, sizes))
            node = np.repeat(np.arange(2**depth), sizes)
            axis = (highs - lows).argmax(axis=1)[node]
            relative_pos = (low[self._order, axis] - lows[node, axis]) / np.maximum(
                (highs - lows)[node, axis], 1e-20
            )
            self._order = self._order[np.argsort(2 * node + relative_pos)]

    def search(
        self,
        points: np.ndarray,
        bounds: np.ndarray,
        k: float = math.inf,
        tolerance: float = 0,
    ) -> Pairs:
        """Return point and item indices for all items within each point's distance bound, ordered by point.

        `bounds` is first tightened in place to each point's `k`-th nearest distance plus `tolerance`.
        """
        matches = [np.empty((2, 0), np.intp)]
        for point, item in self._candidates(points, bounds, k, tolerance):
            distance = self._measure(
                points.take(point, 0),
                self._starts.take(item, 0),
                self._ends.take(item, 0),
            )
            is_kth = np.arange(len(point)) - np.searchsorted(point, point) == k - 1
            np.minimum.at(
                bounds,
                point[is_kth],
                distance[np.lexsort((distance, point))][is_kth] + tolerance,
            )
            matches.append(np.stack([point, item])[:, distance <= bounds[point]])
        return tuple(np.concatenate(matches, axis=1))

    def _candidates(
        self, points: np.ndarray, bounds: np.ndarray, k: float, tolerance: float
    ) -> Iterator[Pairs]:
        """Yield batches of candidates, pairing each point with all items in the leaves not pruned by its bound."""
        stack = [(0, np.arange(len(points)), np.zeros(len(points), np.intp))]
        while stack:
            depth, point, node = stack.pop()
            if len(point) > PAIRS_PER_STEP and point[0] < point[-1]:
                mid = np.searchsorted(point, (point[0] + point[-1]) // 2, side="right")
                stack += [
                    (depth, point[mid:], node[mid:]),
                    (depth, point[:mid], node[:mid]),
                ]
                continue
            centre, half_extent, size = (
                values.take(node, 0) for values in self._levels[depth]
            )
            offset = np.abs(points.take(point, 0) - centre)
            has_k_items = size >= k
            np.minimum.at(
                bounds,
                point[has_k_items],
                lengths(offset + half_extent)[has_k_items] + tolerance,
            )
            in_range = lengths(np.maximum(offset - half_extent, 0)) <= bounds[point]
            point, node, size = point[in_range], node[in_range], size[in_range]
            if depth + 1 < len(self._levels):
                stack.append(
                    (depth + 1, point.repeat(2), (2 * node[:, None] + [0, 1]).ravel())
                )
            else:
                positions = np.arange(size.sum()) + np.repeat(
                    self._firsts[node] - size.cumsum() + size, size
                )
                yield point.repeat(size), self._order[positions]
