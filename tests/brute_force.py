"""Brute-force geometry and graph reference implementations for verifying the distributed operators."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

Polygons = list[list[list[list[float]]]]


def polygon_edges(polygons: Polygons) -> list[tuple]:
    return [
        (*a, *b)
        for rings in polygons
        for ring in rings
        for a, b in pairwise(ring)
        if a != b
    ]


def _in_ring(ring: list, x, y) -> bool:
    crossings = sum(
        (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in pairwise(ring)
    )
    return crossings % 2 == 1


def covers(polygons: Polygons, x, y) -> bool:
    """Return whether a point is inside any polygon. The point must not lie on an edge."""
    return any(
        _in_ring(shell, x, y) and not any(_in_ring(hole, x, y) for hole in holes)
        for shell, *holes in polygons
    )


def strictly_inside(polygons: Polygons, x: int, y: int) -> bool:
    """Return whether the union covers every sector between the edges through a point. Requires integer coordinates."""
    angles = {0.1}
    for x1, y1, x2, y2 in polygon_edges(polygons):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            angles |= {round(math.atan2(y2 - y1, x2 - x1) % math.pi, 9)}
    sector_bounds = (
        sorted(angles)
        + [angle + math.pi for angle in sorted(angles)]
        + [min(angles) + math.tau]
    )
    bisectors = [(start + end) / 2 for start, end in pairwise(sector_bounds)]
    offsets = [
        (Fraction(math.cos(bisector)) / 10**6, Fraction(math.sin(bisector)) / 10**6)
        for bisector in bisectors
    ]
    return all(covers(polygons, x + dx, y + dy) for dx, dy in offsets)


def trapezoids(*layers: Polygons) -> Iterator[tuple[float, float]]:
    """Decompose the intersection of all layers into trapezoids and yield the mid-latitude and area of each."""
    edges = [edge for polygons in layers for edge in polygon_edges(polygons)]
    y_breakpoints = {y for _, y1, _, y2 in edges for y in (y1, y2)}
    for (x1, y1, x2, y2), (x3, y3, x4, y4) in combinations(edges, 2):
        if cross_product := (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3):
            t = ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / cross_product
            if 0 < t < 1 and min(y3, y4) < y1 + t * (y2 - y1) < max(y3, y4):
                y_breakpoints.add(y1 + t * (y2 - y1))
    for south, north in pairwise(sorted(y_breakpoints)):
        y = (south + north) / 2
        crossings = [
            x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            for x1, y1, x2, y2 in edges
            if (y1 > y) != (y2 > y)
        ]
        for west, east in pairwise(sorted(crossings)):
            if all(covers(polygons, (west + east) / 2, y) for polygons in layers):
                yield y, (east - west) * (north - south)


def intersection_area(*layers: Polygons) -> float:
    return sum(area for _, area in trapezoids(*layers))


def haversine_metres(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    (lon1, lat1), (lon2, lat2) = np.radians(point_a), np.radians(point_b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_008.7714 * math.asin(min(1, math.sqrt(haversine)))


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels
