"""Synthetic polygons on a small lattice, where shared edges, shared vertices and self-intersections are common."""

import random

from tests.brute_force import Polygons
from tests.made_up import rectangle

GRID_SIZE = 8

NAMED_SHAPES = {
    "hole with an island": [
        [rectangle(0, 0, 8, 8), rectangle(1, 1, 7, 7)],
        [rectangle(3, 3, 5, 5)],
    ],
    "hole filled by another": [
        [rectangle(0, 0, 8, 8), rectangle(2, 2, 6, 6)],
        [rectangle(2, 2, 6, 6)[::-1]],
    ],
    "overlapping holes": [
        [rectangle(0, 0, 8, 8), rectangle(1, 1, 5, 5), rectangle(3, 3, 7, 7)]
    ],
    "four sheets": [[rectangle(x, y, x + 4, y + 4)] for x in (0, 4) for y in (0, 4)],
    "three sheets": [
        [rectangle(x, y, x + 4, y + 4)] for x, y in ((0, 0), (4, 0), (0, 4))
    ],
    "corner to corner": [[rectangle(0, 0, 4, 4)], [rectangle(4, 4, 8, 8)]],
    "slanted seam": [
        [[[0, 0], [8, 0], [8, 8], [0, 0]]],
        [[[0, 0], [4, 4], [8, 8], [0, 8], [0, 0]]],
    ],
    "narrow gap": [[[[0, 0], [8, 0], [8, 5], [2, 4], [8, 6], [8, 8], [0, 8], [0, 0]]]],
    "bow tie": [[[[0, 0], [8, 8], [8, 0], [0, 8], [0, 0]]]],
    "frame of strips": [
        [rectangle(*box)]
        for box in ((0, 0, 8, 2), (0, 6, 8, 8), (0, 0, 2, 8), (6, 1, 8, 7))
    ],
    "hole touching its shell": [
        [rectangle(0, 0, 8, 8), [[0, 4], [4, 2], [4, 6], [0, 4]]]
    ],
    "spike and repeated corner": [
        [[[0, 0], [4, 0], [4, 0], [4, 2], [8, 2], [4, 2], [4, 4], [0, 4], [0, 0]]]
    ],
    "no area": [[[[0, 0], [4, 4], [8, 8], [0, 0]]]],
}


def _random_ring(rng: random.Random) -> list[list[int]]:
    if rng.random() < 0.4:
        (west, east), (south, north) = (
            sorted(rng.sample(range(0, GRID_SIZE + 1, 2), 2)) for _ in "xy"
        )
        return rectangle(west, south, east, north)
    vertices = [
        [rng.randint(0, GRID_SIZE), rng.randint(0, GRID_SIZE)]
        for _ in range(rng.randint(3, 6))
    ]
    return [*vertices, vertices[0]]


def lattice_cases(num_random_cases: int, seed: int = 1) -> list[Polygons]:
    rng = random.Random(seed)
    random_shapes = [
        [
            [_random_ring(rng) for _ in range(rng.choice([1, 1, 2]))]
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(num_random_cases)
    ]
    return [*NAMED_SHAPES.values(), *random_shapes]


def lattice_to_degrees(
    coords: list, scale: float, west: float = 0, south: float = 0
) -> list:
    """Convert arbitrarily nested lattice coordinates to degrees."""
    if isinstance(coords[0], list):
        return [lattice_to_degrees(part, scale, west, south) for part in coords]
    return [west + coords[0] * scale, south + coords[1] * scale]
