import json
import math
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from hearthgrid.operators import overlay
from hearthgrid.plans.flood.shapes import (
    flood_cover_by_cell,
    flood_shape_simplify,
    flood_zone_outlines,
)
from hearthgrid.plans.surroundings.band_geometry import commute_overlap_area
from tests.awkward import INVALID_SHAPES
from tests.brute_force import covers, polygon_edges, intersection_area, trapezoids
from tests.made_up import make_band, flood, multipolygon, polygon, read_rows, rectangle
from tests.shapes import NAMED_SHAPES, lattice_cases, lattice_to_degrees


def as_scenarios(cases: list) -> list[dict]:
    """Build one flood scenario per case, adding a duplicate of its first polygon and a null shape."""
    features = []
    for i, case in enumerate(cases):
        shapes = [polygon(*rings) for rings in case]
        features += flood(*shapes, shapes[0], None, return_period=i, first_id=100 * i)
    return features


def rotate_coordinates(coordinates: list, angle: float) -> list:
    if isinstance(coordinates[0], list):
        return [rotate_coordinates(part, angle) for part in coordinates]
    rotated = complex(*coordinates) * complex(math.cos(angle), math.sin(angle))
    return [rotated.real, rotated.imag]


THRESHOLD_OVERRIDES = {
    "calm": {},
    "crowded": {"CROWDED_EDGES": 3, "LOT_SIZE": 2, "MOST_PARTS_PER_EDGE": math.inf},
    "swept": {"CROWDED_EDGES": 3, "MOST_PARTS_PER_EDGE": 0},
}


@pytest.mark.parametrize(
    ("angle", "cells"), [*product((0, 0.7), ("calm", "swept")), (0.7, "crowded")]
)
def test_outlines_match_union_boundary(spark, tables, monkeypatch, angle, cells):
    for threshold, value in THRESHOLD_OVERRIDES[cells].items():
        monkeypatch.setattr(overlay, threshold, value)
    cases = [
        lattice_to_degrees(rotate_coordinates(case, angle), 0.0013, -114.07, 51.03)
        for case in lattice_cases(60)
    ]
    zones = defaultdict(list)
    for zone in flood_zone_outlines(
        spark, tables(flood_features=as_scenarios(cases))
    ).collect():
        zones[zone.return_period].append(zone)

    for i, case in enumerate(cases):
        outline = [
            rings
            for zone in zones[i]
            for rings in json.loads(zone.outline)["coordinates"]
        ]
        expected_area = pytest.approx(intersection_area(case), rel=1e-7, abs=1e-14)
        assert sum(zone.features for zone in zones[i]) == len(case) + 1
        assert sum(zone.area_sq_deg for zone in zones[i]) == expected_area
        assert sum(intersection_area([rings]) for rings in outline) == expected_area
        assert intersection_area(case, outline) == expected_area
        perimeter = sum(
            math.dist(edge[:2], edge[2:]) for edge in polygon_edges(outline)
        )
        assert sum(zone.boundary_deg for zone in zones[i]) == pytest.approx(perimeter)
        for x1, y1, x2, y2 in polygon_edges(outline):
            x, y, step = (
                x1 + 0.4321 * (x2 - x1),
                y1 + 0.4321 * (y2 - y1),
                1e-9 / math.hypot(x2 - x1, y2 - y1),
            )
            sides_covered = [
                covers(case, x - offset * (y2 - y1), y + offset * (x2 - x1))
                for offset in (step, -step)
            ]
            assert sides_covered == [True, False]


def test_outlines_have_expected_polygon_and_hole_counts(spark, tables, either_join):
    rings_per_polygon = {
        "four sheets": [1],
        "corner to corner": [1, 1],
        "frame of strips": [2],
        "hole touching its shell": [2],
        "hole filled by another": [1],
        "no area": [],
    }
    features = as_scenarios(
        [lattice_to_degrees(NAMED_SHAPES[name], 0.001) for name in rings_per_polygon]
    )

    zones = sorted(
        flood_zone_outlines(spark, tables(flood_features=features)).collect()
    )

    actual = [
        [len(rings) for rings in json.loads(zone.outline)["coordinates"]]
        for zone in zones
    ]
    assert actual == list(rings_per_polygon.values())


def test_dense_cell_avoids_quadratic_edge_pairing(spark, tables, monkeypatch):
    # Squares, each offset one step north-east, merge into a staircase. A tiny isolated square lies in a far corner.
    count, side, step = 2000, 2**-11, 2**-22
    squares = [
        rectangle(i * step, i * step, i * step + side, i * step + side)
        for i in range(1, count + 1)
    ]
    features = flood(
        *map(polygon, [*squares, rectangle(3 * side, step, 3 * side + step, 2 * step)])
    )
    original_pairs = overlay._EdgeGrid.pairs
    pair_counts = []

    def spy_pairs(grid):
        pairs_df = original_pairs(grid)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(overlay._EdgeGrid, "pairs", spy_pairs)
    merged, isolated = sorted(
        flood_zone_outlines(spark, tables(flood_features=features)).collect()
    )

    assert (merged.features, isolated.features, isolated.area_sq_deg) == (
        count,
        1,
        step**2,
    )
    assert merged.area_sq_deg == pytest.approx(
        side**2 + (count - 1) * (2 * side * step - step**2), rel=1e-9
    )
    assert merged.boundary_deg == pytest.approx(
        4 * (side + (count - 1) * step), rel=1e-9
    )
    # The squares' edges intersect at four million points.
    assert sum(pair_counts) < 400 * count


def test_thin_strips_contribute_to_cell_coverage(spark, tables):
    strips = [
        [rectangle(0, i / 8192 - 0.000048, 1 / 64, i / 8192 + 0.000048)]
        for i in range(1, 6)
    ]
    cases = [
        strips,
        [[rectangle(-114.25, 51.00007, -114.0, 51.00017)]],
        [[rectangle(179.75, 51, 180.25, 51.001)]],
    ]

    coverage = flood_cover_by_cell(
        spark, tables(flood_features=as_scenarios(cases))
    ).collect()

    shares = [
        [row.covered_share for row in coverage if row.return_period == i]
        for i in range(3)
    ]
    assert shares == [
        pytest.approx([0.03072]),
        pytest.approx([0.0064] * 16),
        pytest.approx([0.064] * 32),
    ]


def test_cell_coverage_matches_brute_force(spark, tables):
    cases = [
        lattice_to_degrees(case, 0.0031, -0.011, -0.013) for case in lattice_cases(15)
    ]
    rows = flood_cover_by_cell(
        spark, tables(flood_features=as_scenarios(cases))
    ).collect()
    actual = {
        (row.return_period, row.cell_x, row.cell_y): row.covered_share for row in rows
    }

    for i, case in enumerate(cases):
        errors = []
        for x, y in product((-1, 0), repeat=2):
            expected = (
                intersection_area(
                    case, [[lattice_to_degrees(rectangle(x, y, x + 1, y + 1), 1 / 64)]]
                )
                * 64**2
            )
            assert expected > 0 or (i, x, y) not in actual
            errors.append(actual.pop((i, x, y), 0) - expected)
        assert max(map(abs, errors)) < 1e-6
    assert not actual


def test_overlap_area_matches_brute_force_within_tolerance(spark, tables):
    shapes = {
        f"place {i}": lattice_to_degrees(case, 0.011, -114.1, 51.0)
        for i, case in enumerate(lattice_cases(3)[7:])
    }
    shapes["sliver"] = [[rectangle(-114.5, 51.00101, -113.5, 51.00123)]]
    shapes["wide"] = [[rectangle(-114.6, 50.9, -113.6, 51.2)]]
    shapes["elsewhere"] = [[rectangle(3, 3, 3.1, 3.1)]]
    bands = [
        make_band(name, "CAR", 10, polygon(*rings))
        for name, case in shapes.items()
        for rings in case
    ]

    rows = commute_overlap_area(
        spark, tables(isochrones=[*bands, bands[0], make_band("none", "CAR", 10, None)])
    ).collect()

    assert len(rows) == math.comb(len(shapes), 2)
    for row in rows:
        pieces = trapezoids(shapes[row.place_a], shapes[row.place_b])
        expected_km2 = (
            sum(area * math.cos(math.radians(y)) for y, area in pieces)
            * math.radians(6371.0087714) ** 2
        )
        assert row.place_a < row.place_b
        assert row.overlap_km2 == (
            pytest.approx(expected_km2, rel=0.005, abs=0.02) if expected_km2 else 0
        )


def extract_rings(shape: dict) -> list:
    return (
        sum(shape["coordinates"], [])
        if shape["type"] == "MultiPolygon"
        else shape["coordinates"]
    )


def max_deviation(ring: list, first: int, last: int) -> float:
    start = complex(*ring[first])
    edge = complex(*ring[last]) - complex(*ring[first])
    offsets = [complex(*position) - start for position in ring[first:last]]
    return max(
        abs(offset - (min(max((offset / edge).real, 0), 1) * edge if edge else 0))
        for offset in offsets
    )


def test_simplification_stays_within_tolerance_and_drops_redundant_vertices(
    spark, tables, sample_dir
):
    rng = random.Random(3)
    noisy_circle = [
        [math.cos(i / 80) / 50 + rng.gauss(0, 0.0004), math.sin(i / 80) / 50]
        for i in range(500)
    ]
    shapes = [
        multipolygon([[*noisy_circle, noisy_circle[0]]], [rectangle(0, 0, 1e-5, 1e-5)]),
        polygon([[1, 1]] * 6),
    ]
    features = read_rows(sample_dir, "flood_features") + flood(
        *shapes, *INVALID_SHAPES, first_id=10**6
    )
    geojson_by_id = {feature["feature_id"]: feature["shape"] for feature in features}

    rows = flood_shape_simplify(spark, tables(flood_features=features)).collect()

    assert {row.feature_id for row in rows if row.feature_id >= 10**6} == {
        10**6,
        10**6 + 1,
    }
    redundant_count = 0
    for row in rows:
        before = json.loads(geojson_by_id[row.feature_id])
        after = json.loads(row.shape)
        assert before["type"] == after["type"]
        old_rings = extract_rings(before)
        new_rings = extract_rings(after)
        assert row[1:4] == (
            len(new_rings),
            sum(map(len, old_rings)),
            sum(map(len, new_rings)),
        )
        for ring, simplified in zip(old_rings, new_rings, strict=True):
            indices = [0]
            for position in simplified[1:-1]:
                indices.append(ring.index(position, indices[-1] + 1))
            indices.append(len(ring) - 1)
            assert len(simplified) >= 4 and simplified[0] == simplified[-1] == ring[0]
            assert all(
                max_deviation(ring, *span) <= 0.0005 for span in pairwise(indices)
            )
            redundant_count += sum(
                len(indices) > 4 and max_deviation(ring, *span) <= 0.00025
                for span in zip(indices, indices[2:])
            )
    assert redundant_count <= 0.01 * sum(row.positions_after for row in rows)
