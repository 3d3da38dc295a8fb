"""Tests for flood zone distances, road closures, and saved search areas that exclude flood zones."""

import json
import math
import random

import numpy as np
import pytest

from hearthgrid.plans.flood.access import flood_road_access
from hearthgrid.plans.flood.distance import flood_zone_distance
from hearthgrid.plans.serving.areas import save_search_areas, saved_search_areas
from hearthgrid.plans.surroundings.inputs import read_surroundings
from tests.brute_force import covers, polygon_edges, haversine_metres
from tests.made_up import (
    make_band,
    flood,
    make_dataframe,
    polygon,
    rectangle,
    sale,
    default_surroundings,
    make_store_response,
)

KM_PER_DEGREE = 111.19508


def make_sales_at_points(*points: tuple) -> list[dict]:
    return [
        sale(i, longitude=f"{x:.6f}", latitude=f"{y:.6f}")
        for i, (x, y) in enumerate(points)
    ]


def distance_to_edge_m(point: tuple, edge: tuple) -> float:
    """Approximate the distance in metres from a point to an edge with a coarse-to-fine grid search."""
    start = np.array(edge[:2])
    end = np.array(edge[2:])
    fractions = np.linspace(0, 1, 21)
    for _ in range(5):
        best = min(
            fractions,
            key=lambda fraction: haversine_metres(
                point, start + fraction * (end - start)
            ),
        )
        fractions = np.clip(
            best + (fractions[-1] - fractions[0]) * np.linspace(-0.05, 0.05, 21), 0, 1
        )
    return haversine_metres(point, start + best * (end - start))


def test_flood_distance_uses_nearest_point_on_any_edge(spark, tables):
    rng = random.Random(1)
    zones = {
        100: [
            [rectangle(10, 60, 12, 60.1), rectangle(10.02, 60.02, 10.08, 60.08)],
            [rectangle(179.9, 0, 180, 0.1)],
        ],
        20: [[[[10, 60], [10.3, 60.2], [10, 60.01], [10, 60]]]],
    }
    features = flood(*[polygon(*rings) for rings in zones[100] * 2]) + flood(
        None, return_period=5, first_id=8
    )
    features += flood(polygon(*zones[20][0]), return_period=20, first_id=9)
    features += flood(
        polygon(rectangle(200, 0, 201, 1)), return_period=500, first_id=10
    )
    points = [
        (round(rng.uniform(9.98, 10.12), 6), round(rng.uniform(59.98, 60.12), 6))
        for _ in range(30)
    ]
    points += [(0, 0), (11, 59.99999), (-179.99, 0.05), (-170, -60)]
    homes = [*make_sales_at_points(*points), sale(99, longitude=None)]

    rows = flood_zone_distance(
        spark, tables(sale_listings=homes, flood_features=features)
    ).collect()

    expected = {}
    for period, zone in zones.items():
        for i, point in enumerate(points):
            expected[i, period] = (
                0
                if covers(zone, *point)
                else min(
                    distance_to_edge_m(point, edge) for edge in polygon_edges(zone)
                )
            )
    actual = {
        (int(row.listing_id), row.return_period): row.m_to_flood
        for row in rows
        if row.m_to_flood is not None
    }
    assert len(rows) == 3 * len(homes) and actual == pytest.approx(
        expected, rel=1e-4, abs=0.05
    )


def test_out_of_range_zone_is_clipped_at_antimeridian(spark, tables):
    out_of_range = [
        polygon(rectangle(179, -1, 181, 1), rectangle(179.5, 0.4, 180.5, 0.6))
    ]
    out_of_range += [polygon(rectangle(-181, 40, -180, 42))]
    homes = make_sales_at_points((-179.99, 0), (-179.99, 0.5), (179.99, 41))

    rows = flood_zone_distance(
        spark, tables(sale_listings=homes, flood_features=flood(*out_of_range))
    ).collect()

    expected = [
        haversine_metres((-179.99, 0), (180, 0)),
        haversine_metres((-179.99, 0.5), (180, 0.6)),
        haversine_metres((179.99, 41), (180, 41)),
    ]
    assert [row.m_to_flood for row in sorted(rows)] == pytest.approx(expected, rel=1e-4)


def test_road_is_closed_if_any_part_is_flooded(spark, tables):
    # Nodes 0 to 4 form a road along the equator; 5 and 6 form a disconnected one. Stores snap to nodes 0 and 4.
    nodes = [{"node_id": i, "lon": i / 100, "lat": 0.0} for i in range(7)]
    ways = [
        {"way_id": 1, "highway": "primary", "oneway": "yes"},
        {"way_id": 2, "highway": "service"},
    ]
    way_nodes = [{"way_id": 1 + i // 5, "seq": i, "node_id": i} for i in range(7)]
    touching_at_edge = rectangle(0.002, 0, 0.008, 0.01)
    touching_at_vertex = [[0.015, 0], [0.016, 0.01], [0.014, 0.01], [0.015, 0]]
    adjacent_rings = [
        rectangle(0.0251, 0, 0.0252, 0.01),
        rectangle(0.0251, -0.01, 0.0252, 0),
    ]
    features = flood(
        *map(polygon, [touching_at_edge, touching_at_vertex, *adjacent_rings]),
        return_period=20,
    )
    features += flood(
        *map(polygon, [rectangle(0.039, -0.1, 0.041, 0.1), *adjacent_rings]), first_id=9
    )
    data_dir = tables(
        sale_listings=[
            *make_sales_at_points(*[(i / 100, -0.001) for i in range(6)]),
            sale(9, latitude=None),
        ],
        store_responses=[
            make_store_response(
                ("West", -0.5, 0.0), ("East", 0.04, 0.001), ("East", 0.04, 0.001)
            )
        ],
        flood_features=features,
        map_nodes=nodes,
        map_ways=ways,
        map_way_nodes=way_nodes,
    )

    rows = sorted(flood_road_access(spark, data_dir).collect())

    assert all(
        row.node_id == int(row.listing_id)
        and row.stores_normally == 2 * (row.node_id < 5)
        for row in rows
    )
    reachable_stores = {
        period: [row.stores_in_flood for row in rows if row.return_period == period]
        for period in (20, 100)
    }
    assert reachable_stores == {20: [1, 1, 1, 1, 1, 0], 100: [1, 1, 1, 0, 0, 0]}
    assert [(row.node_id, row.is_flooded) for row in rows if row.is_cut_off] == [
        (3, False),
        (4, True),
    ]


def test_search_areas_have_expected_size_and_outline(spark, tables, tmp_path):
    shapes = {
        "a": rectangle(0, 0, 0.1, 0.1),
        "b": rectangle(0.05, 0, 0.2, 0.2),
        "thin": rectangle(0, 0.3, 1, 0.3001),
    }
    a, b, thin, unknown = (
        {"place_name": name, "commute_mode": "CAR", "cutoff_time": 10}
        for name in [*shapes, "x"]
    )
    flood_zones = flood(polygon(rectangle(0.06, -1, 0.07, 1))) + flood(
        polygon(rectangle(0.065, -1, 0.08, 1)), first_id=2
    )
    data_dir = tables(
        isochrones=[
            make_band(name, "CAR", 10, polygon(ring)) for name, ring in shapes.items()
        ]
        * 2,
        flood_features=[flood_zones[0], flood_zones[1] | {"return_period": 20}],
        store_responses=[
            make_store_response(
                ("Inside", 0.03, 0.05), ("On the rim", 0.0, 0.05), ("Far", 9.0, 9.0)
            )
        ],
    )
    km2_per_sq_degree = KM_PER_DEGREE**2
    cases = [
        ({"commutes": [a, a], "avoid_flood": False}, 0.01 * km2_per_sq_degree),
        ({"commutes": [a, b], "avoid_flood": True}, 0.003 * km2_per_sq_degree),
        ({"commutes": [a], "max_m_to_grocery": 1000.0}, 1.5 * math.pi),
        ({"commutes": [thin], "max_m_to_grocery": 1e9}, 0.0001 * km2_per_sq_degree),
        ({"commutes": [a], "max_m_to_grocery": -1.0}, 0),
        *(({"commutes": [a, other]}, 0) for other in (thin, unknown, None)),
    ]
    searches = [
        {"search_id": i, **criteria}
        for i, (criteria, _) in enumerate([*cases, ({"commutes": []}, 0), ({}, 0)])
    ]

    surroundings = read_surroundings(spark, data_dir)
    areas = sorted(
        save_search_areas(
            make_dataframe(spark, "saved_searches", searches),
            surroundings,
            str(tmp_path),
        ).collect()
    )

    assert [row.area_km2 for row in areas] == pytest.approx(
        [area for _, area in cases], rel=0.003
    )
    assert [row.outline is None for row in areas] == [not area for _, area in cases]
    flood_free_polygons, store_buffers = (
        json.loads(areas[i].outline)["coordinates"] for i in (1, 2)
    )
    assert [
        covers(flood_free_polygons, x, 0.0501)
        for x in (0.0497, 0.0503, 0.0597, 0.0603, 0.0803)
    ] == [0, 1, 1, 0, 1]
    for angle in range(40):
        for km in (0.955, 1.045):
            x, y = (
                0.03 + km * math.cos(angle) / KM_PER_DEGREE,
                0.05 + km * math.sin(angle) / KM_PER_DEGREE,
            )
            assert covers(store_buffers, x, y) == (km < 1)
    (feature,) = json.loads((tmp_path / "1.geojson").read_text())["features"]
    assert (
        feature["geometry"]["coordinates"] == flood_free_polygons
        and len(flood_free_polygons) == 2
    )


def test_search_areas_are_empty_without_saved_searches(spark, tables):
    assert saved_search_areas(spark, tables(**default_surroundings())).isEmpty()
