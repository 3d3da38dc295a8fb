import json
import math

import pytest

from hearthgrid.operators.contours import contour_edges
from hearthgrid.operators.tiles import Box
from hearthgrid.plans.streets.departures import departure_bands
from hearthgrid.plans.streets.isochrones import isochrone_build, save_isochrones
from hearthgrid.plans.streets.network import StreetMap, clip_map
from hearthgrid.plans.surroundings.bands import load_bands
from hearthgrid.sources.tables import read_table
from tests.brute_force import covers, polygon_edges, intersection_area
from tests.comparing import assert_same_frames, connect_duckdb

DEGREES_PER_KM = 1 / 111.19508


@pytest.fixture
def crossroads(tables) -> str:
    """Write a map with a place at (0, 0), a main road east, a footpath north and an outbound one-way street west."""
    roads = [
        ("primary", "no", "12", (1, 0)),
        ("footway", None, None, (0, 1)),
        ("residential", "yes", "x", (-1, 0)),
    ]
    nodes = [{"node_id": 0, "lon": 0.0, "lat": 0.0}]
    ways = []
    way_nodes = []
    for way, (highway, oneway, maxspeed, (dx, dy)) in enumerate(roads, 1):
        ways.append(
            {"way_id": way, "highway": highway, "oneway": oneway, "maxspeed": maxspeed}
        )
        way_nodes += [
            {"way_id": way, "seq": 0, "node_id": 0},
            {"way_id": way, "seq": 99, "node_id": -1},
        ]
        for seq, km in enumerate((0.01, 1, 2, 30), 1):
            nodes.append(
                {
                    "node_id": 10 * way + seq,
                    "lon": dx * km * DEGREES_PER_KM,
                    "lat": dy * km * DEGREES_PER_KM,
                }
            )
            way_nodes.append({"way_id": way, "seq": seq, "node_id": 10 * way + seq})
    places = [
        {"place_name": "centre", "coordinate": [0.0, 0.0]},
        {"place_name": "nowhere"},
    ]
    return tables(
        map_nodes=nodes, map_ways=ways, map_way_nodes=way_nodes, places=places
    )


def test_isochrone_extent_matches_speed_of_each_mode(
    spark, crossroads, warehouse, tmp_path
):
    streets = StreetMap.read(spark, crossroads)
    places = read_table(spark, crossroads, "places")
    rows = save_isochrones(streets, places, str(tmp_path / "json")).collect()

    km_per_hour = {
        "CAR": (12, 0, 0),
        "WALK": (5, 5, 5),
        "BICYCLE": (15, 5, 0),
        "WALK, TRANSIT": (20, 5, 5),
        "WALK, BICYCLE, TRANSIT": (20, 5, 15),
    }
    assert len(rows) == 110 and all(
        (row.shape is None) == (row.place_name == "nowhere") for row in rows
    )
    for row in (row for row in rows if row.shape):
        shape = json.loads(row.shape)["coordinates"]
        assert row.area_km2 == pytest.approx(
            intersection_area(shape) / DEGREES_PER_KM**2, rel=1e-4
        )
        for speed, (dx, dy) in zip(
            km_per_hour[row.commute_mode], [(1, 0), (0, 1), (-1, 0)]
        ):
            max_distance_km = speed * row.cutoff_time / 60
            probes_km = (max(max_distance_km - 0.5, 0), max_distance_km + 0.8)
            inside = [
                covers(
                    shape,
                    dx * km * DEGREES_PER_KM + 1e-9,
                    dy * km * DEGREES_PER_KM + 1e-9,
                )
                for km in probes_km
            ]
            assert inside == [True, False], row[:3]
    assert (
        load_bands(warehouse, str(tmp_path / "json"))
        .select("commute_mode", "cutoff_time")
        .distinct()
        .count()
        == 55
    )


@pytest.mark.parametrize(("latitude", "columns"), [(0, 2), (65, 5), (-70, 6), (85, 26)])
def test_east_west_walking_distance_is_independent_of_latitude(
    spark, latitude, columns
):
    cell = spark.createDataFrame(
        [("trip", 1, latitude * 512, 0.0)], ["name", "cell_x", "cell_y", "cost"]
    )
    edges = contour_edges(
        cell, ["name"], [10], per_degree=512, reach=2.3, cost_per_cell=1
    )
    assert edges.selectExpr("min(x1) * 512", "max(x1) * 512").first() == (
        1 - columns,
        2 + columns,
    )


def test_departure_bands_follow_outbound_one_way_streets(spark, crossroads):
    bands = sorted(departure_bands(spark, crossroads).collect())

    # The entry nodes are the centre and its two neighbours. West is outbound only at 50 km/h; east is 12 km/h.
    expected = [
        ("centre", minutes, 7 + (minutes >= 40), 2 + (minutes >= 40))
        for minutes in range(10, 61, 5)
    ]
    assert [band[:4] for band in bands] == expected
    for band in bands:
        shape = json.loads(band.shape)["coordinates"]
        west, east = (
            -min(0.01 + 50 * band.cutoff_time / 60, 30),
            0.01 + 12 * band.cutoff_time / 60,
        )
        assert all(
            covers(shape, (west + (east - west) * step / 500) * DEGREES_PER_KM, 1e-12)
            for step in range(501)
        )
        margins_km = [
            math.hypot(
                max(west - x / DEGREES_PER_KM, x / DEGREES_PER_KM - east, 0),
                y / DEGREES_PER_KM,
            )
            for x, y, *_ in polygon_edges(shape)
        ]
        assert 0 < min(margins_km) and max(margins_km) < 0.5


def test_clip_map_is_idempotent(spark, crossroads, warehouse):
    bbox = Box(west=0.5 * DEGREES_PER_KM, south=-1, east=1.5 * DEGREES_PER_KM, north=1)
    clipped_once = clip_map(warehouse, StreetMap.read(spark, crossroads), bbox)
    clipped_twice = clip_map(warehouse, clipped_once, bbox)

    assert sorted(row.node_id for row in clipped_once.nodes.collect()) == [
        0,
        11,
        12,
        13,
        14,
    ]
    assert [row.highway for row in clipped_once.ways.collect()] == ["primary"]
    for table in vars(clipped_once):
        assert_same_frames(getattr(clipped_twice, table), getattr(clipped_once, table))
