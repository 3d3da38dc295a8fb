import pytest

from hearthgrid.operators import ranking
from hearthgrid.plans.streets import graph
from hearthgrid.plans.streets.graph import build_graph
from hearthgrid.plans.streets.network import StreetMap
from hearthgrid.sources.warehouse import Warehouse

DEGREES_PER_KM = 1 / 111.19508
# Node n lies n km along the equator. Node 99 is missing.
WAYS = {
    1: ("primary", "yes", "60", [0, 1, 2, 3, 4]),
    2: ("footway", None, None, [2, 10, 11, 99, 12, 13, 99, 3]),
    3: ("motorway", "-1", "signals", [20, 21, 22, 20]),
    4: (None, None, None, [1, 21]),
    5: ("service", "no", "0", [30, 31, 32, 31, 33]),
}


@pytest.fixture
def streets(spark, tables) -> StreetMap:
    way_nodes = [
        {"way_id": way, "seq": 3 * i, "node_id": node}
        for way in WAYS
        for i, node in enumerate(WAYS[way][3])
    ]
    data_dir = tables(
        map_nodes=[
            {"node_id": node_id, "lon": node_id * DEGREES_PER_KM, "lat": 0.0}
            for node_id in range(40)
        ],
        map_ways=[
            dict(zip(("way_id", "highway", "oneway", "maxspeed"), (way, *WAYS[way])))
            for way in WAYS
        ],
        map_way_nodes=way_nodes,
    )
    return StreetMap.read(spark, data_dir)


def test_ways_are_split_into_edges_at_junctions(
    streets, warehouse, either_join, monkeypatch
):
    monkeypatch.setattr(ranking, "STRETCH", 2)

    junctions, edges, points = build_graph(warehouse, streets)

    assert [pytest.approx(tuple(row)) for row in sorted(edges.collect())] == [
        (1, 0, 6, 0, 2, 2, 2000, 2, None, True),
        (1, 6, 12, 2, 4, 2, 2000, 2, None, True),
        (2, 0, 6, 2, 11, 2, 9000, None, None, True),
        (2, 12, 15, 12, 13, 1, 1000, None, None, True),
        (3, 0, 9, 20, 20, 3, 4000, None, 4.8, False),
        (5, 0, 3, 30, 31, 1, 1000, 1.2, 1.2, True),
        (5, 3, 9, 31, 31, 2, 2000, 2.4, 2.4, True),
        (5, 9, 12, 31, 33, 1, 2000, 2.4, 2.4, True),
    ]
    degrees = {0: 1, 2: 3, 4: 1, 11: 1, 12: 1, 13: 1, 20: 2, 30: 1, 31: 4, 33: 1}
    assert sorted(junctions.collect()) == [
        (node, node * DEGREES_PER_KM, 0, degree) for node, degree in degrees.items()
    ]
    first_way_points = (
        points.filter("way_id = 1")
        .orderBy("from_seq", "seq")
        .select("from_seq", "longitude")
        .collect()
    )
    assert first_way_points == [
        (0, 0),
        (0, DEGREES_PER_KM),
        (0, 2 * DEGREES_PER_KM),
        (6, 2 * DEGREES_PER_KM),
        (6, 3 * DEGREES_PER_KM),
        (6, 4 * DEGREES_PER_KM),
    ]


def test_graph_is_reused_only_after_successful_build(
    spark, streets, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(graph, "_edge_points", lambda _: 1 / 0)
        build_graph(warehouse, streets)
    assert Warehouse(spark, warehouse.root).tables == []

    edge_files = build_graph(warehouse, streets).edges.inputFiles()
    map_without_ways = StreetMap(
        streets.nodes, streets.ways.limit(0), streets.way_nodes
    )

    assert (
        build_graph(
            Warehouse(spark, warehouse.root), map_without_ways
        ).edges.inputFiles()
        == edge_files
    )
    assert build_graph(warehouse, map_without_ways, force=True).edges.count() == 0
