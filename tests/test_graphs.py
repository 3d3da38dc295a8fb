import math
import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from hearthgrid.operators import components, routing
from tests.brute_force import label_connected_components


def test_connected_components_converge_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    rng = random.Random(1)
    shuffled_chain = rng.sample(range(10_000, 20_000), 600)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_chain),
        *((-5, leaf) for leaf in range(1000, 1500)),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges += [(2**63 - 1, -(2**63)), (7000, 7000), *edges[:20]]
    nodes = {node for edge in edges for node in edge} | {9999}

    result_df = components.with_component_totals(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        "node",
        spark.createDataFrame(edges, "a bigint, b bigint"),
        F.min("node"),
    )

    assert sorted(map(tuple, result_df.collect())) == sorted(
        label_connected_components(nodes, edges).items()
    )


def test_shortest_paths_across_tiles_and_through_hub_node(spark, monkeypatch):
    monkeypatch.setattr(routing, "NODES_PER_TILE", 30)
    monkeypatch.setattr(routing, "ARCS_PER_NODE", 10)
    monkeypatch.setattr(routing, "SWEEPS_PER_COMPACTION", 2)
    rng = random.Random(2)
    nodes = [
        (10 * x + y, x / 100 - 0.045, y / 100 - 0.025)
        for x, y in product(range(10), repeat=2)
    ]
    edges = [
        (a, b)
        for (a, *pos_a), (b, *pos_b) in product(nodes, repeat=2)
        if math.dist(pos_a, pos_b) < 0.011
    ]
    arcs = [
        (net, a, b, rng.choice([0.0, 1.0, 2.5, 9.0]))
        for net in "xy"
        for a, b in edges
        if rng.random() < 0.8
    ]
    arcs += [("x", 42, node, 6.0) for node in range(0, 100, 3)]
    seeds = [
        ("x", "one", 0, 0.0),
        ("x", "many", 99, 1.0),
        ("x", "many", 42, 3.0),
        ("y", "one", 55, 0.0),
    ]

    router = routing.Router(
        spark.createDataFrame(
            nodes, "node_id bigint, longitude double, latitude double"
        ),
        spark.createDataFrame(
            arcs + arcs[:9], "network string, start bigint, end bigint, cost double"
        ),
    )
    result_df = router.least_costs(
        spark.createDataFrame(
            seeds, "network string, origin string, node_id bigint, cost double"
        ),
        budget=15,
    )

    expected_costs = {seed[:3]: seed[3] for seed in seeds}
    for _, (network, start, end, cost), origin in product(nodes, arcs, ("one", "many")):
        path_cost = expected_costs.get((network, origin, start), math.inf) + cost
        if path_cost <= min(15, expected_costs.get((network, origin, end), math.inf)):
            expected_costs[network, origin, end] = path_cost
    assert {row[:3]: row.cost for row in result_df.collect()} == pytest.approx(
        expected_costs
    )
