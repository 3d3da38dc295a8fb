"""Tests for distributed ring tracing and intersection detection among long edges."""

import cmath
import json
import math
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id, struct

from hearthgrid.operators import (
    containment,
    cycles,
    outlines,
    overlay,
    paths,
    polygons,
    sweep,
)
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.outlines import OpenOutlineError, assemble_outlines
from hearthgrid.scratch import stage
from tests.brute_force import covers
from tests.made_up import rectangle

EDGES_SCHEMA = "shape int, x1 double, y1 double, x2 double, y2 double"


def rings_to_edges(*rings: list, shape: int = 0) -> list[tuple]:
    return [
        (shape, *map(float, (*start, *end)))
        for ring in rings
        for start, end in pairwise(ring)
    ]


def collect_outlines(spark, edges: list[tuple]) -> dict[int, list]:
    rows = assemble_outlines(
        spark.createDataFrame(edges, EDGES_SCHEMA), ["shape"]
    ).collect()
    return {row.shape: json.loads(row.outline)["coordinates"] for row in rows}


def make_star_ring(num_vertices: int) -> list[list[float]]:
    vertices = [
        (1 + i % 2 / 1000) * cmath.rect(1, math.tau * i / num_vertices)
        for i in range(num_vertices)
    ]
    return [[vertex.real, vertex.imag] for vertex in (*vertices, vertices[0])]


def rows_per_task(staged) -> list[int]:
    return [
        row["count"]
        for row in staged.rows.groupBy("_metadata.file_name").count().collect()
    ]


@pytest.fixture
def staged_by(monkeypatch):
    """Capture the tables a module stages so tests can inspect the row distribution across tasks."""

    def spy_on_stage(module) -> list:
        tables = []
        monkeypatch.setattr(
            module,
            "stage",
            lambda df, **kwargs: tables.append(stage(df, **kwargs)) or tables[-1],
        )
        return tables

    return spy_on_stage


@pytest.mark.parametrize("is_scattered", [False, True], ids=["by ranges", "by joins"])
def test_ranks_are_consecutive_within_each_cycle(spark, monkeypatch, is_scattered):
    monkeypatch.setattr(cycles, "NODES_PER_TASK", 60)
    nodes = list(range(-100, 300))
    if is_scattered:
        random.Random(1).shuffle(nodes)
    rings = [nodes[start:end] for start, end in pairwise([0, 1, 3, 7, 135, 136, 400])]
    edges = [
        (node, successor, f"of {node}")
        for ring in rings
        for node, successor in pairwise([*ring, ring[0]])
    ]

    ranked_df = cycles.rank_cycles(
        stage(spark.createDataFrame(edges, "node bigint, next bigint, cargo string"))
    )

    rows_by_cycle = defaultdict(list)
    for row in ranked_df.orderBy("rank").collect():
        rows_by_cycle[row.cycle].append(row)
    assert sorted(
        sorted(row.node for row in ring) for ring in rows_by_cycle.values()
    ) == sorted(map(sorted, rings))
    for ring in rows_by_cycle.values():
        assert all(
            (prev.next, prev.rank + 1) == (curr.node, curr.rank)
            for prev, curr in pairwise(ring)
        )
        assert all(row.cargo == f"of {row.node}" for row in ring)


def test_large_ring_tracing_is_distributed_across_tasks(spark, monkeypatch, staged_by):
    monkeypatch.setattr(paths, "EDGES_PER_TASK", 1000)
    monkeypatch.setattr(paths, "EDGES_PER_PATH", 100)
    large_ring = make_star_ring(10_000)
    square_edges = [
        edge
        for i in range(1, 500)
        for edge in rings_to_edges(rectangle(0, 0, i, i), shape=i)
    ]
    staged = staged_by(outlines)

    shapes = collect_outlines(spark, rings_to_edges(large_ring) + square_edges)

    ((ring,),) = shapes.pop(0)
    start = large_ring.index(ring[0])
    assert ring == large_ring[start:-1] + large_ring[: start + 1]
    assert shapes == {i: [[rectangle(0, 0, i, i)]] for i in range(1, 500)}
    edges_per_task = (
        staged[1]
        .rows.filter("shape = 0")
        .groupBy("_metadata.file_name")
        .agg(F.sum(col("bends") + 1))
        .collect()
    )
    assert (
        len(edges_per_task) >= 9
        and max(edge_count for _, edge_count in edges_per_task) < 1500
    )


def test_holes_are_assigned_to_innermost_enclosing_shell(spark, either_join):
    nested = [rectangle(i, i, 12 - i, 12 - i)[:: (-1) ** i] for i in range(6)]
    # An L-shaped shell whose bounding box contains the hole of a separate polygon.
    l_shape = [[20, 0], [30, 0], [30, 1], [21, 1], [21, 10], [20, 10], [20, 0]]
    square_with_hole = [rectangle(22, 2, 29, 9), rectangle(23, 3, 24, 4)[::-1]]

    (actual,) = collect_outlines(
        spark, rings_to_edges(*nested, l_shape, *square_with_hole)
    ).values()

    assert sorted(actual) == [
        nested[:2],
        nested[2:4],
        nested[4:],
        [l_shape],
        square_with_hole,
    ]


def test_random_rasters_produce_simple_rings_covering_same_cells(spark):
    rng = random.Random(2)
    cells = list(product(range(9), repeat=2))
    rasters = [
        {cell for cell in cells if rng.random() < 0.4 + i / 60} for i in range(25)
    ]
    squares = [
        (i, rectangle(x, y, x + 1, y + 1))
        for i, raster in enumerate(rasters)
        for x, y in raster
    ]
    edges = {edge for i, square in squares for edge in rings_to_edges(square, shape=i)}

    shapes = collect_outlines(
        spark,
        [
            (i, x1, y1, x2, y2)
            for i, x1, y1, x2, y2 in edges
            if (i, x2, y2, x1, y1) not in edges
        ],
    )

    for i, raster in enumerate(rasters):
        components = [
            {(x, y) for x, y in cells if covers([rings], x + 0.5, y + 0.5)}
            for rings in shapes[i]
        ]
        assert sorted(cell for component in components for cell in component) == sorted(
            raster
        )
        assert all(
            len(set(map(tuple, ring))) == len(ring) - 1
            for rings in shapes[i]
            for ring in rings
        )
        for component in components:
            visited = {min(component)}
            for _ in component:
                visited |= {
                    cell
                    for cell in raster - visited
                    if any(math.dist(cell, other) == 1 for other in visited)
                }
            assert visited == component


def test_tolerates_rounding_gaps_but_rejects_invalid_outlines(spark):
    def make_triangle(gap: float) -> list[tuple]:
        return rings_to_edges([[0, 0], [1, 0], [0, 1 + gap]], [[0, 1], [0, 0]])

    assert collect_outlines(spark, make_triangle(1e-12)) == {
        0: [[[[0, 0], [1, 0], [0, 1], [0, 0]]]]
    }
    with pytest.raises(OpenOutlineError, match="breaks off"):
        collect_outlines(spark, make_triangle(1e-8))
    with pytest.raises(OpenOutlineError, match="no shell"):
        collect_outlines(spark, rings_to_edges(rectangle(0, 0, 1, 1)[::-1]))


def test_empty_input_returns_no_outlines(spark):
    assert collect_outlines(spark, []) == {}


def touch(edge_a: tuple, edge_b: tuple) -> bool:
    """Return whether two edges with integer coordinates share a point."""

    def straddles(a: tuple, b: tuple) -> bool:
        start, end = (
            (a[2] - a[0]) * (y - a[1]) - (a[3] - a[1]) * (x - a[0])
            for x, y in (b[:2], b[2:])
        )
        return start * end <= 0 and all(
            min(a[axis::2]) <= max(b[axis::2]) for axis in (0, 1)
        )

    return straddles(edge_a, edge_b) and straddles(edge_b, edge_a)


def test_sweep_finds_exactly_the_intersecting_edge_pairs(spark, either_join):
    rng, lattice_edges = random.Random(3), set()
    while len(lattice_edges) < 150:
        x = rng.randint(0, 30)
        y = rng.randint(0, 30)
        max_offset = rng.choice([2, 2, 20])
        offset = rng.randint(-max_offset, max_offset), rng.randint(0, max_offset)
        if offset[::-1] > (0, 0):
            lattice_edges.add((x, y, x + offset[0], y + offset[1]))
    lattice_edges = sorted(lattice_edges)
    rows = [
        (i, *(0.0013 * value - 0.02 for value in edge))
        for i, edge in enumerate(lattice_edges)
    ]
    edges_df = spark.createDataFrame(rows, EDGES_SCHEMA).select(
        explode(lit([1, 2])).alias("layer"), struct("*").alias("b")
    )

    actual = (
        sweep.find_candidate_edge_pairs(edges_df, 2e-11)
        .select("layer", "a.shape", "b.shape")
        .collect()
    )

    expected_pairs = [
        (a, b)
        for a, b in product(range(150), repeat=2)
        if touch(lattice_edges[a], lattice_edges[b])
    ]
    assert sorted(actual) == [
        (layer, *pair) for layer in (1, 2) for pair in expected_pairs
    ]


def test_comparisons_scale_near_linearly_with_long_parallel_edges(spark, monkeypatch):
    original_descend = sweep._descend
    comparison_dfs = []
    monkeypatch.setattr(
        sweep,
        "_descend",
        lambda *args: comparison_dfs.append(original_descend(*args))
        or comparison_dfs[-1],
    )

    def measure_cost(count: int) -> tuple[int, int]:
        # Diagonal slivers of varying length pass through the same few cells, and one more crosses them all.
        step, rng = 0.001 / count, random.Random(count)
        slivers = [[[0.0, 0.001], [0.004, 0.0011], [0.004, 0.0012], [0.0, 0.001]]]
        for i in range(count):
            x = i * step
            south = rng.uniform(-0.002, 0)
            north = rng.uniform(0.004, 0.006)
            slivers.append(
                [
                    [x + south, south],
                    [x + north, north],
                    [x + north + step / 2, north],
                    [x + south, south],
                ]
            )
        rows = [(0, i, [ring]) for i, ring in enumerate(slivers)]
        shapes_df = spark.createDataFrame(rows, ["layer", "owner", "rings"])
        comparison_dfs.clear()
        pairs_df = overlay._EdgeGrid(
            polygons.edge_rows(shapes_df, ["layer", "owner"]).withColumn(
                "uncut", lit(0)
            )
        ).pairs()
        return pairs_df.count(), sum(df.count() for df in comparison_dfs)

    (base_pairs, base_comparisons), (scaled_pairs, scaled_comparisons) = measure_cost(
        1000
    ), measure_cost(2000)

    assert scaled_pairs < 2.2 * base_pairs and scaled_pairs < 30 * 2000
    assert scaled_comparisons < 2.5 * base_comparisons


def test_large_polygon_indexing_is_distributed_across_tasks(
    spark, monkeypatch, staged_by
):
    monkeypatch.setattr(polygons, "EDGES_PER_ARC", 500)
    ring = make_star_ring(20_001)
    zones_df = spark.createDataFrame(
        [("land", [ring])] * 2, "zone string, rings array<array<array<double>>>"
    )
    staged = staged_by(containment)
    points = [(1.0005 * math.cos(i), 1.0005 * math.sin(i)) for i in range(1, 40)]

    matched_df = ZoneIndex(zones_df, ["zone"]).locate(
        spark.createDataFrame(points, ["longitude", "latitude"]), ["longitude"]
    )

    assert sorted(row.longitude for row in matched_df.collect()) == sorted(
        x for x, y in points if covers([[ring]], x, y)
    )
    partition_sizes = dict(
        polygons.edge_rows(zones_df, ["zone"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ).values()
    assert sum(partition_sizes) == 20_001 and max(partition_sizes) < 12_000
    assert max(rows_per_task(staged[0])) < 0.5 * staged[0].count
