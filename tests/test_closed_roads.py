"""Tests for spatial joins of roads and points against a flood map that is too large to broadcast."""

import math

import pytest

from hearthgrid.operators import joins
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.polygons import polygon_rows
from hearthgrid.plans.flood.access import find_closed_roads
from tests.made_up import polygon, rectangle
from tests.measuring import bytes_shuffled
from tests.shapes import lattice_to_degrees
from tests.test_containment import CASES, EXPECTED_INSIDE, GRID_POINTS


def test_roads_far_from_flood_boundaries_shuffle_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    flood_zones = [
        (20, polygon(rectangle(i / 2000, 0.00005, (i + 0.5) / 2000, 0.00035)))
        for i in range(200)
    ]
    polygons_df = polygon_rows(
        spark.createDataFrame(flood_zones, "return_period int, shape string"),
        ["return_period"],
    )
    segments = [(i, i + 5000, 0.0501, i / 10_000, 0.2, i / 10_000) for i in range(2000)]
    roads_df = spark.createDataFrame(segments, "a b x1 y1 x2 y2".split())
    index = ZoneIndex(polygons_df, ["return_period"])
    bytes_before = bytes_shuffled(spark)

    closed_roads = find_closed_roads(roads_df, polygons_df, index).collect()

    assert sorted(closed_roads) == [(i, i + 5000, 20) for i in (1, 2, 3)]
    assert 0 < bytes_shuffled(spark) - bytes_before < 200 * len(segments)


@pytest.mark.parametrize(
    ("scale", "west", "columns"),
    [(1 / 512, -1 / 128, 8), (1 / 64, -114, 8), (1, -4, 16)],
)
def test_large_index_is_exact_and_does_not_shuffle_distant_points(
    spark, monkeypatch, scale, west, columns
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2500)
    layers = range(5)
    shapes = [
        (zone, polygon(*lattice_to_degrees(rings, scale, west, 0)))
        for zone, case in enumerate(CASES)
        for rings in case
    ]
    shapes_df = spark.createDataFrame(
        [(layer, *shape) for layer in layers for shape in shapes],
        ["layer", "zone", "shape"],
    )
    index = ZoneIndex(
        polygon_rows(shapes_df, ["layer", "zone"]),
        ["layer", "zone"],
        round(1 / scale),
        columns,
    )
    points = [
        (x, y, *map(float, lattice_to_degrees([x, y], scale, west, 0)))
        for x, y in GRID_POINTS
    ]
    points += [(99, 0, None, 0.0), (99, 1, math.nan, 0.0), (99, 2, -1e300, 0.0)]
    distant_points_df = spark.range(50_000).selectExpr(
        "id", "20 + rand(1) AS longitude", "rand(2) AS latitude"
    )

    points_df = spark.createDataFrame(
        points, "i int, j int, longitude double, latitude double"
    )
    actual = (
        index.locate(points_df, ["i", "j"], only_on_globe=False)
        .select("layer", "zone", "i", "j")
        .collect()
    )

    assert sorted(actual) == sorted(
        (layer, *zone_point) for layer in layers for zone_point in EXPECTED_INSIDE
    )
    bytes_before = bytes_shuffled(spark)
    assert not index.locate(distant_points_df, ["id"]).collect()
    assert bytes_shuffled(spark) - bytes_before < 10_000
