import math
from itertools import product

import pytest

from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.polygons import (
    parse_shapes,
    polygon_rows,
    select_invalid_shapes,
)
from tests.awkward import INVALID_SHAPES
from tests.brute_force import strictly_inside
from tests.made_up import polygon, rectangle
from tests.shapes import GRID_SIZE, lattice_cases, lattice_to_degrees

GRID_POINTS = list(product(range(-1, GRID_SIZE + 2), repeat=2))
CASES = lattice_cases(60)
EXPECTED_INSIDE = {
    (zone, x, y)
    for zone, polygons in enumerate(CASES)
    for x, y in GRID_POINTS
    if strictly_inside(polygons, x, y)
}


@pytest.mark.parametrize(
    ("scale", "west", "south"), [(1 / 16, -0.25, -0.25), (1 / 1024, -114, 51)]
)
def test_point_in_polygon_matches_exact_arithmetic(
    spark, either_join, scale, west, south
):
    shapes = [
        (zone, polygon(*lattice_to_degrees(rings, scale, west, south)))
        for zone, case in enumerate(CASES)
        for rings in case
    ]
    points = [
        (x, y, *map(float, lattice_to_degrees([x, y], scale, west, south)))
        for x, y in GRID_POINTS
    ]
    points += [(99, 0, None, 0.0), (99, 1, math.nan, math.inf), (99, 2, 1e300, 0.0)]

    index = ZoneIndex(
        polygon_rows(
            spark.createDataFrame(shapes * 2, "zone int, shape string"), ["zone"]
        ),
        ["zone"],
    )
    matches_df = index.locate(
        spark.createDataFrame(
            points, "i int, j int, longitude double, latitude double"
        ),
        ["i", "j"],
    )

    assert {(row.zone, row.i, row.j) for row in matches_df.collect()} == EXPECTED_INSIDE


def test_long_spans_are_matched_in_coarser_grid_columns(spark, either_join):
    shapes = [
        (zone, polygon(*rings)) for zone, case in enumerate(CASES) for rings in case
    ]
    polygons_df = polygon_rows(
        spark.createDataFrame(shapes, "zone int, shape string"), ["zone"]
    )
    points_df = spark.createDataFrame(
        [(float(x), float(y)) for x, y in GRID_POINTS], ["longitude", "latitude"]
    )

    matches_df = ZoneIndex(
        polygons_df, ["zone"], strips_per_degree=2, columns_per_degree=16
    ).locate(points_df, points_df.columns)

    assert {
        (row.zone, row.longitude, row.latitude) for row in matches_df.collect()
    } == EXPECTED_INSIDE


def test_zone_can_cover_entire_globe(spark):
    globe_with_hole = polygon(rectangle(-180, -90, 180, 90), rectangle(0, 0, 1, 1))
    shapes_df = spark.createDataFrame([(1, globe_with_hole)], ["zone", "shape"])
    points = [
        ("far north", -179.9, 89.9),
        ("in the hole", 0.5, 0.5),
        ("on the rim", 180.0, 0.0),
        ("east", 170.0, 0.5),
    ]

    index = ZoneIndex(polygon_rows(shapes_df, ["zone"]), ["zone"])
    matches_df = index.locate(
        spark.createDataFrame(points, ["name", "longitude", "latitude"]), ["name"]
    )

    assert sorted(row.name for row in matches_df.collect()) == ["east", "far north"]


def test_zone_can_extend_beyond_valid_coordinate_range(spark):
    boxes = {
        "just over": (179.9, 10, 180.01, 10.1),
        "far over": (179, -1e12, 1e300, 20),
        "off": (200, 0, 201, 20),
    }
    shapes_df = spark.createDataFrame(
        [(name, polygon(rectangle(*box))) for name, box in boxes.items()],
        ["zone", "shape"],
    )
    homes_df = spark.createDataFrame(
        [(179.95, 10.05), (179.5, -89.0), (178.0, 10.05)], ["longitude", "latitude"]
    )

    matches_df = ZoneIndex(polygon_rows(shapes_df, ["zone"]), ["zone"]).locate(
        homes_df, ["longitude"]
    )

    assert sorted(matches_df.collect()) == [
        (179.5, "far over"),
        (179.95, "far over"),
        (179.95, "just over"),
    ]


def test_invalid_shapes_are_reported_with_reasons(spark):
    out_of_range = polygon(rectangle(0, 0, 1e300, 1))
    with_altitude = polygon([[*point, 5] for point in rectangle(0, 0, 1, 1)])
    with_null_coord = polygon(rectangle(0, 0, None, 1))
    shapes_df = spark.createDataFrame(
        zip([*INVALID_SHAPES, with_null_coord, out_of_range, with_altitude]),
        "shape string",
    )

    reasons = dict(select_invalid_shapes(parse_shapes(shapes_df)).collect())

    assert reasons.keys() == {*INVALID_SHAPES, with_null_coord}
    assert (
        reasons[None]
        == reasons["[]"]
        == reasons[polygon(rectangle(0, 0, 1, 1))[:-1]]
        == "no_geometry"
    )
    assert reasons['{"type":"Point","coordinates":[1,2]}'] == "not_a_polygon"
    assert reasons[with_null_coord] == "bad_rings"
