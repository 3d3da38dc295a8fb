"""Tests for joining distances computed per distinct point back to the listings at those points."""

import math

import pytest

from hearthgrid.operators import joins
from hearthgrid.operators.polygons import polygon_rows
from hearthgrid.plans.flood.distance import metres_to_flood
from tests.brute_force import haversine_metres
from tests.made_up import polygon, rectangle
from tests.measuring import bytes_shuffled


def test_multiple_return_periods_do_not_shuffle_listings(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 60)
    east_bounds = {20: 0.0105, 100: 0.0205, 500: 0.0305}
    shapes = [
        (period, polygon(rectangle(-0.01, -0.01, east, 0.01)))
        for period, east in east_bounds.items()
    ]
    polygons_df = polygon_rows(
        spark.createDataFrame(shapes, "return_period int, shape string"),
        ["return_period"],
    )
    homes = [(i, i % 50 / 1000, 0.0) for i in range(100)]
    homes_without_coords = [(100, None, 0.0), (101, math.nan, 0.0)]
    listings_df = spark.createDataFrame(
        (homes + homes_without_coords) * 2, ["no", "longitude", "latitude"]
    )
    distances_df = metres_to_flood(listings_df, polygons_df)
    bytes_before = bytes_shuffled(spark)

    rows = distances_df.collect()

    expected = {
        (home_id, period): None
        for home_id, *_ in homes_without_coords
        for period in east_bounds
    }
    for period, east in east_bounds.items():
        expected |= {
            (home_id, period): haversine_metres((x, y), (min(x, east), y))
            for home_id, x, y in homes
        }
    assert distances_df.columns == [
        "longitude",
        "latitude",
        "return_period",
        "no",
        "m_to_flood",
    ]
    assert {
        (row.no, row.return_period): row.m_to_flood for row in rows
    } == pytest.approx(expected, abs=0.01)
    assert len(rows) == 2 * len(expected) and bytes_shuffled(spark) == bytes_before
