"""Tests for nearest-segment search over many short line segments, such as those of a shoreline."""

import pytest

from hearthgrid.operators import nearest
from tests.brute_force import haversine_metres


def test_finds_nearest_segment_starting_in_another_block(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TARGETS_PER_BLOCK", 8)
    shore_latitudes = {20: 0.0, 100: 0.001}
    segments = [
        (period, i / 256, y, (i + 1) / 256, y)
        for period, y in shore_latitudes.items()
        for i in range(-40, 40)
    ]
    points = [
        (period, i / 700, (i % 5 - 2) ** 3 / 1000)
        for period in shore_latitudes
        for i in range(-130, 130)
    ]
    columns = ["return_period", "longitude", "latitude"]
    index = nearest.SegmentIndex(
        spark.createDataFrame(
            segments * 2, [*columns, "end_longitude", "end_latitude"]
        ),
        columns[:1],
    )

    actual = index.nearest(spark.createDataFrame(points, columns), columns).collect()

    projections = {
        point: (max(min(point[1], 40 / 256), -40 / 256), shore_latitudes[point[0]])
        for point in points
    }
    expected = {
        point: haversine_metres(point[1:], projection)
        for point, projection in projections.items()
    }
    assert len(actual) == len(points) and {
        row[:3]: row.distance_m for row in actual
    } == pytest.approx(expected, abs=0.01)
