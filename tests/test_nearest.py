import math
import random
from collections import Counter
from itertools import combinations

import pytest

from hearthgrid.operators import joins, nearest
from hearthgrid.operators.clustering import with_cluster
from hearthgrid.operators.nearest import NearestIndex
from hearthgrid.operators.radius import RadiusIndex, join_within_radius
from tests.brute_force import label_connected_components, haversine_metres
from tests.measuring import bytes_shuffled

POINTS_SCHEMA = "no bigint, kind int, longitude double, latitude double"


def make_skewed_points(seed: int) -> list[tuple]:
    """Generate a dense cluster with a repeated coordinate, plus polar, antimeridian and sparse global points."""
    rng = random.Random(seed)
    locations = [(rng.gauss(-114, 0.004), rng.gauss(51, 0.003)) for _ in range(200)] + [
        (-114.0, 51.0)
    ] * 100
    locations += [
        (rng.uniform(-180, 180), rng.choice([90.0, -89.999, 89.998])) for _ in range(10)
    ]
    locations += [
        (rng.choice([180.0, -180.0, 179.998, -179.999]), rng.gauss(0, 0.003))
        for _ in range(10)
    ]
    locations += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(30)]
    return [(i, i % 2, *coords) for i, coords in enumerate(locations)]


@pytest.mark.parametrize(
    ("count", "by", "within_m"), [(1, [], math.inf), (4, ["kind"], 300_000)]
)
def test_nearest_matches_brute_force(spark, either_join, count, by, within_m):
    points = make_skewed_points(1)
    targets = make_skewed_points(2)
    invalid_points = [(-1, 0, None, 1.0), (-2, 0, 200.0, 1.0), (-3, 0, math.nan, 1.0)]
    index = NearestIndex(
        spark.createDataFrame(targets + invalid_points, POINTS_SCHEMA),
        ["no"],
        count,
        by,
    )

    actual = sorted(
        index.nearest(
            spark.createDataFrame(points + invalid_points, POINTS_SCHEMA),
            ["no"],
            within_m,
        ).collect()
    )

    expected = []
    for point_id, kind, *coords in points:
        ranked = sorted(
            (haversine_metres(coords, target[2:]), target[0])
            for target in targets
            if not by or target[1] == kind
        )
        expected += [
            (point_id, rank, *neighbour)
            for rank, neighbour in enumerate(ranked[:count], 1)
            if neighbour[0] <= within_m
        ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.distance_m for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-6
    )
    cluster_indices = [i for i, row in enumerate(actual) if row.no < 300]
    assert [actual[i].target.no for i in cluster_indices] == [
        expected[i][3] for i in cluster_indices
    ]


@pytest.mark.parametrize(
    ("count", "kinds", "within_m"),
    [(1, 1, math.inf), (9, 2, 300_000), (2, 90, math.inf)],
)
def test_neighbours_are_found_across_blocks_and_shards(
    spark, monkeypatch, count, kinds, within_m
):
    monkeypatch.setattr(nearest, "TARGETS_PER_BLOCK", 8)
    monkeypatch.setattr(nearest, "POINTS_PER_SHARD", 40)
    points, targets = (
        [(i, i % kinds, *coords) for i, _, *coords in make_skewed_points(seed)]
        for seed in (1, 2)
    )
    null_kind_points = [(-1, None, -114.0, 51.0)]
    index = NearestIndex(
        spark.createDataFrame(targets + null_kind_points, POINTS_SCHEMA),
        ["no"],
        count,
        ["kind"],
    )

    query_df = spark.createDataFrame(
        [*points, *null_kind_points, (-2, kinds, -114.0, 51.0)], POINTS_SCHEMA
    )
    actual = (
        index.nearest(query_df, ["no"], within_m, whole_cm=True)
        .select("no", "position", "target.no")
        .collect()
    )

    expected = []
    for point_id, kind, *coords in points:
        distances = [
            (haversine_metres(coords, target[2:]), target[0])
            for target in targets
            if target[1] == kind
        ]
        ranked = sorted(
            (math.floor(100 * dist + 0.5), target_id)
            for dist, target_id in distances
            if dist <= within_m
        )
        expected += [
            (point_id, rank, target_id)
            for rank, (_, target_id) in enumerate(ranked[:count], 1)
        ]
    assert sorted(actual) == expected


def test_shuffle_bytes_per_point_are_bounded_for_dense_data_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    rng = random.Random(9)
    points = [(i, 0, rng.gauss(-114, 0.02), rng.gauss(51, 0.01)) for i in range(5000)]
    points_df = spark.createDataFrame(points, POINTS_SCHEMA)
    bytes_before = bytes_shuffled(spark)

    actual = (
        NearestIndex(points_df, ["no"], count=6)
        .nearest(points_df, ["no"], within_m=2000)
        .collect()
    )

    assert len(actual) > 5 * len(points) and 0 < bytes_shuffled(
        spark
    ) - bytes_before < 700 * len(points)


def test_empty_index_returns_no_neighbours(spark):
    points_df = spark.createDataFrame(make_skewed_points(1), POINTS_SCHEMA)
    assert NearestIndex(points_df.limit(0), ["no"]).nearest(points_df, ["no"]).isEmpty()


def test_radius_join_matches_brute_force(spark, either_join):
    points = make_skewed_points(3)
    targets = make_skewed_points(4)

    pairs_df = join_within_radius(
        spark.createDataFrame(points, POINTS_SCHEMA),
        spark.createDataFrame(targets, POINTS_SCHEMA),
        400,
    )

    expected = [
        (a[0], b[0])
        for a in points
        for b in targets
        if haversine_metres(a[2:], b[2:]) <= 400
    ]
    assert sorted(map(tuple, pairs_df.select("no", "target.no").collect())) == expected


def test_radius_index_preaggregates_dense_targets_with_exact_counts(spark, either_join):
    rng = random.Random(6)
    dense_targets = [
        (rng.choice([None, 1]), rng.gauss(-114, 0.0003), rng.gauss(51, 0.0002))
        for _ in range(2000)
    ]
    points = make_skewed_points(7)[150:]
    targets = dense_targets + [(None, *target[2:]) for target in make_skewed_points(8)]
    weighted_df = spark.createDataFrame(
        targets, "kind int, longitude double, latitude double"
    ).selectExpr("*", "1 AS one")

    actual = (
        RadiusIndex(weighted_df, ["one"], ["kind"])
        .within(spark.createDataFrame(points, POINTS_SCHEMA), [150, 400])
        .collect()
    )

    counts = Counter()
    for row in actual:
        counts[row.no, row.target.kind, row.distance_m <= 150] += row.target.one
    distances = (
        (i, kind, haversine_metres(coords, target))
        for i, _, *coords in points
        for kind, *target in targets
    )
    assert counts == Counter(
        (i, kind, distance <= 150) for i, kind, distance in distances if distance <= 400
    )
    # Targets of kind 1 are all in the dense cluster; the rest include isolated points that cannot be pre-aggregated.
    group_sizes = [row.target.one for row in actual if row.target.kind == 1]
    assert len(group_sizes) < sum(group_sizes) / 10


def test_clusters_match_brute_force(spark):
    points = make_skewed_points(5) + [
        (1000 + i, 0, 20 + i * 0.00044, 0.0) for i in range(40)
    ]

    rows = with_cluster(
        spark.createDataFrame(points, POINTS_SCHEMA), ["kind"], 50
    ).collect()

    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and haversine_metres(a[2:], b[2:]) <= 50
    ]
    min_ids = {row.cluster: row.no for row in sorted(rows, reverse=True)}
    assert {row.no: min_ids[row.cluster] for row in rows} == label_connected_components(
        [point[0] for point in points], edges
    )
