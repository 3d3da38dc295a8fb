"""Distance from listings to flood zones. Risk labels do not distinguish a home just outside a zone from one miles away."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    signum,
    struct,
    try_divide,
)

from hearthgrid.functions.sphere import POINT_COLUMNS
from hearthgrid.operators.containment import ZoneIndex
from hearthgrid.operators.joins import Lookup
from hearthgrid.operators.nearest import SegmentIndex
from hearthgrid.operators.polygons import SHELL, Edge, edge_rows
from hearthgrid.plans.feeds.listings import LISTING, read_current_listings
from hearthgrid.plans.surroundings.inputs import read_flood_polygons
from hearthgrid.scratch import materialize, run_concurrently, stage

# Edges are straight in longitude/latitude, not great-circle arcs. At this resolution the two differ by millimetres.
SEGMENTS_PER_DEGREE = 256


def _with_antimeridian_edges(edges: DataFrame) -> DataFrame:
    """Add edges along the antimeridian (longitude 180 or -180) wherever a polygon extends beyond it."""
    edge, antimeridian = Edge.of_row(), col("rim")
    is_out_of_bounds = [signum(antimeridian) * x > 180 for x in (edge.x1, edge.x2)]
    crossings = (
        edges.withColumn("rim", explode(lit([-180.0, 180.0])))
        .filter(is_out_of_bounds[0] != is_out_of_bounds[1])
        .withColumn(
            "y",
            edge.y1
            + (antimeridian - edge.x1) / (edge.x2 - edge.x1) * (edge.y2 - edge.y1),
        )
    )
    latitude_window = Window.partitionBy(
        "return_period", "polygon_id", antimeridian
    ).orderBy("y")
    interval_columns = {
        "next_y": lead("y").over(latitude_window),
        "rings": bit_xor("token").over(latitude_window),
    }
    interior_intervals = crossings.withColumns(interval_columns).filter(
        col("rings") == SHELL
    )
    return edges.select("return_period", *Edge._fields).union(
        interior_intervals.select(
            "return_period", antimeridian, "y", antimeridian, "next_y"
        )
    )


def _split_into_segments(edges: DataFrame) -> DataFrame:
    """Clip edges to valid coordinate bounds and split them into short segments with a return_period and endpoints."""
    edge = Edge.of_row()
    t_enter = col("enters")
    t_exit = col("leaves")
    num_segments = col("pieces")
    axes = [(edge.x1, edge.x2 - edge.x1, 180), (edge.y1, edge.y2 - edge.y1, 90)]
    t_bounds = [
        [try_divide(sign * limit - start, delta) for sign in (-1, 1)]
        for start, delta, limit in axes
    ]
    is_parallel_outside = [
        (delta == 0) & (F.abs(start) > limit) for start, delta, limit in axes
    ]
    segments = (
        edges.withColumn(
            "enters", greatest(lit(0.0), *(least(*bounds) for bounds in t_bounds))
        )
        .withColumn(
            "leaves", least(lit(1.0), *(greatest(*bounds) for bounds in t_bounds))
        )
        .filter((t_enter <= t_exit) & ~is_parallel_outside[0] & ~is_parallel_outside[1])
        .withColumn(
            "pieces",
            floor((t_exit - t_enter) * edge.length() * SEGMENTS_PER_DEGREE) + 1,
        )
        .withColumn("piece", explode(sequence(lit(0), num_segments - 1)))
    )
    t_endpoints = [
        t_enter + (t_exit - t_enter) * (col("piece") + offset) / num_segments
        for offset in (0, 1)
    ]
    endpoint_coords = [
        greatest(least(start + t * delta, lit(limit)), lit(-limit))
        for t in t_endpoints
        for start, delta, limit in axes
    ]
    return segments.select("return_period", *endpoint_coords).toDF(
        "return_period", *POINT_COLUMNS, "end_longitude", "end_latitude"
    )


def metres_to_flood(listings: DataFrame, polygons: DataFrame) -> DataFrame:
    """Compute `m_to_flood` per listing and `return_period` in `polygons`: 0 inside a zone, null without coordinates."""
    spark = listings.sparkSession
    group_columns = ["return_period"]
    homes, staged_polygons = run_concurrently(
        spark,
        lambda: materialize(listings),
        lambda: stage(polygons, periods=collect_set("return_period")),
    )
    exploded_periods = explode(
        lit(sorted(staged_polygons.metrics["periods"])).cast("array<int>")
    ).alias("return_period")
    points = homes.select(*POINT_COLUMNS).distinct().select("*", exploded_periods)
    keys = [*POINT_COLUMNS, *group_columns]
    interior_points, edge_distances = run_concurrently(
        spark,
        lambda: ZoneIndex(staged_polygons.rows, [], by=group_columns)
        .locate(points, keys)
        .select(*keys, lit(0.0)),
        lambda: SegmentIndex(
            _split_into_segments(
                _with_antimeridian_edges(edge_rows(staged_polygons.rows, group_columns))
            ),
            group_columns,
        ).nearest(points, keys),
    )
    # A point has at most two distances per scenario. Collect them into one row so a single join covers all scenarios.
    distances = edge_distances.select(*keys, "distance_m").union(interior_points)
    distance_lookup = Lookup.of(
        distances.groupBy(*POINT_COLUMNS).agg(
            collect_list(struct(*group_columns, "distance_m")).alias("_distances")
        )
    )
    scenario_distances = F.filter(
        "_distances", lambda distance: distance["return_period"] == col("return_period")
    )
    listing_scenarios = distance_lookup.join_stored(
        homes, POINT_COLUMNS, "left"
    ).select("*", exploded_periods)
    return listing_scenarios.select(
        *dict.fromkeys([*keys, *homes.columns]),
        array_min(scenario_distances["distance_m"]).alias("m_to_flood")
    )


def flood_zone_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in metres from each current sale and rental to the nearest flood zone in each scenario.

    The search radius is unbounded, and the nearest point may lie between two vertices. A listing inside a polygon
    hole is measured to the hole's boundary.
    """
    distances = metres_to_flood(
        read_current_listings(spark, data_dir), read_flood_polygons(spark, data_dir)
    )
    return distances.select(*LISTING, "return_period", "m_to_flood")
